import os
from functools import partial
from pathlib import Path

import pytest

from hearthlake.runtime.frames import local_frame
from hearthlake.runtime.session import build_session
from hearthlake.runtime.tasks import RetryPolicy
from hearthlake.tables.lakehouse import Lakehouse
from tests.odd_rows import write_empty_extracts, write_edge_case_extracts
from tests.support import settings

# Tests are too short to benefit from the JVM's optimising (C2) compiler.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "hearthlake-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{TEST_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the extracts at three sizes: sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_dir, tmp_path_factory) -> Path:
    """Return a folder of small edge-case extracts with nulls, ties, duplicates and unusual strings."""
    return write_edge_case_extracts(
        data_dir / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(data_dir, tmp_path_factory) -> Path:
    return write_empty_extracts(data_dir / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["usual", "odd"])
def extracts(request, data_dir, odd_dir) -> Path:
    return odd_dir if request.param == "odd" else data_dir / "sf0.01"


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory, called as `frame(rows, schema)`."""
    return partial(local_frame, spark)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(
        spark,
        str(tmp_path / "lake"),
        in_catalog=False,
        retries=RetryPolicy(first_wait=0),
    )


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so small test inputs exercise the large-table code paths."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def small_increments(spark):
    """Lower the broadcast threshold so that a few in-memory rows fit but no Parquet file does."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "400"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("no_broadcast")
