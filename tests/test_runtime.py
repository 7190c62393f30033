from concurrent.futures import ThreadPoolExecutor
from contextvars import Context
from pathlib import Path
from types import SimpleNamespace

import pytest

from hearthlake.runtime import tasks
from hearthlake.runtime.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    new_scratch_path,
    scratch_space,
)
from hearthlake.runtime.sizes import repartition_for_write, source_bytes
from hearthlake.runtime.tasks import format_error, map_concurrently, retry


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5), "numbers")
    assert all(
        path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_SETTING))
        for path in get_input_files(df)
    )
    assert source_bytes(df) == sum(path.stat().st_size for path in get_input_files(df))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )


def test_scratch_space_cleans_up_only_its_own_files(spark):
    def write_scratch_files(label):
        return get_input_files(materialize(spark.range(5), label))

    unrelated_files = write_scratch_files("earlier")
    with scratch_space(spark), ThreadPoolExecutor(1) as pool:
        scoped_files = sum(
            map_concurrently(spark, write_scratch_files, ["first", "second"]), []
        )
        unrelated_files += pool.submit(
            Context().run, write_scratch_files, "meanwhile"
        ).result()
    assert all(path.exists() for path in unrelated_files)
    assert scoped_files and not any(path.exists() for path in scoped_files)


def test_skewed_partition_is_written_by_multiple_tasks(spark, no_broadcast):
    df = spark.range(0, 1_500_000, numPartitions=8).selectExpr(
        "'North' AS region", "xxhash64(id) AS value"
    )
    grouped_by_task = (
        repartition_for_write(df, "region")
        .selectExpr("spark_partition_id() AS task", "value")
        .groupBy("task")
    )
    assert len(grouped_by_task.max("value").collect()) > 1


def test_map_concurrently_finishes_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: results.append(12 // n), range(20))
    assert len(results) == 19


def test_format_error_returns_message_and_root_cause():
    stack_trace = "An error occurred while calling o1.\n: write failed\n\tat A\nCaused by: task\n\tat B\nCaused by: disk full"
    assert (
        format_error(OSError(stack_trace))
        == "OSError: write failed Caused by: disk full"
    )


@pytest.mark.parametrize(
    ("error", "expected_waits"), [(OSError, [1, 2]), (ValueError, [])]
)
def test_retries_only_transient_errors_up_to_max_attempts(
    monkeypatch, error, expected_waits
):
    waits = []
    monkeypatch.setattr(tasks.time, "sleep", waits.append)

    def fail():
        raise error

    with pytest.raises(error):
        retry(fail)
    assert waits == expected_waits
