"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.sizes import fits_broadcast

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Skip _SUCCESS markers: nothing reads them in the library's own directories, and a run makes many small writes.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Paths registered for cleanup by the active `scratch_space`, if any.
_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def new_persistent_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/hearthlake/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a path like `new_persistent_path` that is deleted when the active `scratch_space` exits."""
    path = new_persistent_path(spark, purpose)
    if (scratch_paths := _scratch_folders.get()) is not None:
        scratch_paths.append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in this context, including by `map_concurrently` tasks.

    Results must be published before the context exits. Other threads' directories are unaffected.
    """
    scratch_paths: list[str] = []
    token = _scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            FileSystem(spark, path).remove(path)


def materialize(
    rows: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage with the given Parquet `options` and read it back.

    This truncates the lineage, survives executor loss, and gives downstream joins the actual data
    size instead of an estimate.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.options(**NO_SUCCESS_FILE, **(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_if_large(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame unless its sources are small enough to broadcast, making it cheap to recompute."""
    return rows if fits_broadcast(rows) else materialize(rows, purpose)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthlake-"))
    return sc.getCheckpointDir()
