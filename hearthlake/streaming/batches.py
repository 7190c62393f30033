"""Helpers for writing streaming micro-batches with foreachBatch."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthlake.runtime.frames import local_frame
from hearthlake.tables.lakehouse import Lakehouse

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_stream_start_lock = threading.Lock()


def start_foreach_batch(
    lake: Lakehouse,
    stream_df: DataFrame,
    target: str,
    sink: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls `sink(batch_df, batch_id)`, resuming from the checkpoint for `target`.

    `every` is the trigger interval, e.g. '1 minute'. If set, the query runs until stopped; otherwise it
    processes the available data and terminates, which suits scheduled runs. For stateful queries,
    `state_partitions` permanently fixes the number of state store partitions. It defaults to the
    session's shuffle partition count.
    """
    # A micro-batch is bound to the query's cloned session, where AQE may be disabled. A union with an
    # empty DataFrame rebinds it to the caller's session, and the optimizer then removes the union.
    empty_df = local_frame(lake.spark, [], stream_df.schema)
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option(
            "checkpointLocation",
            "/".join([lake.root, "checkpoints", *lake.place(target)]),
        )
        .foreachBatch(
            lambda batch_df, batch_id: sink(empty_df.unionByName(batch_df), batch_id)
        )
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _override_shuffle_partitions(stream_df.sparkSession, state_partitions):
        return writer.start()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session's shuffle partition count.

    There is no per-query option for this, but a streaming query copies the session config on start.
    """
    with _stream_start_lock:
        original_partitions = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)
