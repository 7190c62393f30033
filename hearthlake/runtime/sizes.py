"""Plan-based DataFrame size estimation and repartitioning helpers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

# Target on-disk bytes per task for operations that may increase the row count.
BYTES_PER_TASK = 16 * 1024 * 1024


def source_bytes(rows: DataFrame) -> int:
    """Return the total on-disk size of a DataFrame's sources. A source of unknown size is treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether everything a frame reads is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    That bounds the frame itself unless it multiplies its rows, so `materialize` such a frame first.
    """
    return (
        source_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_task_count(*dfs: DataFrame) -> int:
    """Estimate a task count from input size, capped at the shuffle partition count but at least one per core."""
    spark = dfs[0].sparkSession
    tasks_by_size = min(
        sum(map(source_bytes, dfs)) // BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(tasks_by_size, spark.sparkContext.defaultParallelism)


def repartition_for_write(
    rows: DataFrame, *partition_by: str, salt_buckets: int = 4
) -> DataFrame:
    """Repartition before a partitioned write so each partition gets a few files instead of one per task.

    A skewed partition is still written by several tasks: it is salted into `salt_buckets`
    buckets, and Spark splits any bucket that exceeds the advisory partition size.
    """
    if partition_by and fits_broadcast(rows):
        # Spark would coalesce such a small input into one task, but opening the files dominates the cost here.
        return rows.repartition(estimate_task_count(rows), *partition_by)
    salted_df = rows.withColumn("_lane", spark_partition_id() % salt_buckets)
    return salted_df.hint("rebalance", *partition_by, "_lane").drop("_lane")
