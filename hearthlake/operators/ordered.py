"""Per-key order statistics that avoid shuffling all of a key's rows to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, floor, lead, size, when

from hearthlake.functions.columns import quoted


def exact_median(
    df: DataFrame, key: str, value: Column, bucket_width: int
) -> DataFrame:
    """Compute the exact `median` of integer values per non-null key, averaging the middle two for even counts.

    Distinct values are ranked within buckets of `bucket_width`, so the per-key window only processes bucket sizes.
    """
    counts_df = (
        df.groupBy(quoted(key), value.alias("value"))
        .agg(count("*").alias("rows"))
        .where("value IS NOT NULL")
    )
    counts_df = counts_df.withColumn("range", floor(col("value") / bucket_width))
    key_window = Window.partitionBy(quoted(key))
    buckets_df = counts_df.groupBy(quoted(key), "range").agg(
        F.sum("rows").alias("size")
    )
    offset = F.sum("size").over(key_window.orderBy("range")) - col("size")
    bucket_window = Window.partitionBy(quoted(key), "range").orderBy("value")
    lower, upper = (
        F.min(when(2 * col("rank") >= col("total") + i, col("value"))) for i in (0, 1)
    )
    return (
        counts_df.join(
            buckets_df.withColumns(
                {"before": offset, "total": F.sum("size").over(key_window)}
            ),
            [key, "range"],
        )
        .withColumn("rank", col("before") + F.sum("rows").over(bucket_window))
        .groupBy(quoted(key))
        .agg((lower / 2 + upper / 2).alias("median"))
    )


def with_previous_values(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    bucket: Column,
    value_col: str,
    n: int,
) -> DataFrame:
    """Add a `previous` array with the non-null `value_col` values of up to `n` preceding rows per key.

    `bucket` must split each key's ordered rows into contiguous ranges, such as days. Buckets are processed
    independently, and only the first and last `n` rows of each go through the per-key window.
    """
    bucketed_df = df.withColumn("_stretch", bucket)
    bucket_window, key_window = (
        Window.partitionBy(quoted(key), *cols).orderBy(*order_by)
        for cols in (["_stretch"], [])
    )
    flagged_df = bucketed_df.withColumns(
        {
            "previous": collect_list(value_col).over(bucket_window.rowsBetween(-n, -1)),
            "_is_tail": lead(value_col, n).over(bucket_window).isNull(),
        }
    ).withColumn("_is_head", size("previous") < n)
    boundary_df = flagged_df.where("_is_head OR _is_tail").withColumn(
        "previous", collect_list(value_col).over(key_window.rowsBetween(-n, -1))
    )
    return (
        flagged_df.where("NOT _is_head")
        .union(boundary_df.where("_is_head"))
        .drop("_stretch", "_is_head", "_is_tail")
    )
