"""Reconcile a source and a target using aggregates that avoid shuffling full rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, trunc

from hearthlake.functions.columns import all_not_null, column, quoted, sql_string
from hearthlake.functions.hashing import group_checksum, row_fingerprint
from hearthlake.operators.joins import lookup_join
from hearthlake.operators.pairing import union_source_and_target
from hearthlake.reconciliation.rows import unmatched_rows
from hearthlake.runtime.scratch import materialize


def checksums(
    source: DataFrame,
    target: DataFrame,
    partition_by: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Compute source and target row counts and checksums per partition, or overall if `partition_by` is empty."""
    is_source = col("_is_source")
    return (
        union_source_and_target(source, target, [*partition_by, *compare_columns])
        .groupBy(*map(quoted, partition_by))
        .agg(
            count_if(is_source).alias("source_rows"),
            count_if(~is_source).alias("target_rows"),
            group_checksum(compare_columns, is_source).alias("source_checksum"),
            group_checksum(compare_columns, ~is_source).alias("target_checksum"),
        )
    )


def reconcile_partitions(
    source: DataFrame,
    target: DataFrame,
    partition_by: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return `checksums` output with an `unmatched_rows` count and an `in_sync` flag per partition.

    Row-level comparison runs only on partitions whose checksums differ, so a correct migration
    shuffles very little data.
    """
    checksums_df = materialize(
        checksums(source, target, partition_by, compare_columns), "checksums"
    )
    # Join on a fingerprint, which is never null, so that partitions with null values are also checked.
    join_key = row_fingerprint(partition_by).alias("_partition")
    mismatched_partitions_df = (
        checksums_df.where("source_checksum <> target_checksum")
        .select(join_key)
        .distinct()
    )
    union_df = union_source_and_target(
        source, target, [*partition_by, *compare_columns]
    ).select("*", join_key)
    candidates_df = lookup_join(
        union_df, mismatched_partitions_df, ["_partition"], "semi"
    ).drop("_partition")
    unmatched_df = unmatched_rows(candidates_df).select(
        *map(quoted, partition_by), "copies"
    )
    metric_columns = [name for name in checksums_df.columns if name not in partition_by]
    return (
        checksums_df.unionByName(unmatched_df, allowMissingColumns=True)
        .groupBy(*map(quoted, partition_by))
        .agg(
            *[F.max(name).alias(name) for name in metric_columns],
            F.expr("coalesce(sum(copies), 0) AS unmatched_rows"),
        )
        .withColumn("in_sync", F.expr("unmatched_rows = 0"))
    )


def compute_key_coverage(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of metrics on whether each source key appears exactly once in a deduplicated target.

    Source rows with a null in any key column are ignored.
    """
    return (
        union_source_and_target(source.where(all_not_null(keys)), target, keys)
        .groupBy(*map(quoted, keys))
        .agg(
            F.expr("bool_or(_is_source) AS _expected"),
            F.expr("count_if(NOT _is_source) AS _found"),
        )
        .selectExpr(
            "count_if(_expected) AS source_keys",
            "coalesce(sum(_found), 0) AS target_rows",
            "count_if(_found = 0) AS keys_lost",
            "count_if(NOT _expected) AS keys_added",
            "count_if(_found > 1) AS keys_repeated",
            "100 * avg(int(_expected AND _found = 1)) AS accuracy_pct",
        )
    )


def compare_null_ratios(
    source: DataFrame,
    target: DataFrame,
    partition_by: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Compute source and target row counts and null ratios per partition and column.

    The ratio is null for a side with no rows in the partition.
    """
    ratio_exprs = [
        f"struct({sql_string(name)} AS column_name,"
        " count_if(_is_source) AS source_rows, count_if(NOT _is_source) AS target_rows,"
        f" avg(if(_is_source, int({quoted(name)} IS NULL), NULL)) AS source_null_ratio,"
        f" avg(if(_is_source, NULL, int({quoted(name)} IS NULL))) AS target_null_ratio)"
        for name in compare_columns
    ]
    return (
        union_source_and_target(source, target, [*partition_by, *compare_columns])
        .groupBy(*map(quoted, partition_by))
        .agg(F.expr(f"array({', '.join(ratio_exprs)}) AS _ratios"))
        .selectExpr(*map(quoted, partition_by), "inline(_ratios)")
    )


def reconcile_monthly_totals(
    source: DataFrame,
    silver: DataFrame,
    exclusion_condition: Column,
    date_column: str,
    pence_column: str,
) -> DataFrame:
    """Compute monthly row counts and totals in pence for source, Silver and excluded source rows.

    A month is `balanced` when the source count and total equal those of Silver plus the excluded
    rows, meaning the load neither dropped nor added any amount.
    """

    def select_entries(
        df: DataFrame, is_source: bool, is_excluded: Column
    ) -> DataFrame:
        return df.select(
            trunc(column(date_column), "month").alias("month"),
            column(pence_column).alias("pence"),
            lit(is_source).alias("source"),
            lit(not is_source).alias("silver"),
            is_excluded.alias("excluded"),
        )

    total_exprs = [
        F.expr(expr)
        for flag in ("source", "silver", "excluded")
        for expr in (
            f"count_if({flag}) AS {flag}_rows",
            f"coalesce(sum(if({flag}, pence, 0)), 0) AS {flag}_pence",
        )
    ]
    is_balanced = "source_rows = silver_rows + excluded_rows AND source_pence = silver_pence + excluded_pence"
    return (
        select_entries(source, True, exclusion_condition)
        .unionByName(select_entries(silver, False, lit(False)))
        .groupBy("month")
        .agg(*total_exprs)
        .withColumn("balanced", F.expr(is_balanced))
    )
