"""SCD Type 2 history: one row per version of a key, valid from its effective time until the next version."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from hearthlake.functions.columns import (
    all_not_null,
    column,
    quoted,
    timestamp_ntz_literal,
)
from hearthlake.operators.joins import lookup_join
from hearthlake.operators.pairing import align_by_key


@dataclass(frozen=True)
class HistoryColumns:
    """Names of the three SCD Type 2 metadata columns."""

    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_current: str = "is_current"


def open_versions(
    df: DataFrame, effective_at: datetime, scd_cols: HistoryColumns = HistoryColumns()
) -> DataFrame:
    """Mark each row as a current version, valid from `effective_at`."""
    return df.withColumns(
        {
            scd_cols.valid_from: timestamp_ntz_literal(effective_at),
            scd_cols.valid_to: lit(None).cast("timestamp_ntz"),
            scd_cols.is_current: lit(True),
        }
    )


def apply_scd2_batch(
    current_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    effective_at: datetime,
    scd_cols: HistoryColumns = HistoryColumns(),
    changed_only: bool = False,
) -> DataFrame:
    """Merge a batch into the current versions and return the rows that replace them.

    If a key's tracked columns differ (null-safe comparison), its version is closed and a new one is
    opened. New keys are inserted. All other keys are unchanged, so replaying a batch is idempotent.
    A change at exactly a version's start time overwrites that version; an earlier one raises an error.
    With `changed_only`, unchanged keys are omitted.
    """
    incoming_df = open_versions(batch_df, effective_at, scd_cols)
    schema_df = current_df.limit(0).unionByName(
        incoming_df.limit(0), allowMissingColumns=True
    )
    value_cols = [
        name
        for name in schema_df.columns
        if name.lower() not in {key.lower() for key in keys}
    ]
    aligned_df = align_by_key(
        schema_df.unionByName(incoming_df, allowMissingColumns=True),
        schema_df.unionByName(current_df, allowMissingColumns=True),
        keys,
        value_cols,
    )
    new = col("source")
    old = col("target")
    batch_ts = timestamp_ntz_literal(effective_at)
    values_match = expr(
        " AND ".join(
            f"source.{quoted(name)} <=> target.{quoted(name)}" for name in tracked_cols
        )
    )
    is_changed = new.isNotNull() & old.isNotNull() & ~values_match
    closed = old.withField(quoted(scd_cols.valid_to), batch_ts).withField(
        quoted(scd_cols.is_current), lit(False)
    )
    expired_version = when(
        is_changed & (old[scd_cols.valid_from] < batch_ts), closed
    ).when(
        is_changed & (old[scd_cols.valid_from] > batch_ts),
        raise_error(
            f"a batch dated {effective_at} cannot change a version that began later"
        ),
    )
    current_version = when(is_changed | old.isNull(), new).otherwise(
        None if changed_only else old
    )
    return (
        aligned_df.select(
            *map(quoted, keys),
            explode(array(expired_version, current_version)).alias("_version"),
        )
        .where("_version IS NOT NULL")
        .select(*map(quoted, keys), "_version.*")
        .select(*map(quoted, schema_df.columns))
    )


def build_scd2_history(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    ts_col: str,
    time_slices: Sequence[Column] = (),
    scd_cols: HistoryColumns = HistoryColumns(),
) -> DataFrame:
    """Build SCD Type 2 history from snapshots with one row per key and non-null timestamp `ts_col`.

    A row starts a new version if it is the first for its key or its tracked columns differ from the previous row.

    Without `time_slices`, each key's rows are sorted in one task, which suits at most one row per day.
    Otherwise, pass time slices from coarsest to finest, such as the date and the minute of the day. The
    finest slices are processed independently, and only their first and last versions are merged, one
    level at a time.
    """
    key_cols = [quoted(key) for key in keys]
    slice_cols = [f"_slice_{level}" for level in range(len(time_slices))]
    slice_window = Window.partitionBy(*key_cols, *slice_cols).orderBy("_from")
    intervals_df = (
        snapshots_df.withColumns(dict(zip(slice_cols, time_slices)))
        .select(
            *key_cols,
            *slice_cols,
            struct(*map(quoted, tracked_cols)).alias("_state"),
            column(ts_col).alias("_from"),
        )
        .withColumn("_before", lag("_state").over(slice_window))
        .where("NOT (_before <=> _state)")
        .withColumns(
            {
                "_is_first": col("_before").isNull(),
                "_to": lead("_from").over(slice_window),
            }
        )
    )
    for depth in reversed(range(len(slice_cols))):
        intervals_df = _merge_slices(
            intervals_df, within=[*key_cols, *slice_cols[:depth]]
        )
    return intervals_df.select(
        *key_cols,
        "_state.*",
        col("_from").alias(scd_cols.valid_from),
        col("_to").alias(scd_cols.valid_to),
        col("_to").isNull().alias(scd_cols.is_current),
    )


def _merge_slices(intervals_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Merge time slices grouped by the `within` columns, combining versions that cross slice boundaries.

    The first and last intervals of each slice go to a shared window partition. Interior intervals are
    already final, so each gets its own partition.
    """
    is_interior = ~col("_is_first") & col("_to").isNotNull()
    base_window = Window.partitionBy(*within, "_lane")
    asc_window = base_window.orderBy("_from")
    desc_window = base_window.orderBy(desc("_from")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    next_start = lead(when(col("_starts"), col("_from"))).over(asc_window)
    return (
        intervals_df.withColumn("_lane", when(is_interior, col("_from")))
        .withColumn("_before", lag("_state").over(asc_window))
        .withColumn("_starts", expr("NOT (_is_first AND _before <=> _state)"))
        .withColumn("_closes", coalesce("_to", next_start))
        .withColumn("_to", F.min("_closes").over(desc_window))
        .where("_starts")
        .withColumn("_is_first", expr("_is_first AND _before IS NULL"))
    )


def as_of_join(
    facts_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    scd_cols: HistoryColumns = HistoryColumns(),
) -> DataFrame:
    """Left-join each fact to the version of its key that was valid at the fact's timestamp `ts_col`.

    Joining on the key alone would compare each fact with the key's entire history. Adding the date to the
    join key limits the candidates to versions that start that day, plus the latest earlier version.
    For a history loaded daily, that is at most two candidates.
    """
    key_cols = [quoted(key) for key in keys]
    value_cols = [
        quoted(name)
        for name in history_df.columns
        if name.lower() not in {key.lower() for key in keys}
    ]
    versions_df = history_df.select(
        *key_cols,
        column(scd_cols.valid_from).cast("date").alias("_day"),
        struct(column(scd_cols.valid_from).alias("_order"), *value_cols).alias(
            "_version"
        ),
    )
    facts_df = facts_df.withColumn("_day", column(ts_col).cast("date"))
    fact_days_df = facts_df.where(all_not_null([*keys, "_day"])).select(
        *key_cols, "_day", lit(True).alias("_asked")
    )
    prior_days_window = (
        Window.partitionBy(*key_cols)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled_df = (
        versions_df.unionByName(fact_days_df, allowMissingColumns=True)
        .groupBy(*key_cols, "_day")
        .agg(F.max("_version").alias("_last"), F.max("_asked").alias("_asked"))
        .withColumn("_version", last("_last", ignorenulls=True).over(prior_days_window))
        .where("_asked AND _version IS NOT NULL")
        .select(*versions_df.columns)
    )
    version = col("_version")
    is_valid = (version[scd_cols.valid_from] <= column(ts_col)) & coalesce(
        column(ts_col) < version[scd_cols.valid_to], lit(True)
    )
    joined_df = lookup_join(
        facts_df,
        versions_df.unionByName(forward_filled_df),
        [*keys, "_day"],
        where=is_valid,
    )
    return joined_df.selectExpr(
        "*", *[f"_version.{name} AS {name}" for name in value_cols]
    ).drop("_day", "_version")
