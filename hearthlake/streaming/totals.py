"""Streaming aggregations maintained in Spark's state store and published to tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, datediff
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.columns import all_not_null, column
from hearthlake.operators.joins import even_join, split_by_candidate_keys
from hearthlake.operators.transform import Rules
from hearthlake.plans.gold import PROPERTY_KEY, aggregate_repairs
from hearthlake.runtime.scratch import cached
from hearthlake.streaming.batches import start_foreach_batch
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.merges import upsert_latest

# An update is late if it lands more than this many days after its event date.
LATE_AFTER_DAYS = 1

# Partial aggregation reduces each task's output to one row per day, and the state is also one row per day.
MONITOR_STATE_PARTITIONS = 2


def stream_repair_totals(
    lake: Lakehouse,
    repairs_df: DataFrame,
    properties_df: DataFrame,
    target: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain each property's lifetime repair count and last repair date, with its region from `properties_df`.

    Only totals changed by a micro-batch are enriched and upserted. Counts never decrease, so the
    highest count identifies the latest record. State holds one row per property, and its partition
    count is permanently fixed by `state_partitions` (default: the session's shuffle partition count).
    """
    regions_df = properties_df.select(*PROPERTY_KEY, "region")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            lookup_df, _ = split_by_candidate_keys(regions_df, batch_df, PROPERTY_KEY)
            enriched_df = even_join(batch_df, lookup_df, PROPERTY_KEY).select(
                *PROPERTY_KEY, "region", *batch_df.columns[1:]
            )
            upsert_latest(
                lake, target, enriched_df, PROPERTY_KEY, ["repair_count_lifetime"]
            )

    running_totals_df = aggregate_repairs(repairs_df.where(all_not_null(PROPERTY_KEY)))
    return start_foreach_batch(
        lake, running_totals_df, target, upsert_batch, "update", every, state_partitions
    )


def monitor_feed(
    lake: Lakehouse,
    stream_df: DataFrame,
    rules: Rules,
    event_time: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Count rows per landing date that are missing required values, out of range, or late.

    The table has only one row per day, so each micro-batch overwrites it in full.
    """
    counts_df = stream_df.groupBy("landing_date").agg(
        count("*").alias("row_count"),
        count_if(~all_not_null(rules.not_null)).alias("null_key_rows"),
        count_if(~rules.in_range()).alias("out_of_range_rows"),
        count_if(
            datediff("landing_date", column(event_time).cast("date")) > LATE_AFTER_DAYS
        ).alias("late_rows"),
    )

    def overwrite_counts(batch_df: DataFrame, _batch_id: int) -> None:
        lake.overwrite(target, batch_df.hint("rebalance"))

    return start_foreach_batch(
        lake,
        counts_df,
        target,
        overwrite_counts,
        "complete",
        every,
        MONITOR_STATE_PARTITIONS,
    )
