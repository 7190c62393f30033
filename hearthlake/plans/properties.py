"""Current and historical property state, derived from the property updates feed."""

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hearthlake.operators.cleanse import cleanse
from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.history import build_scd2_history
from hearthlake.plans.gold import PROPERTY_KEY
from hearthlake.reconciliation.rows import (
    HASH_MISMATCH,
    MATCHED,
    differing_columns,
    reconcile_rows,
)

# A change to any of these columns creates a new version of a property.
TRACKED_COLUMNS = ("status", "bedrooms", "rent_pence")

# Order by update time, using ingestion time to break ties between redelivered updates.
_RECENCY_COLUMNS = ("update_ts", "ingested_at")


def get_valid_updates(raw_updates: DataFrame) -> DataFrame:
    """Return cleansed updates with a non-null `property_id` and `update_ts`, including duplicates."""
    return cleanse(raw_updates).where(
        "property_id IS NOT NULL AND update_ts IS NOT NULL"
    )


def get_latest_states(updates: DataFrame) -> DataFrame:
    """Return the latest update per property. Silver rows and `get_valid_updates` output give the same result."""
    return keep_latest(updates, PROPERTY_KEY, _RECENCY_COLUMNS)


def build_daily_history(raw_updates: DataFrame, apply_time: time) -> DataFrame:
    """Build the SCD Type 2 history equivalent to upserting each landing date's latest states at `apply_time`.

    Daily batches do not depend on the existing history, so all dates are processed together. Updates
    are deduplicated to one per property per day before they are sorted.
    """
    batches = keep_latest(
        get_valid_updates(raw_updates),
        [*PROPERTY_KEY, "landing_date"],
        _RECENCY_COLUMNS,
    )
    applied_at = expr(
        f"cast(landing_date AS timestamp_ntz) + INTERVAL '{apply_time:%H:%M:%S}' HOUR TO SECOND"
    )
    return build_scd2_history(
        batches.withColumn("applied_at", applied_at),
        PROPERTY_KEY,
        TRACKED_COLUMNS,
        "applied_at",
    )


def reconcile_feed_with_master(updates: DataFrame, master: DataFrame) -> DataFrame:
    """Return the properties that differ between the feed (source) and the master table (target).

    Mismatches include the `differing_columns` and the `newer_side`, which is more likely to be correct.
    """
    feed = get_latest_states(updates).withColumnRenamed("update_ts", "updated_at")
    is_mismatch = col("outcome") == HASH_MISMATCH
    newer_side = expr(
        "if(target.updated_at IS NULL OR source.updated_at > target.updated_at, 'source', 'target')"
    )
    return (
        reconcile_rows(
            feed, master, PROPERTY_KEY, TRACKED_COLUMNS, carried=["updated_at"]
        )
        .where(col("outcome") != MATCHED)
        .select(
            *PROPERTY_KEY,
            col("outcome").alias("defect_type"),
            when(is_mismatch, differing_columns(TRACKED_COLUMNS)).alias(
                "differing_columns"
            ),
            when(is_mismatch, newer_side).alias("newer_side"),
        )
    )
