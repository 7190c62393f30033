"""Queries for the SCD Type 2 property history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthlake.jobs.history import (
    PROPERTY_HISTORY,
    backfill_property_history,
    update_property_history,
)
from hearthlake.operators.history import as_of_join
from hearthlake.plans.gold import PROPERTY_KEY
from hearthlake.plans.properties import get_latest_states, get_valid_updates
from hearthlake.quality.history import validate_scd2_history
from hearthlake.queries.extracts import RUN_TIME, Extracts
from hearthlake.runtime.scratch import materialize
from hearthlake.runtime.tasks import run_concurrently
from hearthlake.tables.lakehouse import Lakehouse

# The history starts on the first day of the update feed.
HISTORY_START = datetime(2025, 4, 1)


def scd2_property_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the SCD2 history from the property master, then upsert the feed's latest states.

    The batch is applied twice to show that the upsert is idempotent.
    """
    extracts = Extracts(spark, folder)
    lake = Lakehouse.scratch(spark)
    _, batch_df = run_concurrently(
        spark,
        lambda: update_property_history(
            lake, extracts.silver()["property_details"], HISTORY_START
        ),
        lambda: materialize(
            get_latest_states(get_valid_updates(extracts.raw("property_updates"))),
            "states",
        ),
    )
    for _ in range(2):
        update_property_history(lake, batch_df, RUN_TIME)
    return lake.table(PROPERTY_HISTORY)


def scd2_daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the SCD2 history in one pass, equivalent to running one upsert per landing date."""
    lake = Lakehouse.scratch(spark)
    backfill_property_history(
        lake, Extracts(spark, folder).raw("property_updates"), RUN_TIME.time()
    )
    return lake.table(PROPERTY_HISTORY)


def scd2_point_in_time_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join each maintenance request to its property's state as of the time it was raised."""

    def load_requests() -> DataFrame:
        requests_df = Extracts(spark, folder).silver()["maintenance_requests_api"]
        return materialize(
            requests_df.select("request_id", "property_id", "raised_at"), "requests"
        )

    requests_df, history_df = run_concurrently(
        spark, load_requests, lambda: scd2_daily_backfill(spark, folder)
    )
    return as_of_join(requests_df, history_df, PROPERTY_KEY, "raised_at").selectExpr(
        *requests_df.columns,
        "valid_from",
        "status AS property_status",
        "bedrooms",
        "rent_pence"
    )


def scd2_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each property's stored history has one open version and no gaps or overlaps."""
    return validate_scd2_history(scd2_daily_backfill(spark, folder), PROPERTY_KEY)
