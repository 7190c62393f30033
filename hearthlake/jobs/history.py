"""Maintain the SCD Type 2 history of property status, bedrooms and rent."""

from dataclasses import replace
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame

from hearthlake.jobs.run_log import LoadResult, retried
from hearthlake.plans.gold import PROPERTY_KEY, SilverInputs
from hearthlake.plans.properties import (
    TRACKED_COLUMNS,
    build_daily_history,
    get_latest_states,
)
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.merges import upsert_history, write_history

PROPERTY_HISTORY = "gold.property_history"


def update_property_history(
    lake: Lakehouse, states_df: DataFrame, effective_at: datetime
) -> LoadResult:
    """Insert a version for each new or changed property and close its previous version."""
    upsert = partial(
        upsert_history,
        lake,
        PROPERTY_HISTORY,
        states_df.select(*PROPERTY_KEY, *TRACKED_COLUMNS),
        PROPERTY_KEY,
        TRACKED_COLUMNS,
        effective_at,
    )
    return retried(
        lake,
        PROPERTY_HISTORY,
        lambda: LoadResult("property_updates", PROPERTY_HISTORY, upsert()),
    )


def refresh_property_history(lake: Lakehouse, run_time: datetime) -> list[LoadResult]:
    """Upsert the latest states from the update feed. The first run seeds the history from the property master."""
    silver = SilverInputs(lake)
    if not lake.exists(PROPERTY_HISTORY):
        update_property_history(lake, silver["property_details"], run_time)
    result = update_property_history(
        lake, get_latest_states(silver["property_updates"]), run_time
    )
    return [replace(result, rows_written=lake.row_count(PROPERTY_HISTORY))]


def backfill_property_history(
    lake: Lakehouse, updates_df: DataFrame, applied_at: time
) -> int:
    """Rebuild the history as if the job had run on every landing date. Later runs continue from the result."""
    return write_history(
        lake, PROPERTY_HISTORY, build_daily_history(updates_df, applied_at)
    )
