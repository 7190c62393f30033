"""Silver layer: source data cleansed and deduplicated as each source type requires, with lineage columns."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import DateType

from hearthlake.functions.casts import strict_cast_sql
from hearthlake.functions.columns import quoted, timestamp_ntz_literal
from hearthlake.operators.cleanse import cleanse
from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.joins import with_key_count
from hearthlake.operators.transform import Rules, apply_rules
from hearthlake.runtime.scratch import materialize_if_large
from hearthlake.sources.files import LandingZone
from hearthlake.sources.pulls import ITEM_ORDER, Pulls
from hearthlake.sources.registry import Endpoint, FileFeed, Registry, WarehouseTable
from hearthlake.sources.systems import Systems

AUDIT_COLUMNS = ("source_system", "silver_ingested_at")

# Ledger statuses that represent an actual movement of funds.
BOOKED_STATUSES = ("POSTED", "SETTLED")

BusinessRules = Mapping[str, Callable[[DataFrame], DataFrame]]


def with_audit_columns(
    df: DataFrame, source_system: str, run_time: datetime
) -> DataFrame:
    """Add audit columns for the source system and the run timestamp."""
    return df.withColumns(
        {
            "source_system": lit(source_system),
            "silver_ingested_at": timestamp_ntz_literal(run_time),
        }
    )


def read_landed_feed(landing: LandingZone, feed: FileFeed) -> DataFrame:
    """Read all of a feed's landed data, renaming its timestamp column to `ingested_at`."""
    return landing.read_feed(feed).withColumnRenamed(feed.stamp, "ingested_at")


def build_feed_rules(feed: FileFeed) -> Rules:
    """Build rules that require non-null key columns and keep the latest row per key by `ingested_at`."""
    return Rules(not_null=feed.keys, dedup_keys=feed.keys, order_by=("ingested_at",))


def latest_started_tenancies(tenancies: DataFrame) -> DataFrame:
    """Return the latest record per tenancy among those with a non-null start date."""
    return keep_latest(
        tenancies.where("start_date IS NOT NULL"), ["tenancy_id"], ["updated_at"]
    )


def with_lifetime_repair_count(repairs: DataFrame) -> DataFrame:
    """Add the property's total repair count to each repair. The count is null when `property_id` is null."""
    return with_key_count(repairs, ["property_id"], "repair_count_lifetime")


def booked_transactions(ledger: DataFrame) -> DataFrame:
    """Return posted or settled entries. Pending, reversed and cancelled entries represent no movement of funds."""
    return ledger.where(col("status").isin(*BOOKED_STATUSES))


# ROW_RULES contains only the rules that filter rows; BUSINESS_RULES is the full set.
ROW_RULES: BusinessRules = {
    "tenancy_records": latest_started_tenancies,
    "financial_transactions": booked_transactions,
}
BUSINESS_RULES: BusinessRules = {
    **ROW_RULES,
    "repair_history": with_lifetime_repair_count,
}


def transform_warehouse_table(
    raw_df: DataFrame,
    source: WarehouseTable,
    business_rules: BusinessRules = BUSINESS_RULES,
) -> DataFrame:
    """Cleanse a warehouse table and apply its registered business rule, if any."""
    rule = business_rules.get(source.name)
    return rule(cleanse(raw_df)) if rule else cleanse(raw_df)


def parse_endpoint_items(pulls: Pulls, endpoint: Endpoint) -> DataFrame:
    """Return all items from an endpoint, typed and flattened, including duplicates."""
    items = pulls.items(endpoint.name)
    return items.select(
        *[
            quoted(name) + (".*" if name in endpoint.flatten else "")
            for name in items.columns
        ]
    )


def deduplicate_items(items: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Keep the last item received for each key, with the key's occurrence count in `_copies`."""
    return keep_latest(items, endpoint.keys, ITEM_ORDER, {"_copies": count("*")}).drop(
        *ITEM_ORDER
    )


def cast_and_deduplicate_tenancies(
    bronze_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Keep the latest Bronze record per tenancy and cast its start and end date strings to dates."""
    latest_df = keep_latest(
        bronze_df.where("tenancy_id IS NOT NULL"), ["tenancy_id"], ["updated_at"]
    )
    date_casts = {
        name: expr(strict_cast_sql(f"trim({name})", DateType()))
        for name in ("start_date", "end_date")
    }
    return latest_df.withColumns(
        {
            **date_casts,
            "ingested_at": timestamp_ntz_literal(run_time),
            "ingested_date": lit(run_time.date()),
        }
    )


class SilverOnDemand:
    """A table provider that computes Silver tables from their sources on demand, without publishing them.

    This allows column pruning, so a report reads only the source columns it needs. Repairs omit the
    lifetime count, which each report computes itself.

    Set `reread` if a table may be scanned more than once, e.g. by a join checking for skewed keys.
    Large tables that need more than cleansing are then materialized in the shared scratch directory.
    """

    def __init__(
        self,
        registry: Registry,
        systems: Systems,
        run_time: datetime,
        reread: bool = False,
    ):
        self._registry = registry
        self._systems = systems
        self._run_time = run_time
        self._reread = reread

    def table(self, name: str) -> DataFrame:
        source = self._registry.source_of(name)
        if isinstance(source, FileFeed):
            df = apply_rules(
                read_landed_feed(self._systems.landing, source),
                build_feed_rules(source),
            )
        elif isinstance(source, WarehouseTable):
            df = transform_warehouse_table(
                self._systems.warehouse.read(source), source, ROW_RULES
            )
        else:
            pulls = Pulls.of(self._systems.api, [source])
            df = deduplicate_items(parse_endpoint_items(pulls, source), source).drop(
                "_copies"
            )
        is_cleanse_only = (
            isinstance(source, WarehouseTable) and source.name not in ROW_RULES
        )
        if self._reread and not is_cleanse_only:
            df = materialize_if_large(df, "silver")
        return with_audit_columns(df, source.source_system, self._run_time)
