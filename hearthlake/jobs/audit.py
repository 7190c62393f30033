"""Audit source data quality and Silver completeness after a daily run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthlake.jobs.bronze import read_warehouse_snapshot
from hearthlake.jobs.run_log import LoadResult, format_run_label
from hearthlake.operators.cleanse import cleanse
from hearthlake.plans.silver import read_landed_feed
from hearthlake.quality import housing
from hearthlake.quality.integrity import check_referential_integrity
from hearthlake.quality.profile import cast_failures, null_profile
from hearthlake.quality.rules import check_business_rules
from hearthlake.reconciliation.reports import store_report
from hearthlake.reconciliation.totals import compute_key_coverage
from hearthlake.runtime.frames import union_all
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.sources.files import LandingZone
from hearthlake.sources.registry import FileFeed, Registry
from hearthlake.sources.systems import Systems
from hearthlake.tables.lakehouse import Lakehouse


def audit_sources(
    lake: Lakehouse, registry: Registry, systems: Systems, run_time: datetime
) -> list[LoadResult]:
    """Write the day's data quality results to five `audit` tables, keyed by run time for trend analysis."""
    raw_dfs = {
        feed.name: read_landed_feed(systems.landing, feed) for feed in registry.feeds
    }
    raw_dfs |= {
        table.name: read_warehouse_snapshot(
            lake, systems.warehouse, table, run_time.date()
        )
        for table in registry.tables
    }
    cleansed_dfs = {name: cleanse(df) for name, df in raw_dfs.items()}
    reference_dfs = {"tenants_api": lake.table("silver.tenants_api")}
    reports = {
        "null_profile": null_profile(raw_dfs),
        "orphans": check_referential_integrity(
            raw_dfs | reference_dfs, housing.FOREIGN_KEYS
        ),
        "business_rules": check_business_rules(cleansed_dfs, housing.BUSINESS_RULES),
        "cast_failures": cast_failures(cleansed_dfs, housing.TEXT_CASTS),
        "feed_keys": audit_feed_key_coverage(lake, systems.landing, registry.feeds),
    }

    def write_report(name: str) -> LoadResult:
        report_df = store_report(
            lake, f"audit.{name}", reports[name], format_run_label(run_time)
        )
        return LoadResult(name, f"audit.{name}", report_df.count())

    return map_concurrently(lake.spark, write_report, reports)


def audit_feed_key_coverage(
    lake: Lakehouse, landing: LandingZone, feeds: tuple[FileFeed, ...]
) -> DataFrame:
    """Return one row per feed showing whether its published Silver table contains every source key exactly once."""

    def compute_feed_coverage(feed: FileFeed) -> DataFrame:
        coverage_df = compute_key_coverage(
            cleanse(read_landed_feed(landing, feed)), lake.table(feed.target), feed.keys
        )
        return coverage_df.select(lit(feed.name).alias("source"), "*")

    return union_all(map_concurrently(lake.spark, compute_feed_coverage, feeds))
