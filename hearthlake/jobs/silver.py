"""The three ingestion jobs. Each refreshes its Silver tables concurrently, preserving columns from earlier loads."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, expr

from hearthlake.jobs.bronze import LANDING_DATE, copy_to_bronze
from hearthlake.jobs.run_log import LoadResult, retried
from hearthlake.operators.transform import apply_rules_with_metrics
from hearthlake.plans import silver
from hearthlake.runtime.tasks import (
    RetryPolicy,
    map_concurrently,
    retry,
    run_concurrently,
)
from hearthlake.sources.files import LandingZone
from hearthlake.sources.pulls import FAILED, Api, Pulls
from hearthlake.sources.registry import Endpoint, FileFeed, Registry, WarehouseTable
from hearthlake.sources.systems import Systems
from hearthlake.sources.warehouse import Warehouse
from hearthlake.tables.destinations import Destination
from hearthlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

PULL_AUDIT = "audit.api_pulls"


def load_feeds(
    lake: Lakehouse, landing: LandingZone, feeds: Sequence[FileFeed], run_time: datetime
) -> list[LoadResult]:
    """Load landed files: cleanse them, reject rows with incomplete keys and keep the latest record per key."""

    def load_feed(feed: FileFeed) -> LoadResult:
        df, metrics = apply_rules_with_metrics(
            silver.read_landed_feed(landing, feed), silver.build_feed_rules(feed)
        )
        rows_written = lake.overwrite(
            feed.target,
            silver.with_audit_columns(df, feed.source_system, run_time),
            keep_columns=True,
        )
        if rows_rejected := metrics.get["rows_rejected"]:
            log.warning(
                "%s: rejected %d rows without %s",
                feed.name,
                rows_rejected,
                " or ".join(feed.keys),
            )
        return LoadResult(feed.name, feed.target, rows_written, **metrics.get)

    return _load_concurrently(lake, load_feed, feeds)


def load_warehouse_tables(
    lake: Lakehouse,
    warehouse: Warehouse,
    tables: Sequence[WarehouseTable],
    run_time: datetime,
    business_rules: silver.BusinessRules = silver.BUSINESS_RULES,
) -> list[LoadResult]:
    """Load warehouse tables or queries: cleanse them and apply the business rule registered for each.

    A remote table is first copied to Bronze, so that it is extracted once and later reads see a stable snapshot.
    """

    def load_table(source: WarehouseTable) -> LoadResult:
        if warehouse.is_remote:
            raw_df = copy_to_bronze(lake, warehouse, source, run_time.date()).drop(
                LANDING_DATE
            )
        else:
            raw_df = warehouse.read(source)
        df = silver.with_audit_columns(
            silver.transform_warehouse_table(raw_df, source, business_rules),
            source.source_system,
            run_time,
        )
        write = partial(lake.overwrite, source.target, df, keep_columns=True)
        if source.name not in business_rules:
            rows_written = rows_read = write()
        else:
            rows_written, rows_read = run_concurrently(lake.spark, write, raw_df.count)
        return LoadResult(source.name, source.target, rows_written, rows_read)

    return _load_concurrently(lake, load_table, tables)


def load_endpoints(
    lake: Lakehouse, api: Api, endpoints: Sequence[Endpoint], run_time: datetime
) -> list[LoadResult]:
    """Load API endpoints, keeping the most recently delivered item per key from complete pulls.

    If an endpoint returns no items, its table is left unchanged, since an outage is more likely than an
    empty source. The status of every pull, and the page of any failure, is written to `audit.api_pulls`.
    """
    if not endpoints:
        return []
    pulls = Pulls.of(api, endpoints)

    def load_endpoint(endpoint: Endpoint) -> LoadResult:
        items_df = silver.parse_endpoint_items(pulls, endpoint)
        if (
            lake.keeps_elsewhere(endpoint.target)
            and lake.exists(endpoint.target)
            and items_df.isEmpty()
        ):
            return LoadResult(endpoint.name, endpoint.target, 0, 0)
        observation = Observation()
        latest_df = silver.deduplicate_items(items_df, endpoint)
        df = latest_df.observe(
            observation, expr("coalesce(sum(_copies), 0) AS items")
        ).drop("_copies")
        df = silver.with_audit_columns(df, endpoint.source_system, run_time)
        rows_written = lake.overwrite(
            endpoint.target, df, keep_columns=True, skip_empty=True
        )
        return LoadResult(
            endpoint.name, endpoint.target, rows_written, observation.get["items"]
        )

    write_audit = partial(
        _audit_pulls, lake, pulls, [endpoint.name for endpoint in endpoints]
    )
    failure_counts, results = run_concurrently(
        lake.spark,
        write_audit,
        partial(_load_concurrently, lake, load_endpoint, endpoints),
    )
    return [
        replace(result, pulls_failed=failure_counts[result.source])
        for result in results
    ]


def load_all(
    lake: Lakehouse, registry: Registry, systems: Systems, run_time: datetime
) -> list[LoadResult]:
    """Run the three ingestion jobs concurrently, without writing to the run log."""
    jobs = [
        (load_feeds, systems.landing, registry.feeds),
        (load_warehouse_tables, systems.warehouse, registry.tables),
        (load_endpoints, systems.api, registry.endpoints),
    ]
    actions = [
        partial(job, lake, system, sources, run_time)
        for job, system, sources in jobs
        if sources
    ]
    return [
        result
        for results in run_concurrently(lake.spark, *actions)
        for result in results
    ]


def load_dated_tenancies(
    bronze_df: DataFrame,
    target: Destination,
    run_time: datetime,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> int:
    """Turn Bronze tenancy files into one row per tenancy with real dates, partitioned by the run's day."""
    return retry(
        lambda: target.write(
            silver.cast_and_deduplicate_tenancies(bronze_df, run_time),
            ["ingested_date"],
        ),
        *retry_policy,
    )


def _load_concurrently(
    lake: Lakehouse, load: Callable[..., LoadResult], sources: Sequence
) -> list[LoadResult]:
    return map_concurrently(
        lake.spark,
        lambda source: retried(lake, source.target, partial(load, source)),
        sources,
    )


def _audit_pulls(
    lake: Lakehouse, pulls: Pulls, endpoints: Sequence[str]
) -> dict[str, int]:
    failure_metrics = Observation()
    count_exprs = [
        count_if((col("endpoint") == name) & (col("status") == FAILED)).alias(name)
        for name in endpoints
    ]
    lake.append(
        PULL_AUDIT,
        pulls.audit().observe(failure_metrics, *count_exprs),
        ["endpoint"],
        replacing={"endpoint": endpoints},
    )
    for name, count in failure_metrics.get.items():
        if count:
            log.warning(
                "%s: %d pulls failed; %s has their pages", name, count, PULL_AUDIT
            )
    return failure_metrics.get
