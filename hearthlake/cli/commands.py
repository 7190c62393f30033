"""CLI command handlers. Each returns True on success and False on failure."""

import os
from argparse import Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.jobs.bronze import LANDING_DATE, reload_date_range
from hearthlake.jobs.configured import run_configured
from hearthlake.jobs.curated import curate_files
from hearthlake.jobs.daily import run_daily_pipeline, run_single_job, run_reports
from hearthlake.jobs.incremental import run_incremental
from hearthlake.jobs.run_log import (
    FAILED,
    JobOutcome,
    summarize_job_health,
    read_run_log,
    format_run_label,
)
from hearthlake.plans.job_health import build_health_report
from hearthlake.queries.listing import discover_queries
from hearthlake.reconciliation.release import check_release, get_staging_table_names
from hearthlake.reconciliation.reports import compute_defect_trend, report_defects
from hearthlake.reconciliation.rows import MATCHED
from hearthlake.reconciliation.scripts import (
    read_scripts,
    build_release_tables,
    run_scripts,
)
from hearthlake.sources.control import MAX_JOBS
from hearthlake.sources.files import read_files
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.registry import Registry
from hearthlake.sources.systems import (
    Systems,
    destinations,
    load_settings,
    read_settings,
)
from hearthlake.streaming.silver import stream_feed
from hearthlake.tables import merges
from hearthlake.tables.destinations import RoutedLakehouse
from hearthlake.tables.lakehouse import Lakehouse


def daily(spark: SparkSession, options: Namespace) -> bool:
    """Refresh Silver from all sources, then Gold."""
    if options.job:
        return _report_outcomes(
            run_single_job(*_open(spark, options), options.run_time, options.job)
        )
    return _report_outcomes(
        run_daily_pipeline(
            *_open(spark, options), options.run_time, resume=not options.redo
        )
    )


def reports(spark: SparkSession, options: Namespace) -> bool:
    """After the daily run, refresh dashboards, snapshots, scores, history and audits."""
    if options.job:
        return _report_outcomes(
            run_single_job(*_open(spark, options), options.run_time, options.job)
        )
    return _report_outcomes(
        run_reports(*_open(spark, options), options.run_time, resume=not options.redo)
    )


def configured(spark: SparkSession, options: Namespace) -> bool:
    """Run the control table's loads in dependency order."""
    lake, _, systems = _open(spark, options)
    return _report_outcomes(
        run_configured(
            lake, systems, _rows(spark, options.control), options.run_time, options.job
        )
    )


def incremental(spark: SparkSession, options: Namespace) -> bool:
    """Incrementally load the rows above each source's watermark."""
    lake, _, systems = _open(spark, options)
    return _report_outcomes(
        run_incremental(lake, systems, _rows(spark, options.control), options.run_time)
    )


def stream(spark: SparkSession, options: Namespace) -> bool:
    """Merge a feed's newly landed files into its Silver table."""
    lake, registry, systems = _open(spark, options)
    feed = registry.feed(options.feed)
    stream_df = systems.landing.stream_feed(feed, options.files_per_batch)
    stream_feed(lake, stream_df, feed, options.every).awaitTermination()
    print(f"{feed.target}: {lake.row_count(feed.target)} rows")
    return True


def reload(spark: SparkSession, options: Namespace) -> bool:
    """Cleanse a feed for a range of landing dates and overwrite those Bronze partitions."""
    lake, registry, systems = _open(spark, options)
    feed = registry.feed(options.feed)
    raw_df = systems.landing.read(
        feed.path, LANDING_DATE, feed.schema, feed.file_format, feed.multi_line
    )
    target = f"bronze.{feed.name}"
    rows_written = reload_date_range(
        lake,
        target,
        raw_df,
        feed.keys,
        *options.days,
        format_run_label(options.run_time),
    )
    print(f"{target}: {rows_written} rows")
    return True


def curate(spark: SparkSession, options: Namespace) -> bool:
    """Consolidate date folders of small CSV, JSON and Parquet files into one table."""
    schema = StructType.fromDDL(options.schema)
    rows_written = curate_files(
        Lakehouse(spark, options.lakehouse), options.folder, schema, options.table
    )
    print(f"{options.table}: {rows_written} rows")
    return True


def reconcile(spark: SparkSession, options: Namespace) -> bool:
    """Compare two tables by key and store the defects and changed values."""
    lake = Lakehouse(spark, options.lakehouse)
    dfs = _rows(spark, options.source), _rows(spark, options.target)
    counts = report_defects(
        lake,
        options.subject,
        *dfs,
        options.key,
        options.compare,
        format_run_label(options.run_time),
    )
    for outcome, key_count in counts.items():
        print(f"{outcome:20}{key_count}")
    total = sum(counts.values())
    accuracy = 100 * counts[MATCHED] / total if total else 100
    print(f"accuracy: {accuracy:.3f}%")
    return accuracy >= options.min_accuracy


def release(spark: SparkSession, options: Namespace) -> bool:
    """Validate a migration by comparing the source and target dumps."""
    lake = Lakehouse(spark, options.lakehouse)
    source_df = _rows(spark, options.source)
    target_df = _rows(spark, options.target)
    result = check_release(
        lake, options.subject, source_df, target_df, options.key, options.release_id
    )
    result.checks.show(result.checks.count(), truncate=False)
    for drift in result.schema_differences:
        print(f"schema: {drift.column_name} {drift.issue}")
    passed = result.passed
    if options.scripts:
        scripts = read_scripts(spark, options.scripts, source_df.columns)
        tables = build_release_tables(
            *map(lake.table, get_staging_table_names(options.subject)),
            options.run_time.date(),
        )
        failed_df = run_scripts(lake, scripts, tables, options.release_id).where(
            "status <> 'PASSED'"
        )
        failed_df.orderBy("script").show(len(scripts), truncate=False)
        passed = passed and failed_df.isEmpty()
    print(f"release {options.release_id}: {'PASSED' if passed else 'FAILED'}")
    return passed


def status(spark: SparkSession, options: Namespace) -> bool:
    """Summarize each job's recent runs from the run log."""
    summary_df = summarize_job_health(
        Lakehouse(spark, options.lakehouse),
        options.run_time.date() - timedelta(options.days),
    )
    summary_df.orderBy("job_id").show(MAX_JOBS, truncate=60)
    return summary_df.where(f"last_status = '{FAILED}'").isEmpty()


def health(spark: SparkSession, options: Namespace) -> bool:
    """Report each job's failures, durations and row count anomalies across the full run log."""
    build_health_report(read_run_log(Lakehouse(spark, options.lakehouse))).orderBy(
        "job_id"
    ).show(MAX_JOBS, truncate=60)
    return True


def trend(spark: SparkSession, options: Namespace) -> bool:
    """Count the new, fixed and persisting defects between two stored runs of `reconcile`."""
    lake = Lakehouse(spark, options.lakehouse)
    defects_df = compute_defect_trend(
        lake,
        options.subject,
        options.key,
        format_run_label(options.since),
        format_run_label(options.run_time),
    )
    counts = dict(defects_df.groupBy("trend").count().collect())
    for category in ("NEW", "FIXED", "PERSISTING"):
        print(f"{category:20}{counts.get(category, 0)}")
    return "NEW" not in counts


def compact(spark: SparkSession, options: Namespace) -> bool:
    """Compact each table into a few files in a single folder, so that its other folders can be expired."""
    lake = Lakehouse(spark, options.lakehouse)
    for table_name in options.tables:
        print(
            f"{table_name} now uses only {merges.compact(lake, table_name) or 'its schema'}"
        )
    return True


def query(spark: SparkSession, options: Namespace) -> bool:
    """Run one query on a folder of extracts."""
    result_df = discover_queries()[options.name](spark, options.extracts)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=40)
    return True


def _open(
    spark: SparkSession, options: Namespace
) -> tuple[Lakehouse, Registry, Systems]:
    if not options.settings:
        return (
            Lakehouse(spark, options.lakehouse),
            HOUSING_REGISTRY,
            Systems.from_extracts(spark, options.extracts),
        )
    lake = RoutedLakehouse(
        spark,
        options.lakehouse,
        destinations(read_settings(spark, options.settings, os.environ)),
    )
    return lake, *load_settings(lake, options.settings, os.environ)


def _rows(spark: SparkSession, table_or_path: str) -> DataFrame:
    """Read `table_or_path` as a path if it contains a slash, otherwise as a catalog table."""
    return (
        read_files(spark, table_or_path)
        if "/" in table_or_path
        else spark.table(table_or_path)
    )


def _report_outcomes(outcomes: Sequence[JobOutcome]) -> bool:
    for outcome in outcomes:
        print(f"{outcome.status:10}{outcome.job_id}  {outcome.message or ''}".rstrip())
        for load in outcome.loads:
            print(f"{'':12}{load.target}: {load.rows_written} rows")
    return all(outcome.status != FAILED for outcome in outcomes)
