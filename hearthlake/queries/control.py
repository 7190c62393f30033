"""Metadata-driven jobs and reports based on the control table."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.jobs.configured import run_configured
from hearthlake.operators.transform import Rules, apply_rules
from hearthlake.plans.dependencies import find_downstream_jobs, plan_execution_waves
from hearthlake.plans.job_health import build_health_report
from hearthlake.quality.control import (
    check_configured_rules,
    detect_configured_schema_drift,
)
from hearthlake.queries.extracts import (
    FEED_TABLES,
    RUN_TIME,
    WAREHOUSE_TABLES,
    Extracts,
)
from hearthlake.runtime.frames import local_frame
from hearthlake.tables.lakehouse import Lakehouse

CONTROL_TABLE = "etl_config"

LETTINGS_RULES = """{
    "casts": {"start_date": "date", "end_date": "date"},
    "filters": ["status <> 'SUSPENDED'"],
    "not_null": ["tenancy_id", "start_date"],
    "range": {"rent_pence": [1, 200000]},
    "dedup_keys": ["tenancy_id"],
    "order_by": "updated_at"
}"""


def metadata_driven_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every configured load against empty targets and return each job's status and row counts."""
    extracts = Extracts(spark, folder)
    outcomes = run_configured(
        Lakehouse.scratch(spark),
        extracts.systems,
        extracts.raw(CONTROL_TABLE),
        RUN_TIME,
    )
    report_rows = [
        (outcome.job_id, outcome.status, *outcome.counts, outcome.message)
        for outcome in outcomes
    ]
    schema = "job_id string, status string, rows_read bigint, rows_rejected bigint, rows_written bigint, message string"
    return local_frame(spark, report_rows, schema)


def config_rules_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the tenancy records using JSON rules, with no table-specific code."""
    return apply_rules(
        Extracts(spark, folder).raw("tenancy_records"), Rules.parse(LETTINGS_RULES)
    )


def config_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rule violations in each configured job's source table."""
    return check_configured_rules(*_load_control_and_sources(spark, folder))


def schema_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report drift between the source schemas and those declared in the control table."""
    return detect_configured_schema_drift(*_load_control_and_sources(spark, folder))


def dependency_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Group configured jobs that can run concurrently, and flag those blocked by a cycle or unknown dependency."""
    return plan_execution_waves(Extracts(spark, folder).raw(CONTROL_TABLE))


def failure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the downstream jobs and tables that each configured job would block if it failed."""
    return find_downstream_jobs(Extracts(spark, folder).raw(CONTROL_TABLE))


def job_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize failures, durations and drops or spikes in rows written for each recurring job in the run history."""
    return build_health_report(Extracts(spark, folder).raw("job_runs"), job="job_key")


def _load_control_and_sources(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, DataFrame]]:
    tables = Extracts(spark, folder).raw_tables(
        [CONTROL_TABLE, *FEED_TABLES, *WAREHOUSE_TABLES]
    )
    return tables.pop(CONTROL_TABLE), tables
