"""Queries that publish Gold tables: individual datasets, the Gold job and the full daily pipeline."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthlake.jobs.daily import run_daily_pipeline
from hearthlake.jobs.gold import (
    CERTIFICATE_SNAPSHOTS,
    describe_gold,
    describe_published_table,
    publish_gold,
    refresh_gold,
    refresh_gold_from_settings,
    snapshot_certificates,
)
from hearthlake.jobs.runs import require_success
from hearthlake.operators.cleanse import cleanse
from hearthlake.operators.enrich import Dimension, enrich
from hearthlake.plans import gold
from hearthlake.queries.extracts import RUN_TIME, Extracts
from hearthlake.runtime.frames import local_frame, union_all
from hearthlake.runtime.scratch import scratch_space
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.registry import GoldTable
from hearthlake.tables.lakehouse import Lakehouse

ENVIRONMENTS = {
    name: f"file:{Path(__file__).with_name('environments')}/{name}.json"
    for name in ("prod", "qa")
}


def daily_lakehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline on an empty lakehouse and return each Silver and Gold table with its job and row count."""
    outcomes = run_daily_pipeline(
        Lakehouse.scratch(spark),
        HOUSING_REGISTRY,
        Extracts(spark, folder).systems,
        RUN_TIME,
    )
    require_success(outcomes)
    report_rows = [
        (load.target, outcome.job_id, load.rows_written)
        for outcome in outcomes
        for load in outcome.loads
    ]
    return local_frame(
        spark, report_rows, "table_name string, job string, row_count bigint"
    )


def silver_to_gold_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the four daily Gold tables and summarize them per region."""
    lake = Extracts(spark, folder).publish_silver(
        name for dataset in gold.DAILY_DATASETS for name in dataset.inputs
    )
    refresh_gold(lake, RUN_TIME)
    return describe_gold(lake)


def gold_from_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the Gold tables configured for the prod and qa environments, then summarize the stored tables."""
    lake = Extracts(spark, folder).publish_silver(
        name for dataset in gold.DAILY_DATASETS for name in dataset.inputs
    )
    tables_by_env = {
        name: refresh_gold_from_settings(lake, path, RUN_TIME)
        for name, path in ENVIRONMENTS.items()
    }
    return union_all(
        describe_published_table(lake, table).select(
            lit(environment).alias("environment"), "*"
        )
        for environment, tables in tables_by_env.items()
        for table in tables
    )


def gold_property_360(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the property view and return its main columns."""
    return _publish_and_read(spark, folder, gold.PROPERTY_360).select(
        *("property_id", "region", "address", "property_type", "property_status"),
        *(
            "tenancy_id",
            "tenant_id",
            "tenancy_status",
            "repair_count_lifetime",
            "last_repair_date",
        ),
        *("certificate_id", "certificate_type", "expiry_date"),
        *("as_of_date", "occupied_units", "available_units", "gold_refreshed_at"),
    )


def gold_maintenance_ops(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the maintenance view and return its main columns."""
    return _publish_and_read(spark, folder, gold.MAINTENANCE_OPS).select(
        *(
            "request_id",
            "property_id",
            "contractor_id",
            "category",
            "priority",
            "due_date",
            "completed_at",
        ),
        *("contractor_status", "rating", "contractor_name", "trade"),
        *("region", "property_type", "sla_status", "gold_refreshed_at"),
    )


def gold_compliance_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the compliance view and return its main columns."""
    return _publish_and_read(spark, folder, gold.COMPLIANCE_AUDIT).select(
        *(
            "certificate_id",
            "property_id",
            "certificate_type",
            "expiry_date",
            "outcome",
            "region",
            "property_type",
        ),
        *(
            "change_request_id",
            "request_type",
            "request_status",
            "compliance_status",
            "gold_refreshed_at",
        ),
    )


def gold_housing_support(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tenant housing support view and return its main columns."""
    return _publish_and_read(spark, folder, gold.HOUSING_SUPPORT).select(
        *(
            "tenant_id",
            "full_name",
            "email",
            "tenancy_id",
            "property_id",
            "tenancy_status",
        ),
        *("as_of_date", "region", "occupied_units", "available_units"),
        *("document_id", "doc_type", "gold_refreshed_at"),
    )


def gold_tenancy_360(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tenancy view and return its main columns."""
    return _publish_and_read(spark, folder, gold.TENANCY_360).select(
        *(
            "property_id",
            "tenancy_id",
            "tenant_id",
            "effective_date",
            "region",
            "property_type",
        ),
        *("request_id", "due_date", "certificate_id", "expiry_date"),
    )


def gold_snapshot_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return certificate snapshots for 1 June and 1 July. July runs twice to show the write is idempotent."""
    lake = Lakehouse.scratch(spark)
    silver = Extracts(spark, folder).silver("compliance_records", "property_details")
    for snapshot_time in (datetime(2025, 6, 1, 9), RUN_TIME, RUN_TIME):
        snapshot_certificates(lake, silver, snapshot_time)
    return lake.table(CERTIFICATE_SNAPSHOTS)


def enrich_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich every repair with the property and contractor dimensions, prefixing conflicting column names."""
    tables = Extracts(spark, folder).raw_tables(
        ["repair_history", "property_details", "contractor_info"]
    )
    repairs_df, properties_df, contractors_df = map(cleanse, tables.values())
    return enrich(
        repairs_df.select(
            "repair_id",
            "property_id",
            "contractor_id",
            "category",
            "cost_pence",
            "updated_at",
        ),
        [
            Dimension(
                properties_df,
                gold.PROPERTY_KEY,
                "property_",
                columns=["region", "property_type", "updated_at"],
            ),
            Dimension(
                contractors_df,
                gold.CONTRACTOR_KEY,
                "contractor_",
                columns=["contractor_name", "region", "updated_at"],
            ),
        ],
    )


def _publish_and_read(
    spark: SparkSession, folder: str, dataset: gold.Dataset
) -> DataFrame:
    lake = Lakehouse.scratch(spark)
    with scratch_space(spark):
        silver = Extracts(spark, folder).silver(*dataset.inputs, reread=True)
        publish_gold(lake, silver, RUN_TIME, [GoldTable(dataset.name, dataset.target)])
    return lake.table(dataset.target)
