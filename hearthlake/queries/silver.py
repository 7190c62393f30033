"""Bronze and Silver queries covering single-table loads and the three end-to-end ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.jobs.bronze import copy_to_date_folder
from hearthlake.jobs.silver import (
    load_dated_tenancies,
    load_endpoints,
    load_feeds,
    load_warehouse_tables,
)
from hearthlake.plans.silver import cast_and_deduplicate_tenancies
from hearthlake.queries.extracts import RUN_TIME, Extracts
from hearthlake.runtime.frames import local_frame
from hearthlake.runtime.scratch import new_scratch_path
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.pulls import Pulls
from hearthlake.sources.registry import WarehouseTable
from hearthlake.tables.destinations import Destination
from hearthlake.tables.lakehouse import Lakehouse

MAJOR_REPAIRS = WarehouseTable(
    database="REPAIR_DB",
    schema="CORE",
    table="MAJOR_REPAIRS",
    target="silver.major_repairs",
    query="SELECT repair_id, property_id, category, repair_date, cost_pence FROM repair_history"
    " WHERE cost_pence >= 100000 OR priority = 'EMERGENCY'",
)


def files_to_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four file feeds, and report the rows read, rejected, superseded and written for each."""
    loads = load_feeds(
        Lakehouse.scratch(spark),
        Extracts(spark, folder).systems.landing,
        HOUSING_REGISTRY.feeds,
        RUN_TIME,
    )
    report_rows = [
        (
            load.source,
            load.rows_read,
            load.rows_rejected,
            load.rows_superseded,
            load.rows_written,
        )
        for load in loads
    ]
    schema = "source string, rows_read bigint, rows_rejected bigint, rows_superseded bigint, rows_written bigint"
    return local_frame(spark, report_rows, schema)


def warehouse_to_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six warehouse tables, and report the rows read and written for each."""
    warehouse = Extracts(spark, folder).systems.warehouse
    loads = load_warehouse_tables(
        Lakehouse.scratch(spark), warehouse, HOUSING_REGISTRY.tables, RUN_TIME
    )
    report_rows = [
        (load.source, source.source_system, load.rows_read, load.rows_written)
        for source, load in zip(HOUSING_REGISTRY.tables, loads)
    ]
    return local_frame(
        spark,
        report_rows,
        "source string, source_system string, rows_read bigint, rows_written bigint",
    )


def api_to_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the four API endpoints, and report the failed pulls, row counts and status for each."""
    loads = load_endpoints(
        Lakehouse.scratch(spark),
        Extracts(spark, folder).systems.api,
        HOUSING_REGISTRY.endpoints,
        RUN_TIME,
    )
    report_rows = [
        (
            load.source,
            load.pulls_failed,
            load.rows_read,
            "WRITTEN" if load.rows_read else "SKIPPED",
            load.rows_written,
        )
        for load in loads
    ]
    schema = "endpoint string, pulls_failed bigint, rows_pulled bigint, status string, rows_written bigint"
    return local_frame(spark, report_rows, schema)


def silver_tenant_change_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each tenant change request."""
    return _publish_and_read(spark, folder, "tenant_change_requests")


def silver_document_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each uploaded document."""
    return _publish_and_read(spark, folder, "document_uploads")


def silver_property_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest ingested record for each property update."""
    return _publish_and_read(spark, folder, "property_updates")


def silver_operational_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each operational event."""
    return _publish_and_read(spark, folder, "operational_history")


def silver_property_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed property master data."""
    return _publish_and_read(spark, folder, "property_details")


def silver_contractor_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed contractor master data."""
    return _publish_and_read(spark, folder, "contractor_info")


def silver_compliance_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all safety certificate records after cleansing."""
    return _publish_and_read(spark, folder, "compliance_records")


def silver_tenancy_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each tenancy that has a start date."""
    return _publish_and_read(spark, folder, "tenancy_records")


def silver_repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every repair with its property's lifetime repair count."""
    return _publish_and_read(spark, folder, "repair_history")


def silver_financial_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posted and settled ledger entries."""
    return _publish_and_read(spark, folder, "financial_transactions")


def silver_tenants_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest API record for each tenant."""
    return _publish_and_read(spark, folder, "tenants_api")


def silver_occupancy_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest API occupancy record for each property and date."""
    return _publish_and_read(spark, folder, "occupancy_api")


def silver_maintenance_requests_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest API record for each maintenance request."""
    return _publish_and_read(spark, folder, "maintenance_requests_api")


def silver_contractor_status_api(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest API status record for each contractor."""
    return _publish_and_read(spark, folder, "contractor_status_api")


def api_pull_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report completeness and page, retry and item counts for every pull of every endpoint."""
    return Pulls(Extracts(spark, folder).raw("api_pages")).audit()


def bronze_to_silver_tenancy(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the Bronze tenancy records, cast their dates and write them to Silver under the run date."""
    silver_dest = Destination(
        path=new_scratch_path(spark, "silver-tenancy"), mode="overwrite"
    )
    bronze_df = Extracts(spark, folder).systems.landing.read(
        "tenancy_records", date_column=None
    )
    load_dated_tenancies(bronze_df, silver_dest, RUN_TIME)
    return silver_dest.read(
        spark, cast_and_deduplicate_tenancies(bronze_df, RUN_TIME).schema
    )


def warehouse_query_source(spark: SparkSession, folder: str) -> DataFrame:
    """Load high-cost and emergency repairs from a configured query instead of a full table."""
    lake = Lakehouse.scratch(spark)
    load_warehouse_tables(
        lake, Extracts(spark, folder).systems.warehouse, [MAJOR_REPAIRS], RUN_TIME
    )
    return lake.table(MAJOR_REPAIRS.target)


def warehouse_to_bronze_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the repair history unchanged to Bronze, twice for the same date to show that reruns are idempotent."""
    bronze_dest = Destination(
        path=new_scratch_path(spark, "bronze-repairs"), mode="overwrite"
    )
    warehouse = Extracts(spark, folder).systems.warehouse
    for _ in range(2):
        copy_to_date_folder(
            warehouse,
            HOUSING_REGISTRY.source_of("silver.repair_history"),
            bronze_dest,
            RUN_TIME.date(),
        )
    return spark.read.parquet(bronze_dest.path)


def _publish_and_read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Extracts(spark, folder).publish_silver([name]).table(f"silver.{name}")
