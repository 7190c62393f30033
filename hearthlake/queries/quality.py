"""Data quality queries for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from hearthlake.operators.cleanse import cleanse
from hearthlake.plans.silver import parse_endpoint_items
from hearthlake.quality import housing, profile
from hearthlake.quality.arrival import compute_watermark_losses
from hearthlake.quality.gates import quarantine_null_keys, quarantine_rule_violations
from hearthlake.quality.integrity import check_referential_integrity
from hearthlake.quality.rules import check_business_rules, check_rules
from hearthlake.queries.extracts import FEED_TABLES, WAREHOUSE_TABLES, Extracts
from hearthlake.runtime.tasks import run_concurrently
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.pulls import Pulls
from hearthlake.tables.lakehouse import Lakehouse


def tenant_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of each null, uniqueness and range rule in the tenant records from the API."""
    endpoint = HOUSING_REGISTRY.source_of("silver.tenants_api")
    tenants_df = parse_endpoint_items(
        Pulls.of(Extracts(spark, folder).systems.api, [endpoint]), endpoint
    )
    return check_rules(tenants_df, housing.TENANT_RULES).drop("rows_checked")


def business_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cleansed rows for which each business rule fails or evaluates to null."""
    tables = Extracts(spark, folder).raw_tables(
        {rule.table for rule in housing.BUSINESS_RULES}
    )
    return check_business_rules(
        {name: cleanse(df) for name, df in tables.items()}, housing.BUSINESS_RULES
    )


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphaned foreign keys across the warehouse, the file feeds and the API."""
    extracts = Extracts(spark, folder)
    tables, tenants_df = run_concurrently(
        spark,
        lambda: extracts.raw_tables([*FEED_TABLES, *WAREHOUSE_TABLES]),
        lambda: extracts.silver()["tenants_api"],
    )
    return check_referential_integrity(
        {**tables, "tenants_api": tenants_df}, housing.FOREIGN_KEYS
    )


def null_ratio_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls and blank strings in every column of the file feeds and the warehouse tables."""
    return profile.null_profile(
        Extracts(spark, folder).raw_tables([*FEED_TABLES, *WAREHOUSE_TABLES])
    )


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of each ID column in the large source tables."""
    large_tables = [
        "repair_history",
        "financial_transactions",
        "tenancy_records",
        "compliance_records",
        *FEED_TABLES,
    ]
    return profile.estimate_key_cardinality(
        Extracts(spark, folder).raw_tables(large_tables)
    )


def approx_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest percentile-based bounds for a range rule on repair costs, per category."""
    repairs_df = cleanse(Extracts(spark, folder).raw("repair_history"))
    bounds_df = profile.compute_percentile_bounds(
        repairs_df, ["category"], "cost_pence"
    )
    return bounds_df.withColumnsRenamed(
        {name: f"{name}_pence" for name in ("low", "median", "high")}
    )


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the date and size strings that would become null when cast."""
    tables = Extracts(spark, folder).raw_tables(housing.TEXT_CASTS)
    return profile.cast_failures(
        {name: cleanse(df) for name, df in tables.items()}, housing.TEXT_CASTS
    )


def watermark_blind_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that a high watermark on `ingested_at` would skip, per feed and landing date."""
    return compute_watermark_losses(
        Extracts(spark, folder).raw_tables(FEED_TABLES), "ingested_at"
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Classify duplicate tenancy IDs as exact duplicates, successive versions or conflicts."""
    return profile.classify_duplicate_keys(
        cleanse(Extracts(spark, folder).raw("tenancy_records")),
        ["tenancy_id"],
        "updated_at",
    )


def key_reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the landed property updates that have a null in any key column."""
    lake = Lakehouse.scratch(spark)
    feed = HOUSING_REGISTRY.source_of("silver.property_updates")
    updates_df = Extracts(spark, folder).raw(feed.path)
    quarantine_null_keys(
        lake,
        updates_df,
        feed.keys,
        "bronze.property_updates",
        "quarantine.property_updates",
    )
    return lake.table("quarantine.property_updates")


def repair_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the repairs that fail the quality gate and return them with all failure reasons."""
    lake = Lakehouse.scratch(spark)
    tables = Extracts(spark, folder).raw_tables(
        ["repair_history", "property_details", "contractor_info"]
    )
    parent_tables = {
        "property_id": tables["property_details"],
        "contractor_id": tables["contractor_info"],
    }
    quarantine_rule_violations(
        lake,
        tables["repair_history"],
        housing.REPAIR_RULES,
        parent_tables,
        "silver.repairs",
        "quarantine.repairs",
    )
    return lake.table("quarantine.repairs").select(
        "repair_id", "property_id", "contractor_id", "cost_pence", "reasons"
    )
