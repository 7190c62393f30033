"""Queries for dashboard metrics and model scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthlake.models.repair_cost import expected_costs
from hearthlake.models.sla_breach import breach_risks
from hearthlake.plans import dashboards, gold
from hearthlake.queries.extracts import RUN_TIME, Extracts


def occupancy_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """The occupancy rate per region and month."""
    return dashboards.occupancy_by_month(Extracts(spark, folder).silver())


def property_360_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property view with one row per property, so it can be summed without double counting."""
    return dashboards.current_properties(
        Extracts(spark, folder).silver(*gold.PROPERTY_360.inputs), RUN_TIME.date()
    )


def contractor_sla_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Count SLA breaches, overdue requests and late completions per contractor and region."""
    silver = Extracts(spark, folder).silver(*gold.MAINTENANCE_OPS.inputs, reread=True)
    return dashboards.contractor_service_levels(gold.maintenance_ops(silver, RUN_TIME))


def compliance_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Count properties whose latest certificate is expired, expiring soon or valid, per region and certificate type."""
    silver = Extracts(spark, folder).silver("compliance_records", "property_details")
    return dashboards.compliance_by_region(silver, RUN_TIME.date())


def housing_support_caseload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's property count, document count and overcrowding flag."""
    return dashboards.support_caseload(
        Extracts(spark, folder).silver(*gold.HOUSING_SUPPORT.inputs)
    )


def repeat_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return repair totals per property, including repeat visits for the same category within 30 days."""
    return dashboards.repeat_repairs(Extracts(spark, folder).silver())


def regional_income_and_repair_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger income against repair spend per region and month."""
    silver = Extracts(spark, folder).silver(
        "financial_transactions", "repair_history", "property_details"
    )
    return dashboards.income_and_repair_spend(silver)


def gold_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the join fan-out per property in the property and compliance views."""
    table_names = (
        "property_details",
        "compliance_records",
        "occupancy_api",
        "tenant_change_requests",
    )
    return dashboards.estimate_join_fanout(Extracts(spark, folder).silver(*table_names))


def json_details_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the JSON details of tenant change requests into one row per requested change."""
    return dashboards.requested_changes(Extracts(spark, folder).silver())


def sla_breach_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score June's maintenance requests for SLA breach risk, using a model trained on earlier months."""
    lake = Extracts(spark, folder).publish_silver(["maintenance_requests_api"])
    return breach_risks(
        lake.table("silver.maintenance_requests_api"), date(2025, 6, 1), RUN_TIME
    )


def repair_cost_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the cost of 2025 repairs and flag outliers, using a model trained on earlier years."""
    return expected_costs(
        Extracts(spark, folder).raw("repair_history"), date(2025, 1, 1)
    )
