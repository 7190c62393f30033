"""Compare the result of each query with its reference SQL."""

import pytest

from hearthlake.queries import (
    control,
    control_sql,
    dashboards,
    dashboards_sql,
    gold,
    gold_sql,
    history,
    history_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    silver,
    silver_sql,
)
from hearthlake.queries.listing import discover_queries
from tests.support import assert_matches_sql, settings

QUERIES_WITH_REFERENCE_SQL = [
    (silver.files_to_silver_job, silver_sql.FEED_LOAD_COUNTS),
    (silver.warehouse_to_silver_job, silver_sql.WAREHOUSE_LOAD_COUNTS),
    (silver.api_to_silver_job, silver_sql.ENDPOINT_LOAD_COUNTS),
    (silver.silver_tenant_change_requests, silver_sql.LATEST_CHANGE_REQUESTS),
    (silver.silver_document_uploads, silver_sql.LATEST_DOCUMENTS),
    (silver.silver_property_updates, silver_sql.LATEST_PROPERTY_UPDATES),
    (silver.silver_operational_history, silver_sql.LATEST_EVENTS),
    (silver.silver_property_details, silver_sql.CLEANSED_PROPERTIES),
    (silver.silver_contractor_info, silver_sql.CLEANSED_CONTRACTORS),
    (silver.silver_compliance_records, silver_sql.CLEANSED_CERTIFICATES),
    (silver.silver_tenancy_records, silver_sql.LATEST_STARTED_TENANCIES),
    (silver.silver_repair_history, silver_sql.REPAIRS_WITH_LIFETIME_COUNT),
    (silver.silver_financial_transactions, silver_sql.BOOKED_TRANSACTIONS),
    (silver.silver_tenants_api, silver_sql.LATEST_TENANTS),
    (silver.silver_occupancy_api, silver_sql.LATEST_OCCUPANCY),
    (silver.silver_maintenance_requests_api, silver_sql.LATEST_MAINTENANCE_REQUESTS),
    (silver.silver_contractor_status_api, silver_sql.LATEST_CONTRACTOR_STATUSES),
    (silver.api_pull_audit, silver_sql.PULL_AUDIT),
    (silver.bronze_to_silver_tenancy, silver_sql.TYPED_TENANCIES),
    (silver.warehouse_query_source, silver_sql.MAJOR_REPAIRS),
    (silver.warehouse_to_bronze_copy, silver_sql.BRONZE_REPAIRS),
    (gold.daily_lakehouse_run, gold_sql.DAILY_TABLE_SIZES),
    (gold.silver_to_gold_job, gold_sql.GOLD_ROWS_PER_REGION),
    (gold.gold_property_360, gold_sql.PROPERTY_360),
    (gold.gold_maintenance_ops, gold_sql.MAINTENANCE_OPS),
    (gold.gold_compliance_audit, gold_sql.COMPLIANCE_AUDIT),
    (gold.gold_housing_support, gold_sql.HOUSING_SUPPORT),
    (gold.gold_tenancy_360, gold_sql.TENANCY_360),
    (gold.gold_snapshot_partitions, gold_sql.CERTIFICATE_SNAPSHOTS),
    (gold.enrich_repairs, gold_sql.ENRICHED_REPAIRS),
    (dashboards.occupancy_kpi, dashboards_sql.OCCUPANCY_BY_MONTH),
    (dashboards.property_360_current, dashboards_sql.CURRENT_PROPERTIES),
    (dashboards.contractor_sla_kpi, dashboards_sql.CONTRACTOR_SERVICE_LEVELS),
    (dashboards.compliance_kpi, dashboards_sql.COMPLIANCE_BY_REGION),
    (dashboards.housing_support_caseload, dashboards_sql.SUPPORT_CASELOAD),
    (dashboards.repeat_repairs, dashboards_sql.REPEAT_REPAIRS),
    (
        dashboards.regional_income_and_repair_spend,
        dashboards_sql.INCOME_AND_REPAIR_SPEND,
    ),
    (dashboards.gold_fanout_audit, dashboards_sql.FANOUT_PER_PROPERTY),
    (dashboards.json_details_flatten, dashboards_sql.REQUESTED_CHANGES),
    (history.scd2_property_upsert, history_sql.UPSERTED_HISTORY),
    (history.scd2_daily_backfill, history_sql.DAILY_HISTORY),
    (history.scd2_point_in_time_lookup, history_sql.REQUESTS_WITH_STATE),
    (history.scd2_integrity_check, history_sql.HISTORY_VALIDATION),
    (quality.tenant_rule_report, quality_sql.TENANT_RULE_VIOLATIONS),
    (quality.business_rule_checks, quality_sql.BUSINESS_RULE_VIOLATIONS),
    (quality.referential_integrity_report, quality_sql.ORPHAN_COUNTS),
    (quality.null_ratio_profile, quality_sql.NULL_PROFILE),
    (quality.cast_failure_report, quality_sql.CAST_FAILURES),
    (quality.watermark_blind_spots, quality_sql.WATERMARK_LOSSES),
    (quality.duplicate_key_report, quality_sql.DUPLICATE_TENANCY_KEYS),
    (quality.key_reject_quarantine, quality_sql.NULL_KEY_UPDATES),
    (quality.repair_quality_gate, quality_sql.QUARANTINED_REPAIRS),
    (control.config_rules_transform, control_sql.DEDUPLICATED_TENANCIES),
    (control.config_quality_report, control_sql.CONFIGURED_RULE_VIOLATIONS),
    (control.schema_drift_check, control_sql.SCHEMA_DRIFT),
    (control.dependency_waves, control_sql.JOB_WAVES),
    (control.failure_impact, control_sql.DOWNSTREAM_JOBS),
    (reconciliation.patient_reconciliation, reconciliation_sql.PATIENT_HASH_DEFECTS),
    (
        reconciliation.patient_reconciliation_strict,
        reconciliation_sql.PATIENT_STRICT_DEFECTS,
    ),
    (reconciliation.defect_summary_accuracy, reconciliation_sql.PATIENTS_PER_OUTCOME),
    (reconciliation.column_delta_report, reconciliation_sql.PATIENT_COLUMN_DELTAS),
    (
        reconciliation.normalised_reconciliation,
        reconciliation_sql.MISMATCH_CLASSIFICATION,
    ),
    (reconciliation.migration_release_check, reconciliation_sql.RELEASE_CHECKS),
    (
        reconciliation.property_source_reconciliation,
        reconciliation_sql.FEED_MASTER_RECONCILIATION,
    ),
    (reconciliation.ledger_control_totals, reconciliation_sql.LEDGER_CONTROL_TOTALS),
    (reconciliation.feed_key_reconciliation, reconciliation_sql.FEED_KEY_COVERAGE),
    (reconciliation.release_defect_trend, reconciliation_sql.DEFECT_TREND),
    (gold.gold_from_settings, gold_sql.GOLD_PER_ENVIRONMENT),
    (control.job_health_report, control_sql.JOB_HEALTH),
]

# These results cannot be fully expressed in SQL. Each query is tested alongside the module it exercises.
QUERIES_WITHOUT_REFERENCE_SQL = [
    control.metadata_driven_run,
    dashboards.repair_cost_model,
    dashboards.sla_breach_model,
    quality.approx_key_profile,
    quality.approx_range_bounds,
    reconciliation.partition_checksum_reconciliation,
    reconciliation.sampled_accuracy_estimate,
    reconciliation.validation_script_suite,
]

QUERIES_WITH_JOINS = {
    silver.silver_repair_history,
    silver.api_pull_audit,
    gold.gold_property_360,
    gold.gold_compliance_audit,
    gold.gold_housing_support,
    gold.gold_maintenance_ops,
    gold.gold_tenancy_360,
    gold.enrich_repairs,
    history.scd2_point_in_time_lookup,
    quality.repair_quality_gate,
}

QUERIES_REPORTING_ZEROS = {
    gold.daily_lakehouse_run,
    control.config_quality_report,
    quality.null_ratio_profile,
    quality.referential_integrity_report,
    reconciliation.defect_summary_accuracy,
    reconciliation.migration_release_check,
}

QUERIES_WITH_TIMESTAMPS = {
    gold.gold_maintenance_ops,
    history.scd2_daily_backfill,
    history.scd2_property_upsert,
}


def cases(subset=None):
    return [
        pytest.param(query, sql, id=query.__name__)
        for query, sql in QUERIES_WITH_REFERENCE_SQL
        if subset is None or query in subset
    ]


def test_every_query_is_covered():
    assert {query for query, _ in QUERIES_WITH_REFERENCE_SQL} | set(
        QUERIES_WITHOUT_REFERENCE_SQL
    ) == set(discover_queries().values())


@pytest.mark.parametrize(("query", "sql"), cases())
def test_query_matches_reference_sql(spark, extracts, query, sql):
    assert_matches_sql(query(spark, str(extracts)), sql, extracts)


@pytest.mark.parametrize(("query", "sql"), cases(QUERIES_REPORTING_ZEROS))
def test_query_matches_reference_sql_on_empty_sources(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, str(empty_dir)), sql, empty_dir)


@pytest.mark.parametrize(("query", "sql"), cases(QUERIES_WITH_JOINS))
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, data_dir, no_broadcast, query, sql
):
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert_matches_sql(
            query(spark, str(data_dir / "sf0.001")), sql, data_dir / "sf0.001"
        )


@pytest.mark.parametrize(("query", "sql"), cases(QUERIES_WITH_TIMESTAMPS))
def test_query_is_independent_of_time_zone_and_ansi_mode(spark, data_dir, query, sql):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_matches_sql(
            query(spark, str(data_dir / "sf0.001")), sql, data_dir / "sf0.001"
        )
