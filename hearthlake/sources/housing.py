"""Registry of the fourteen housing sources and four daily Gold tables."""

from hearthlake.sources.registry import (
    Endpoint,
    FileFeed,
    GoldTable,
    Registry,
    WarehouseTable,
)


def _core_table(database: str, table: str, split_by: str) -> WarehouseTable:
    return WarehouseTable(
        database, "CORE", table, f"silver.{table.lower()}", split_by=split_by
    )


# Names, databases, paths and business keys match the source systems.
HOUSING_REGISTRY = Registry(
    feeds=(
        FileFeed(
            name="tenant_change_requests",
            path="tenant_change_requests",
            target="silver.tenant_change_requests",
            keys=("change_request_id",),
        ),
        FileFeed(
            name="document_uploads",
            path="document_uploads",
            target="silver.document_uploads",
            keys=("document_id",),
        ),
        FileFeed(
            name="property_updates",
            path="property_updates",
            target="silver.property_updates",
            keys=("property_id", "update_ts"),
            key_time="update_ts",
        ),
        FileFeed(
            name="operational_history",
            path="events",
            target="silver.operational_history",
            keys=("event_id",),
            stamp="ts",
            date_column=None,
        ),
    ),
    tables=(
        _core_table("PROPERTY_DB", "PROPERTY_DETAILS", split_by="PROPERTY_ID"),
        _core_table("TENANCY_DB", "TENANCY_RECORDS", split_by="TENANCY_ID"),
        _core_table("REPAIR_DB", "REPAIR_HISTORY", split_by="REPAIR_ID"),
        _core_table("CONTRACTOR_DB", "CONTRACTOR_INFO", split_by="CONTRACTOR_ID"),
        _core_table("COMPLIANCE_DB", "COMPLIANCE_RECORDS", split_by="CERTIFICATE_ID"),
        _core_table("FINANCE_DB", "FINANCIAL_TRANSACTIONS", split_by="TRANSACTION_ID"),
    ),
    endpoints=(
        Endpoint(
            name="tenants",
            path="/tenants",
            target="silver.tenants_api",
            keys=("tenant_id",),
            schema="tenant_id bigint, full_name string, email string, age int,"
            " household struct<adults: int, children: int>, support_needs array<string>",
            flatten=("household",),
        ),
        Endpoint(
            name="occupancy",
            path="/occupancy",
            target="silver.occupancy_api",
            keys=("property_id", "as_of_date"),
            schema="property_id bigint, as_of_date date, region string, occupied_units int, available_units int",
        ),
        Endpoint(
            name="maintenance_requests",
            path="/maintenance/requests",
            target="silver.maintenance_requests_api",
            keys=("request_id",),
            schema="request_id bigint, property_id bigint, contractor_id bigint, category string, priority string,"
            " raised_at timestamp_ntz, due_date timestamp_ntz, completed_at timestamp_ntz",
        ),
        Endpoint(
            name="contractor_status",
            path="/contractors/status",
            target="silver.contractor_status_api",
            keys=("contractor_id",),
            schema="contractor_id bigint, status string, crews int, rating double",
        ),
    ),
    gold=(
        GoldTable("property_360", "gold.property_360", ("BI", "PropertyManagement")),
        GoldTable("maintenance_ops", "gold.maintenance_ops", ("MaintenanceRepairs",)),
        GoldTable("compliance_audit", "gold.compliance_audit", ("ComplianceAudit",)),
        GoldTable("housing_support", "gold.housing_support", ("HousingSupport",)),
    ),
)
