"""Data quality rules for the housing domain."""

from pyspark.sql.types import DateType, LongType

from hearthlake.operators.transform import Rules
from hearthlake.quality.integrity import ForeignKey
from hearthlake.quality.rules import BusinessRule

TENANT_RULES = Rules(
    not_null=("tenant_id", "email"), unique=("tenant_id",), range={"age": (0, 120)}
)

REPAIR_RULES = Rules(
    not_null=("property_id",),
    unique=("repair_id",),
    range={"cost_pence": (1, 2_000_000)},
)

PROPERTY_UPDATE_RULES = Rules(
    not_null=("property_id", "update_ts"),
    range={"bedrooms": (0, 20), "rent_pence": (1, 200_000)},
)

# Target types for columns that arrive from the sources as strings.
TEXT_CASTS = {
    "tenancy_records": {"start_date": DateType(), "end_date": DateType()},
    "document_uploads": {"size_bytes": LongType()},
}

BUSINESS_RULES = (
    BusinessRule(
        "repair_after_report", "repair_history", "repair_date >= reported_date"
    ),
    BusinessRule("cost_positive", "repair_history", "cost_pence > 0"),
    BusinessRule(
        "expiry_after_issue", "compliance_records", "expiry_date > issue_date"
    ),
    BusinessRule(
        "only_refunds_negative",
        "financial_transactions",
        "(txn_type = 'REFUND') = (amount_pence < 0)",
    ),
    BusinessRule(
        "end_after_start",
        "tenancy_records",
        "end_date IS NULL OR iso_date(end_date) >= iso_date(start_date)",
    ),
)

FOREIGN_KEYS = (
    ForeignKey("tenancy_records", "property_id", "property_details"),
    ForeignKey("repair_history", "property_id", "property_details"),
    ForeignKey("compliance_records", "property_id", "property_details"),
    ForeignKey("financial_transactions", "property_id", "property_details"),
    ForeignKey("tenant_change_requests", "property_id", "property_details"),
    ForeignKey("property_updates", "property_id", "property_details"),
    ForeignKey("tenancy_records", "tenant_id", "tenants_api"),
    ForeignKey("tenant_change_requests", "tenant_id", "tenants_api"),
    ForeignKey("document_uploads", "tenant_id", "tenants_api"),
    ForeignKey("repair_history", "contractor_id", "contractor_info"),
    ForeignKey("financial_transactions", "tenancy_id", "tenancy_records"),
)
