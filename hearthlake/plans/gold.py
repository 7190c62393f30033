"""Gold layer: wide, denormalized tables, one per team.

Joining a property's certificates, readings and requests causes fan-out, so summing over a Gold table
double-counts. Use the views in `hearthlake.plans.dashboards` for metrics that are safe to sum.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hearthlake.functions.status import compliance_status, sla_status
from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.enrich import Cardinality, Dimension, enrich
from hearthlake.plans import TableProvider
from hearthlake.plans.silver import AUDIT_COLUMNS
from hearthlake.runtime.scratch import materialize_if_large

PROPERTY_KEY = ["property_id"]
TENANT_KEY = ["tenant_id"]
CONTRACTOR_KEY = ["contractor_id"]

_ONE_TO_ONE = Cardinality.ONE_TO_ONE
_MANY_TO_MANY = Cardinality.MANY_TO_MANY


class SilverInputs:
    """Silver tables without their audit columns. Each table is resolved once and reused across datasets."""

    def __init__(self, tables: TableProvider):
        self._tables = tables
        self._found: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._found:
            self._found[name] = self._tables.table(f"silver.{name}").drop(
                *AUDIT_COLUMNS
            )
        return self._found[name]

    @cached_property
    def latest_tenancies(self) -> DataFrame:
        """The most recently updated tenancy for each property."""
        return keep_latest(
            self["tenancy_records"], PROPERTY_KEY, ["updated_at", "tenancy_id"]
        )


def aggregate_repairs(repairs: DataFrame) -> DataFrame:
    """Return the repair count and latest repair date for each property."""
    return repairs.groupBy(*PROPERTY_KEY).agg(
        count("*").alias("repair_count_lifetime"),
        F.max("repair_date").alias("last_repair_date"),
    )


def property_360(silver: SilverInputs, run_time: datetime) -> DataFrame:
    """Build the property management table: properties with tenancy, repair totals, certificates and occupancy."""
    return enrich(
        silver["property_details"].withColumnRenamed("status", "property_status"),
        [
            Dimension(
                silver.latest_tenancies,
                PROPERTY_KEY,
                "tenancy_",
                _ONE_TO_ONE,
                prefixed=["status"],
            ),
            Dimension(
                aggregate_repairs(silver["repair_history"]),
                PROPERTY_KEY,
                "repair_",
                _ONE_TO_ONE,
            ),
            Dimension(
                silver["compliance_records"],
                PROPERTY_KEY,
                "certificate_",
                _MANY_TO_MANY,
            ),
            Dimension(
                silver["occupancy_api"], PROPERTY_KEY, "occupancy_", _MANY_TO_MANY
            ),
        ],
    )


def maintenance_ops(silver: SilverInputs, run_time: datetime) -> DataFrame:
    """Build the maintenance table: requests with contractor details, property details and SLA status."""
    return enrich(
        silver["maintenance_requests_api"],
        [
            Dimension(
                silver["contractor_status_api"],
                CONTRACTOR_KEY,
                "contractor_",
                prefixed=["status"],
            ),
            Dimension(
                silver["contractor_info"],
                CONTRACTOR_KEY,
                "contractor_",
                prefixed=["region", "updated_at"],
            ),
            Dimension(
                silver["property_details"],
                PROPERTY_KEY,
                "property_",
                prefixed=["status", "updated_at"],
            ),
        ],
    ).withColumn("sla_status", sla_status(col("due_date"), run_time))


def compliance_audit(silver: SilverInputs, run_time: datetime) -> DataFrame:
    """Build the audit table: certificates with compliance status, property details and its change requests."""
    return enrich(
        silver["compliance_records"],
        [
            Dimension(
                silver["property_details"],
                PROPERTY_KEY,
                "property_",
                prefixed=["status"],
            ),
            Dimension(
                silver["tenant_change_requests"],
                PROPERTY_KEY,
                "request_",
                _MANY_TO_MANY,
                prefixed=["status"],
            ),
        ],
    ).withColumn(
        "compliance_status", compliance_status(col("expiry_date"), run_time.date())
    )


def housing_support(silver: SilverInputs, run_time: datetime) -> DataFrame:
    """Build the housing support table: tenants with their homes, occupancy readings and documents."""
    # Each property has one latest tenancy, so the row count is bounded by tenancies plus readings.
    homes = enrich(
        silver.latest_tenancies,
        [Dimension(silver["occupancy_api"], PROPERTY_KEY, "occupancy_", _MANY_TO_MANY)],
    )
    return enrich(
        silver["tenants_api"],
        [
            Dimension(
                materialize_if_large(homes, "homes"),
                TENANT_KEY,
                "tenancy_",
                _MANY_TO_MANY,
                prefixed=["status"],
            ),
            Dimension(
                silver["document_uploads"], TENANT_KEY, "document_", _MANY_TO_MANY
            ),
        ],
    ).withColumn("region", expr("nullif(region, '')"))


def tenancy_360(silver: SilverInputs, run_time: datetime) -> DataFrame:
    """Enrich each property's latest tenancy by effective date with property details, requests and certificates."""
    return enrich(
        keep_latest(
            silver["tenancy_records"], PROPERTY_KEY, ["effective_date", "tenancy_id"]
        ),
        [
            Dimension(
                silver["property_details"], PROPERTY_KEY, "property_", _ONE_TO_ONE
            ),
            Dimension(
                silver["maintenance_requests_api"],
                PROPERTY_KEY,
                "request_",
                _MANY_TO_MANY,
            ),
            Dimension(
                silver["compliance_records"],
                PROPERTY_KEY,
                "certificate_",
                _MANY_TO_MANY,
            ),
        ],
    )


def build_certificate_snapshot(silver: SilverInputs, run_time: datetime) -> DataFrame:
    """Return each certificate's status as of the run date, with its property's region."""
    snapshot_date = run_time.date()
    certificates_with_region = enrich(
        silver["compliance_records"].select(
            "certificate_id", "property_id", "expiry_date"
        ),
        [
            Dimension(
                silver["property_details"],
                PROPERTY_KEY,
                "property_",
                columns=["region"],
            )
        ],
    )
    return certificates_with_region.select(
        lit(snapshot_date).alias("snapshot_date"),
        "region",
        "certificate_id",
        "property_id",
        "expiry_date",
        compliance_status(col("expiry_date"), snapshot_date).alias("compliance_status"),
    )


@dataclass(frozen=True)
class Dataset:
    """A Gold table definition: its name, build function and Silver input tables."""

    name: str
    build: Callable[[SilverInputs, datetime], DataFrame]
    inputs: tuple[str, ...]

    @property
    def target(self) -> str:
        return f"gold.{self.name}"


PROPERTY_360 = Dataset(
    "property_360",
    property_360,
    (
        "property_details",
        "tenancy_records",
        "repair_history",
        "compliance_records",
        "occupancy_api",
    ),
)
MAINTENANCE_OPS = Dataset(
    "maintenance_ops",
    maintenance_ops,
    (
        "maintenance_requests_api",
        "contractor_status_api",
        "contractor_info",
        "property_details",
    ),
)
COMPLIANCE_AUDIT = Dataset(
    "compliance_audit",
    compliance_audit,
    ("compliance_records", "property_details", "tenant_change_requests"),
)
HOUSING_SUPPORT = Dataset(
    "housing_support",
    housing_support,
    ("tenants_api", "tenancy_records", "occupancy_api", "document_uploads"),
)
TENANCY_360 = Dataset(
    "tenancy_360",
    tenancy_360,
    (
        "tenancy_records",
        "property_details",
        "maintenance_requests_api",
        "compliance_records",
    ),
)

DAILY_DATASETS = (PROPERTY_360, MAINTENANCE_OPS, COMPLIANCE_AUDIT, HOUSING_SUPPORT)
DATASETS = {dataset.name: dataset for dataset in (*DAILY_DATASETS, TENANCY_360)}
