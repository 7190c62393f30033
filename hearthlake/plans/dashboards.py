"""Aggregated metrics for team dashboards.

Each input is reduced to one row per join key before joining, which avoids join fan-out and skew
from properties with many rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lag,
    lit,
    pmod,
    row_number,
    trunc,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from hearthlake.functions.json import (
    parse_object_sql,
    parse_records_sql,
    cast_value_sql,
)
from hearthlake.functions.status import (
    BREACHED,
    EXPIRED,
    EXPIRING_SOON,
    VALID,
    compliance_status,
)
from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.joins import even_join
from hearthlake.operators.salting import CELLS_PER_TASK
from hearthlake.plans.gold import (
    PROPERTY_KEY,
    TENANT_KEY,
    SilverInputs,
    aggregate_repairs,
)
from hearthlake.runtime.sizes import fits_broadcast, estimate_task_count

REPEAT_REPAIR_DAYS = 30

# A hash bucket of properties is skewed if its row count exceeds this multiple of the mean bucket size.
_SKEW_FACTOR = 4

_CHANGE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("field", "old", "new")]
)


def occupancy_by_month(silver: SilverInputs) -> DataFrame:
    """Occupied and available units per region and month. The rate is null where nothing is available."""
    return (
        silver["occupancy_api"]
        .groupBy("region", trunc("as_of_date", "month").alias("month"))
        .agg(
            F.sum("occupied_units").alias("occupied"),
            F.sum("available_units").alias("available"),
        )
        .withColumn("occupancy_rate", try_divide("occupied", "available"))
    )


def current_properties(silver: SilverInputs, today: date) -> DataFrame:
    """Return one row per property with its tenancy, repair totals, next certificate expiry and latest reading."""
    certificate_stats = (
        silver["compliance_records"]
        .groupBy(*PROPERTY_KEY)
        .agg(
            count("*").alias("certificates"),
            F.min(when(col("expiry_date") >= today, col("expiry_date"))).alias(
                "next_expiry"
            ),
        )
    )
    readings = silver["occupancy_api"].select(
        *PROPERTY_KEY, "as_of_date", "occupied_units", "available_units"
    )
    return _join_property_metrics(
        silver["property_details"].select(*PROPERTY_KEY, "region"),
        silver.latest_tenancies.select(*PROPERTY_KEY, "tenancy_id", "tenant_id"),
        aggregate_repairs(silver["repair_history"]),
        certificate_stats,
        keep_latest(
            readings.where("as_of_date IS NOT NULL"), PROPERTY_KEY, ["as_of_date"]
        ),
    ).fillna(0, ["certificates"])


def contractor_service_levels(maintenance_ops: DataFrame) -> DataFrame:
    """Count SLA breaches, overdue requests and late completions by contractor and region."""
    is_breached = f"sla_status = '{BREACHED}'"
    return maintenance_ops.groupBy("contractor_id", "region", "contractor_name").agg(
        F.expr("count(*) AS requests"),
        F.expr(f"count_if({is_breached}) AS breached"),
        F.expr(f"count_if({is_breached} AND completed_at IS NULL) AS open_breached"),
        F.expr("count_if(completed_at > due_date) AS completed_late"),
        F.expr("avg(int(completed_at > due_date)) AS late_rate"),
    )


def compliance_by_region(silver: SilverInputs, today: date) -> DataFrame:
    """Count properties in each compliance status by region and certificate type, using the latest expiry date."""
    certificates = silver["compliance_records"]
    latest_expiry = certificates.groupBy(*PROPERTY_KEY, "certificate_type").agg(
        F.max("expiry_date").alias("expiry")
    )
    return (
        even_join(
            latest_expiry,
            silver["property_details"].select(*PROPERTY_KEY, "region"),
            PROPERTY_KEY,
            "inner",
        )
        .withColumn("status", compliance_status(col("expiry"), today))
        .groupBy("region", "certificate_type")
        .agg(
            F.expr("count(*) AS properties"),
            F.expr(f"count_if(status = '{EXPIRED}') AS expired"),
            F.expr(f"count_if(status = '{EXPIRING_SOON}') AS expiring_soon"),
            F.expr(f"count_if(status = '{VALID}') AS valid"),
        )
        .withColumn("compliant_rate", F.expr("(expiring_soon + valid) / properties"))
    )


def support_caseload(silver: SilverInputs) -> DataFrame:
    """Return one row per tenant with home and document counts, and proof-of-identity and ever-overcrowded flags."""
    occupancy_stats = (
        silver["occupancy_api"]
        .groupBy(*PROPERTY_KEY)
        .agg(
            F.expr("bool_or(occupied_units > available_units) AS overcrowded"),
            F.expr("max(as_of_date) AS read_on"),
        )
    )
    home_stats = (
        even_join(
            silver.latest_tenancies.select(*TENANT_KEY, *PROPERTY_KEY),
            occupancy_stats,
            PROPERTY_KEY,
        )
        .groupBy(*TENANT_KEY)
        .agg(
            F.expr("count(property_id) AS homes"),
            F.expr("bool_or(overcrowded) AS ever_overcrowded"),
            F.expr("max(read_on) AS last_reading"),
        )
    )
    document_stats = (
        silver["document_uploads"]
        .groupBy(*TENANT_KEY)
        .agg(
            F.expr("count(document_id) AS documents"),
            F.expr("bool_or(doc_type = 'IDENTITY') AS has_identity"),
        )
    )
    tenants = silver["tenants_api"].select(*TENANT_KEY).where("tenant_id IS NOT NULL")
    return even_join(
        even_join(tenants, home_stats, TENANT_KEY), document_stats, TENANT_KEY
    ).selectExpr(
        "tenant_id",
        "coalesce(homes, 0) AS homes",
        "coalesce(documents, 0) AS documents",
        "coalesce(has_identity, false) AS has_identity",
        "coalesce(ever_overcrowded, false) AS ever_overcrowded",
        "last_reading",
    )


def repeat_repairs(silver: SilverInputs) -> DataFrame:
    """Aggregate repairs per property, including repeat visits for the same category within 30 days.

    For most properties, the date gaps and the totals share one shuffle and one sort. Repairs for skewed
    properties are pre-aggregated into visits, so each window partition has at most one row per day.
    """
    repairs = (
        silver["repair_history"]
        .where("property_id IS NOT NULL")
        .select(*PROPERTY_KEY, "category", "repair_date")
    )
    is_skewed = _is_skewed_property(repairs)
    agg_exprs = {
        "repair_count_lifetime": F.expr("sum(repairs)"),
        "last_repair_date": F.expr("max(repair_date)"),
        "visits": F.expr("count_if(is_visit)"),
        "repeat_visits": F.expr(
            f"count_if(is_visit AND days_since <= {REPEAT_REPAIR_DAYS})"
        ),
    }
    skewed_totals = (
        _with_days_since_last_repair(
            repairs.where(is_skewed)
            .groupBy(*repairs.columns)
            .agg(count("*").alias("repairs"))
        )
        .groupBy(*PROPERTY_KEY)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    # The gap calculation already sorts rows this way, so a window avoids the memory cost of a hash aggregation.
    ordered_window = Window.partitionBy(*PROPERTY_KEY).orderBy(
        "category", "repair_date"
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed_totals = (
        _with_days_since_last_repair(
            repairs.where(~is_skewed)
            .repartition(*PROPERTY_KEY)
            .withColumn("repairs", lit(1))
        )
        .withColumns(
            {name: expr.over(unbounded_window) for name, expr in agg_exprs.items()}
        )
        .withColumn("position", row_number().over(ordered_window))
        .where("position = 1")
        .select(*PROPERTY_KEY, *agg_exprs)
    )
    return non_skewed_totals.unionByName(skewed_totals)


def income_and_repair_spend(silver: SilverInputs) -> DataFrame:
    """Ledger income against repair spend per region and month. Undated rows are left out."""
    income = silver["financial_transactions"].selectExpr(
        "property_id", "txn_date AS day", "true AS is_income", "amount_pence AS pence"
    )
    spend = silver["repair_history"].selectExpr(
        "property_id", "repair_date AS day", "false AS is_income", "cost_pence AS pence"
    )
    monthly_totals = (
        income.unionByName(spend)
        .where("day IS NOT NULL")
        .groupBy(*PROPERTY_KEY, trunc("day", "month").alias("month"))
        .agg(
            F.expr("count_if(is_income) AS transactions"),
            F.expr("coalesce(sum(if(is_income, pence, 0)), 0) AS income_pence"),
            F.expr("count_if(NOT is_income) AS repairs"),
            F.expr("coalesce(sum(if(is_income, 0, pence)), 0) AS spend_pence"),
        )
    )
    return (
        even_join(
            monthly_totals,
            silver["property_details"].select(*PROPERTY_KEY, "region"),
            PROPERTY_KEY,
        )
        .groupBy("region", "month")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("transactions", "income_pence", "repairs", "spend_pence")
            ]
        )
        .withColumn("net_pence", F.expr("income_pence - spend_pence"))
    )


def estimate_join_fanout(silver: SilverInputs) -> DataFrame:
    """Estimate each property's row count in the Gold tables without building them."""
    source_tables = {
        "certificates": "compliance_records",
        "readings": "occupancy_api",
        "change_requests": "tenant_change_requests",
    }
    counts = [
        silver[table].groupBy(*PROPERTY_KEY).agg(count("*").alias(name))
        for name, table in source_tables.items()
    ]
    return (
        _join_property_metrics(
            silver["property_details"].select(*PROPERTY_KEY), *counts
        )
        .fillna(0, list(source_tables))
        .selectExpr(
            "*",
            "greatest(certificates, 1) * greatest(readings, 1) AS property_360_rows",
            "certificates * greatest(change_requests, 1) AS compliance_audit_rows",
        )
    )


def requested_changes(silver: SilverInputs) -> DataFrame:
    """Explode the JSON details of tenant change requests into one row per change.

    A request with no changes still produces one row. Truncated JSON is not partially parsed.
    """
    form_sql = parse_object_sql("details", "channel: string, urgent: string")
    changes_sql = f"if(form IS NULL, NULL, {parse_records_sql('details', 'changes', _CHANGE_SCHEMA)})"
    return (
        silver["tenant_change_requests"]
        .selectExpr("change_request_id", "details", f"{form_sql} AS form")
        .selectExpr("*", f"posexplode_outer({changes_sql}) AS (position, change)")
        .selectExpr(
            "change_request_id",
            "CASE WHEN details IS NULL THEN 'EMPTY' WHEN form IS NULL THEN 'MALFORMED' ELSE 'OK' END AS parse_status",
            "form.channel",
            f"{cast_value_sql('form.urgent', BooleanType())} AS urgent",
            "position + 1 AS change_no",
            "change.field AS field_name",
            "change.old AS old_value",
            "change.new AS new_value",
        )
    )


def _is_skewed_property(df: DataFrame) -> Column:
    """Return a predicate matching properties with enough rows to skew a task. False positives are possible.

    Rows are counted by hash bucket, so the data shuffled and collected is bounded by the task count,
    regardless of the number of properties. The count is skipped for tables small enough to broadcast.
    """
    if fits_broadcast(df):
        return lit(False)
    num_cells = estimate_task_count(df) * CELLS_PER_TASK
    bucket = pmod(xxhash64(*PROPERTY_KEY), lit(num_cells * _SKEW_FACTOR))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    skew_threshold = sum(bucket_sizes.values()) / num_cells
    skewed_buckets = sorted(
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    )
    return bucket.isin(skewed_buckets) if skewed_buckets else lit(False)


def _with_days_since_last_repair(repairs: DataFrame) -> DataFrame:
    """Add `days_since` (gap from the previous repair) and `is_visit` (first of the day) per property and category."""
    category_window = Window.partitionBy(*PROPERTY_KEY, "category").orderBy(
        "repair_date"
    )
    days_since = datediff("repair_date", lag("repair_date").over(category_window))
    is_visit = F.expr(
        "category IS NOT NULL AND repair_date IS NOT NULL AND days_since IS DISTINCT FROM 0"
    )
    return repairs.withColumn("days_since", days_since).withColumn("is_visit", is_visit)


def _join_property_metrics(properties: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    for metric_df in metric_dfs:
        properties = even_join(properties, metric_df, PROPERTY_KEY)
    return properties
