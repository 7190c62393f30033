"""DuckDB SQL that computes the expected results of the Gold queries from the raw tables."""

from hearthlake.queries import silver_sql as silver
from hearthlake.queries.silver_sql import RUN_TIME, qualify_latest


def compliance_status(expiry: str, day: str = "DATE '2025-07-01'") -> str:
    return f"if({expiry} < {day}, 'EXPIRED', if({expiry} <= {day} + 30, 'EXPIRING_SOON', 'VALID'))"


LATEST_TENANCY_PER_PROPERTY = f"""
SELECT * FROM ({silver.LATEST_STARTED_TENANCIES}) {qualify_latest("property_id", "updated_at, tenancy_id")}
"""

PROPERTY_360 = f"""
SELECT p.property_id, p.region, p.address, p.property_type, p.status AS property_status,
    t.tenancy_id, t.tenant_id, t.status AS tenancy_status, r.repair_count_lifetime, r.last_repair_date,
    c.certificate_id, c.certificate_type, c.expiry_date, o.as_of_date, o.occupied_units, o.available_units,
    {RUN_TIME} AS gold_refreshed_at
FROM {silver.PROPERTIES} p
LEFT JOIN ({LATEST_TENANCY_PER_PROPERTY}) t ON t.property_id = p.property_id
LEFT JOIN (
    SELECT property_id, count(*) AS repair_count_lifetime, max(repair_date) AS last_repair_date
    FROM repair_history GROUP BY property_id
) r ON r.property_id = p.property_id
LEFT JOIN {silver.CERTIFICATES} c ON c.property_id = p.property_id
LEFT JOIN ({silver.LATEST_OCCUPANCY}) o ON o.property_id = p.property_id
"""

MAINTENANCE_OPS = f"""
SELECT m.request_id, m.property_id, m.contractor_id, m.category, m.priority, m.due_date, m.completed_at,
    s.status AS contractor_status, s.rating, c.contractor_name, c.trade, p.region, p.property_type,
    CASE WHEN m.due_date < {RUN_TIME} THEN 'BREACHED' ELSE 'OK' END AS sla_status, {RUN_TIME} AS gold_refreshed_at
FROM ({silver.LATEST_MAINTENANCE_REQUESTS}) m
LEFT JOIN ({silver.LATEST_CONTRACTOR_STATUSES}) s ON s.contractor_id = m.contractor_id
LEFT JOIN {silver.CONTRACTORS} c ON c.contractor_id = m.contractor_id
LEFT JOIN {silver.PROPERTIES} p ON p.property_id = m.property_id
"""

COMPLIANCE_AUDIT = f"""
SELECT c.certificate_id, c.property_id, c.certificate_type, c.expiry_date, c.outcome, p.region, p.property_type,
    r.change_request_id, r.request_type, r.status AS request_status,
    {compliance_status("c.expiry_date")} AS compliance_status, {RUN_TIME} AS gold_refreshed_at
FROM {silver.CERTIFICATES} c
LEFT JOIN {silver.PROPERTIES} p ON p.property_id = c.property_id
LEFT JOIN ({silver.LATEST_CHANGE_REQUESTS}) r ON r.property_id = c.property_id
"""

HOUSING_SUPPORT = f"""
SELECT t.tenant_id, t.full_name, t.email, h.tenancy_id, h.property_id, h.status AS tenancy_status,
    o.as_of_date, nullif(o.region, '') AS region, o.occupied_units, o.available_units, d.document_id, d.doc_type,
    {RUN_TIME} AS gold_refreshed_at
FROM ({silver.LATEST_TENANTS}) t
LEFT JOIN ({LATEST_TENANCY_PER_PROPERTY}) h ON h.tenant_id = t.tenant_id
LEFT JOIN ({silver.LATEST_OCCUPANCY}) o ON o.property_id = h.property_id
LEFT JOIN ({silver.LATEST_DOCUMENTS}) d ON d.tenant_id = t.tenant_id
"""

TENANCY_360 = f"""
SELECT t.property_id, t.tenancy_id, t.tenant_id, t.effective_date, p.region, p.property_type,
    m.request_id, m.due_date, c.certificate_id, c.expiry_date
FROM (SELECT * FROM ({silver.LATEST_STARTED_TENANCIES}) {qualify_latest("property_id", "effective_date, tenancy_id")}) t
LEFT JOIN {silver.PROPERTIES} p ON p.property_id = t.property_id
LEFT JOIN ({silver.LATEST_MAINTENANCE_REQUESTS}) m ON m.property_id = t.property_id
LEFT JOIN compliance_records c ON c.property_id = t.property_id
"""

_DAILY_DATASETS = {
    "property_360": PROPERTY_360,
    "maintenance_ops": MAINTENANCE_OPS,
    "compliance_audit": COMPLIANCE_AUDIT,
    "housing_support": HOUSING_SUPPORT,
}

GOLD_PER_ENVIRONMENT = " UNION ALL ".join(
    f"""
    SELECT '{environment}' AS environment, '{name}' AS dataset, '{target}' AS target_table, '{consumers}' AS consumers,
        '{partition_col}' AS partitioned_by, count(DISTINCT [{partition_col}]) AS partitions, count(*) AS row_count
    FROM ({_DAILY_DATASETS[name]})"""
    for environment, name, target, consumers, partition_col in [
        (
            "prod",
            "property_360",
            "gold.property_360",
            "BI,PropertyManagement",
            "region",
        ),
        (
            "prod",
            "maintenance_ops",
            "gold.maintenance_ops",
            "MaintenanceRepairs",
            "region",
        ),
        (
            "prod",
            "compliance_audit",
            "gold.compliance_audit",
            "ComplianceAudit",
            "region",
        ),
        ("prod", "housing_support", "gold.housing_support", "HousingSupport", "region"),
        (
            "qa",
            "maintenance_ops",
            "qa_gold.repairs_board",
            "MaintenanceRepairs",
            "sla_status",
        ),
    ]
)

GOLD_ROWS_PER_REGION = " UNION ALL ".join(f"""
    SELECT '{name}' AS dataset, region, count(*) AS row_count, count(DISTINCT property_id) AS properties,
        {RUN_TIME} AS gold_refreshed_at
    FROM ({query}) GROUP BY region""" for name, query in _DAILY_DATASETS.items())

DAILY_TABLE_SIZES = f"""
SELECT 'silver.' || source AS table_name, 'files_to_silver_job' AS job, rows_written AS row_count
FROM ({silver.FEED_LOAD_COUNTS})
UNION ALL SELECT 'silver.' || source, 'warehouse_to_silver_job', rows_written FROM ({silver.WAREHOUSE_LOAD_COUNTS})
UNION ALL SELECT 'silver.' || endpoint || '_api', 'api_to_silver_job', rows_written FROM ({silver.ENDPOINT_LOAD_COUNTS})
""" + "".join(
    f" UNION ALL SELECT 'gold.{name}', 'silver_to_gold_job', count(*) FROM ({query})"
    for name, query in _DAILY_DATASETS.items()
)

CERTIFICATE_SNAPSHOTS = f"""
SELECT snapshot_date, p.region, c.certificate_id, c.property_id, c.expiry_date,
    {compliance_status("c.expiry_date", "snapshot_date")} AS compliance_status
FROM (SELECT *, unnest([DATE '2025-06-01', DATE '2025-07-01']) AS snapshot_date FROM compliance_records) c
LEFT JOIN {silver.PROPERTIES} p ON p.property_id = c.property_id
"""

ENRICHED_REPAIRS = f"""
SELECT r.repair_id, r.property_id, r.contractor_id, r.category, r.cost_pence, r.updated_at,
    p.region, p.property_type, p.updated_at AS property_updated_at,
    c.contractor_name, c.region AS contractor_region, c.updated_at AS contractor_updated_at
FROM {silver.REPAIRS} r
LEFT JOIN {silver.PROPERTIES} p ON p.property_id = r.property_id
LEFT JOIN {silver.CONTRACTORS} c ON c.contractor_id = r.contractor_id
"""
