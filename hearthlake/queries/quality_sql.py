"""DuckDB SQL that computes the expected data quality reports from the raw tables."""

from hearthlake.queries import silver_sql as silver
from hearthlake.queries.silver_sql import iso_date, whole_number

SOURCE_TABLES = (
    "tenant_change_requests",
    "document_uploads",
    "property_updates",
    "property_details",
    "tenancy_records",
    "repair_history",
    "contractor_info",
    "compliance_records",
    "financial_transactions",
)

TENANT_RULE_VIOLATIONS = f"""
WITH tenants AS ({silver.PULLED_TENANTS})
SELECT 'nulls.tenant_id' AS rule_name, count(*) AS violations FROM tenants WHERE tenant_id IS NULL
UNION ALL SELECT 'nulls.email', count(*) FROM tenants WHERE email IS NULL
UNION ALL SELECT 'dupes.tenant_id', count(*) FROM (SELECT 1 FROM tenants GROUP BY tenant_id HAVING count(*) > 1)
UNION ALL SELECT 'range.age', count(*) FROM tenants WHERE age < 0 OR age > 120
"""

BUSINESS_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, count(*) AS rows_checked, count(*) FILTER (NOT holds) AS failed,
        count(*) FILTER (holds IS NULL) AS undecided, count(*) FILTER (holds IS NOT TRUE) AS violations
    FROM (SELECT {condition} AS holds FROM {relation})"""
    for rule_name, relation, condition in [
        ("repair_after_report", silver.REPAIRS, "repair_date >= reported_date"),
        ("cost_positive", silver.REPAIRS, "cost_pence > 0"),
        ("expiry_after_issue", silver.CERTIFICATES, "expiry_date > issue_date"),
        (
            "only_refunds_negative",
            silver.LEDGER,
            "(txn_type = 'REFUND') = (amount_pence < 0)",
        ),
        (
            "end_after_start",
            silver.TENANCIES,
            f"end_date IS NULL OR {iso_date('end_date')} >= {iso_date('start_date')}",
        ),
    ]
)

ORPHAN_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{child_table}' AS child_table, '{key}' AS column_name, count(*) AS child_rows,
        count(*) FILTER (c.{key} IS NULL) AS null_rows,
        count(c.{key}) FILTER (p.{key} IS NULL) AS orphan_rows,
        count(DISTINCT c.{key}) FILTER (p.{key} IS NULL) AS orphan_keys
    FROM {child_table} c LEFT JOIN (SELECT DISTINCT {key} FROM {parent_table}) p ON p.{key} = c.{key}"""
    for parent_table, key, child_tables in [
        (
            "property_details",
            "property_id",
            "tenancy_records repair_history compliance_records financial_transactions"
            " tenant_change_requests property_updates",
        ),
        (
            f"({silver.LATEST_TENANTS})",
            "tenant_id",
            "tenancy_records tenant_change_requests document_uploads",
        ),
        ("contractor_info", "contractor_id", "repair_history"),
        ("tenancy_records", "tenancy_id", "financial_transactions"),
    ]
    for child_table in child_tables.split()
)

SOURCE_COLUMNS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, lower(column_name) AS column_name, column_type FROM (DESCRIBE {table})"
    for table in SOURCE_TABLES
)

# Unpivot every source table to one row per cell, with values cast to strings.
SOURCE_CELLS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, text, 1 AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {table}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))"""
    for table in SOURCE_TABLES
)

NULL_PROFILE = f"""
SELECT table_name, column_name, count(cell) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (trim(text, ' ') = '') AS blank_count, null_count / nullif(row_count, 0) AS null_ratio
FROM ({SOURCE_COLUMNS}) LEFT JOIN ({SOURCE_CELLS}) USING (table_name, column_name)
GROUP BY table_name, column_name
"""

CAST_FAILURES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count
    FROM {relation} WHERE {column} IS NOT NULL AND {cast(column)} IS NULL GROUP BY {column}"""
    for table, relation, column, cast in [
        ("tenancy_records", silver.TENANCIES, "start_date", iso_date),
        ("tenancy_records", silver.TENANCIES, "end_date", iso_date),
        ("document_uploads", silver.DOCUMENTS, "size_bytes", whole_number),
    ]
)

DUPLICATE_TENANCY_KEYS = f"""
SELECT tenancy_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows, max(updated_at) AS latest_updated_at,
    count(*) FILTER (is_latest) AS latest_rows,
    CASE WHEN distinct_rows = 1 THEN 'COPIES' WHEN latest_rows > 1 THEN 'CONFLICT' ELSE 'VERSIONS' END AS kind
FROM (
    SELECT *, updated_at IS NOT DISTINCT FROM max(updated_at) OVER (PARTITION BY tenancy_id) AS is_latest
    FROM (SELECT *, count(*) AS copies FROM {silver.TENANCIES} GROUP BY ALL)
)
GROUP BY tenancy_id HAVING sum(copies) > 1
"""

NULL_KEY_UPDATES = """
SELECT *, concat_ws(',',
    if(property_id IS NULL, 'property_id', NULL), if(update_ts IS NULL, 'update_ts', NULL)
) AS missing_keys
FROM property_updates WHERE property_id IS NULL OR update_ts IS NULL
"""

QUARANTINED_REPAIRS = """
SELECT * FROM (
    SELECT repair_id, property_id, contractor_id, cost_pence, concat_ws(',',
        if(property_id IS NULL, 'nulls.property_id', NULL),
        if(cost_pence NOT BETWEEN 1 AND 2000000, 'range.cost_pence', NULL),
        if(property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM property_details),
            'orphan.property_id', NULL),
        if(contractor_id IS NOT NULL AND contractor_id NOT IN (SELECT contractor_id FROM contractor_info),
            'orphan.contractor_id', NULL),
        if(count(*) OVER (PARTITION BY repair_id) > 1, 'dupes.repair_id', NULL)
    ) AS reasons
    FROM repair_history
) WHERE reasons <> ''
"""

WATERMARK_LOSSES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, landing_date, watermark, count(*) AS row_count,
        count(*) FILTER (ingested_at <= watermark) AS overtaken_rows, count(*) - count(ingested_at) AS unstamped_rows,
        max(date_sub('hour', ingested_at, watermark) + 1) FILTER (ingested_at <= watermark) AS lookback_hours
    FROM (
        SELECT *, (SELECT max(ingested_at) FROM {table} e WHERE e.landing_date < t.landing_date) AS watermark
        FROM {table} t
    )
    GROUP BY landing_date, watermark"""
    for table in ("tenant_change_requests", "document_uploads", "property_updates")
)
