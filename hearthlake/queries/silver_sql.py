"""Reference DuckDB SQL for the Bronze and Silver queries, defined over the raw tables."""

RUN_TIME = "TIMESTAMP '2025-07-01 09:00:00'"


def cleanse_sql(table: str, *text_columns: str) -> str:
    """Build a subquery that trims spaces from the given columns and converts empty strings to null."""
    replacements = ", ".join(
        f"nullif(trim({name}, ' '), '') AS {name}" for name in text_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def qualify_latest(keys: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps the first row per key, sorted by `order_by` descending, nulls last."""
    order_clause = ", ".join(
        f"{name.strip()} DESC NULLS LAST" for name in order_by.split(",")
    )
    return (
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_clause}) = 1"
    )


def iso_date(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_cast({text} AS DATE) END)"


def whole_number(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?\\d+') THEN try_cast({text} AS BIGINT) END)"


def _audit_columns_sql(source_system: str) -> str:
    return f"'{source_system}' AS source_system, {RUN_TIME} AS silver_ingested_at"


def _api_timestamp_sql(field: str) -> str:
    matches_format = f"regexp_full_match(item->>'{field}', '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')"
    return f"CASE WHEN {matches_format} THEN try_cast(item->>'{field}' AS TIMESTAMP) END AS {field}"


REQUESTS = cleanse_sql(
    "tenant_change_requests", "change_request_id", "request_type", "status", "details"
)
DOCUMENTS = cleanse_sql(
    "document_uploads", "document_id", "doc_type", "file_name", "size_bytes"
)
UPDATES = cleanse_sql("property_updates", "status", "changed_by")
EVENTS = cleanse_sql("events", "event_type", "props")
PROPERTIES = cleanse_sql(
    "property_details", "region", "address", "postcode", "property_type", "status"
)
CONTRACTORS = cleanse_sql("contractor_info", "contractor_name", "trade", "region")
CERTIFICATES = cleanse_sql("compliance_records", "certificate_type", "outcome")
TENANCIES = cleanse_sql("tenancy_records", "start_date", "end_date", "status")
REPAIRS = cleanse_sql("repair_history", "category", "priority", "notes")
LEDGER = cleanse_sql("financial_transactions", "txn_type", "status")

DOCUMENT_RANKING = (
    "ingested_at, tenant_id, doc_type, file_name, size_bytes, landing_date"
)
UPDATE_RANKING = "ingested_at, status, bedrooms, rent_pence, changed_by, landing_date"
TENANCY_RANKING = "updated_at, property_id, tenant_id, start_date, end_date, effective_date, status, rent_pence"

LATEST_CHANGE_REQUESTS = f"""
SELECT *, {_audit_columns_sql("adls")} FROM {REQUESTS} WHERE change_request_id IS NOT NULL
{qualify_latest("change_request_id", "ingested_at, property_id, tenant_id, request_type, status, details, landing_date")}
"""

LATEST_DOCUMENTS = f"""
SELECT *, {_audit_columns_sql("adls")} FROM {DOCUMENTS} WHERE document_id IS NOT NULL {qualify_latest("document_id", DOCUMENT_RANKING)}
"""

LATEST_PROPERTY_UPDATES = f"""
SELECT *, {_audit_columns_sql("adls")} FROM {UPDATES} WHERE property_id IS NOT NULL AND update_ts IS NOT NULL
{qualify_latest("property_id, update_ts", UPDATE_RANKING)}
"""

LATEST_EVENTS = f"""
SELECT event_id, ts AS ingested_at, user_id, event_type, value, props, {_audit_columns_sql("adls")}
FROM {EVENTS} WHERE event_id IS NOT NULL {qualify_latest("event_id", "ts, user_id, event_type, value, props")}
"""

CLEANSED_PROPERTIES = (
    f"SELECT *, {_audit_columns_sql('snowflake:PROPERTY_DB')} FROM {PROPERTIES}"
)

CLEANSED_CONTRACTORS = (
    f"SELECT *, {_audit_columns_sql('snowflake:CONTRACTOR_DB')} FROM {CONTRACTORS}"
)

CLEANSED_CERTIFICATES = (
    f"SELECT *, {_audit_columns_sql('snowflake:COMPLIANCE_DB')} FROM {CERTIFICATES}"
)

LATEST_STARTED_TENANCIES = f"""
SELECT *, {_audit_columns_sql("snowflake:TENANCY_DB")} FROM {TENANCIES} WHERE start_date IS NOT NULL
{qualify_latest("tenancy_id", TENANCY_RANKING)}
"""

REPAIRS_WITH_LIFETIME_COUNT = f"""
SELECT *,
    CASE WHEN property_id IS NOT NULL THEN count(*) OVER (PARTITION BY property_id) END AS repair_count_lifetime,
    {_audit_columns_sql("snowflake:REPAIR_DB")}
FROM {REPAIRS}
"""

BOOKED_TRANSACTIONS = f"SELECT *, {_audit_columns_sql('snowflake:FINANCE_DB')} FROM {LEDGER} WHERE status IN ('POSTED', 'SETTLED')"

# Successful page responses reachable by paginating sequentially from page 1.
PAGES_READ = """
WITH answers AS (
    SELECT endpoint, pull_id, page_no, attempt, body,
        coalesce((body->'next')::VARCHAR IN ('null', 'false', '""', '[]', '{}'), true) AS is_last
    FROM (
        SELECT * FROM api_pages
        WHERE http_status = 200 AND attempt BETWEEN 1 AND 3 AND page_no >= 1
            AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
        QUALIFY row_number() OVER (PARTITION BY endpoint, pull_id, page_no ORDER BY attempt) = 1
    )
), reached AS (
    SELECT * FROM answers
    WINDOW so_far AS (PARTITION BY endpoint, pull_id ORDER BY page_no)
    QUALIFY row_number() OVER so_far = page_no AND count_if(is_last) OVER so_far = is_last::INTEGER
)
SELECT *, bool_or(is_last) OVER (PARTITION BY endpoint, pull_id) AS complete FROM reached
"""

PULL_AUDIT = f"""
SELECT endpoint, pull_id,
    CASE WHEN bool_or(complete) THEN 'COMPLETE' ELSE 'FAILED' END AS status,
    count(page_no) AS pages_read,
    coalesce(sum(attempt - 1), 0)::BIGINT AS retries,
    CASE WHEN bool_or(complete) THEN NULL ELSE count(page_no) + 1 END::INTEGER AS failed_page,
    coalesce(sum(json_array_length(body, '$.items')) FILTER (complete), 0)::BIGINT AS items
FROM (SELECT DISTINCT endpoint, pull_id FROM api_pages) LEFT JOIN ({PAGES_READ}) USING (endpoint, pull_id)
GROUP BY endpoint, pull_id
"""

PULLED_ITEMS = f"""
SELECT endpoint, pull_id, page_no, unnest(items) AS item, generate_subscripts(items, 1) AS position
FROM (SELECT *, json_extract(body, '$.items[*]') AS items FROM ({PAGES_READ}) WHERE complete)
"""

_DELIVERY_ORDER = "pull_id, page_no, position"


def _endpoint_items_sql(endpoint: str, fields: str) -> str:
    return f"SELECT {fields}, {_DELIVERY_ORDER} FROM ({PULLED_ITEMS}) WHERE endpoint = '{endpoint}'"


def _latest_items_sql(endpoint: str, keys: str, fields: str) -> str:
    audit_columns = _audit_columns_sql(f"webapi:{endpoint}")
    return f"SELECT * EXCLUDE ({_DELIVERY_ORDER}), {audit_columns} FROM ({_endpoint_items_sql(endpoint, fields)}) {qualify_latest(keys, _DELIVERY_ORDER)}"


_TENANT_FIELDS = """
try_cast(item->>'tenant_id' AS BIGINT) AS tenant_id, item->>'full_name' AS full_name, item->>'email' AS email,
try_cast(item->>'age' AS INTEGER) AS age,
try_cast(item->>'$.household.adults' AS INTEGER) AS adults,
try_cast(item->>'$.household.children' AS INTEGER) AS children,
CASE WHEN json_type(item, '$.support_needs') = 'ARRAY' THEN item->>'$.support_needs[*]' END AS support_needs
"""

_OCCUPANCY_FIELDS = f"""
try_cast(item->>'property_id' AS BIGINT) AS property_id, {iso_date("item->>'as_of_date'")} AS as_of_date,
item->>'region' AS region, try_cast(item->>'occupied_units' AS INTEGER) AS occupied_units,
try_cast(item->>'available_units' AS INTEGER) AS available_units
"""

_REQUEST_FIELDS = f"""
try_cast(item->>'request_id' AS BIGINT) AS request_id, try_cast(item->>'property_id' AS BIGINT) AS property_id,
try_cast(item->>'contractor_id' AS BIGINT) AS contractor_id, item->>'category' AS category,
item->>'priority' AS priority, {_api_timestamp_sql("raised_at")}, {_api_timestamp_sql("due_date")}, {_api_timestamp_sql("completed_at")}
"""

_STATUS_FIELDS = """
try_cast(item->>'contractor_id' AS BIGINT) AS contractor_id, item->>'status' AS status,
try_cast(item->>'crews' AS INTEGER) AS crews, try_cast(item->>'rating' AS DOUBLE) AS rating
"""

PULLED_TENANTS = _endpoint_items_sql("tenants", _TENANT_FIELDS)

LATEST_TENANTS = _latest_items_sql("tenants", "tenant_id", _TENANT_FIELDS)

LATEST_OCCUPANCY = _latest_items_sql(
    "occupancy", "property_id, as_of_date", _OCCUPANCY_FIELDS
)

LATEST_MAINTENANCE_REQUESTS = _latest_items_sql(
    "maintenance_requests", "request_id", _REQUEST_FIELDS
)

LATEST_CONTRACTOR_STATUSES = _latest_items_sql(
    "contractor_status", "contractor_id", _STATUS_FIELDS
)

FEED_LOAD_COUNTS = " UNION ALL ".join(
    f"""
    SELECT source, rows_read, rows_rejected, rows_read - rows_rejected - rows_written AS rows_superseded, rows_written
    FROM (
        SELECT '{source}' AS source, count(*) AS rows_read, count(*) FILTER ({null_key_condition}) AS rows_rejected,
            (SELECT count(*) FROM ({silver_query})) AS rows_written
        FROM {source_query}
    )"""
    for source, source_query, null_key_condition, silver_query in [
        (
            "tenant_change_requests",
            REQUESTS,
            "change_request_id IS NULL",
            LATEST_CHANGE_REQUESTS,
        ),
        ("document_uploads", DOCUMENTS, "document_id IS NULL", LATEST_DOCUMENTS),
        (
            "property_updates",
            UPDATES,
            "property_id IS NULL OR update_ts IS NULL",
            LATEST_PROPERTY_UPDATES,
        ),
        ("operational_history", EVENTS, "event_id IS NULL", LATEST_EVENTS),
    ]
)

WAREHOUSE_LOAD_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source, 'snowflake:{database}' AS source_system,
        (SELECT count(*) FROM {table}) AS rows_read, (SELECT count(*) FROM ({silver_query})) AS rows_written"""
    for table, database, silver_query in [
        ("property_details", "PROPERTY_DB", CLEANSED_PROPERTIES),
        ("tenancy_records", "TENANCY_DB", LATEST_STARTED_TENANCIES),
        ("repair_history", "REPAIR_DB", REPAIRS_WITH_LIFETIME_COUNT),
        ("contractor_info", "CONTRACTOR_DB", CLEANSED_CONTRACTORS),
        ("compliance_records", "COMPLIANCE_DB", CLEANSED_CERTIFICATES),
        ("financial_transactions", "FINANCE_DB", BOOKED_TRANSACTIONS),
    ]
)

ENDPOINT_LOAD_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{endpoint}' AS endpoint, count(*) FILTER (status = 'FAILED') AS pulls_failed,
        coalesce(sum(items), 0)::BIGINT AS rows_pulled,
        CASE WHEN sum(items) > 0 THEN 'WRITTEN' ELSE 'SKIPPED' END AS status,
        (SELECT count(*) FROM ({silver_query})) AS rows_written
    FROM ({PULL_AUDIT}) audit WHERE audit.endpoint = '{endpoint}'"""
    for endpoint, silver_query in [
        ("tenants", LATEST_TENANTS),
        ("occupancy", LATEST_OCCUPANCY),
        ("maintenance_requests", LATEST_MAINTENANCE_REQUESTS),
        ("contractor_status", LATEST_CONTRACTOR_STATUSES),
    ]
)

TYPED_TENANCIES = f"""
SELECT * REPLACE ({iso_date("trim(start_date, ' ')")} AS start_date, {iso_date("trim(end_date, ' ')")} AS end_date),
    {RUN_TIME} AS ingested_at, DATE '2025-07-01' AS ingested_date
FROM (SELECT * FROM tenancy_records WHERE tenancy_id IS NOT NULL {qualify_latest("tenancy_id", TENANCY_RANKING)})
"""

MAJOR_REPAIRS = f"""
SELECT repair_id, property_id, nullif(trim(category, ' '), '') AS category, repair_date, cost_pence,
    {_audit_columns_sql("snowflake:REPAIR_DB")}
FROM repair_history WHERE cost_pence >= 100000 OR priority = 'EMERGENCY'
"""

BRONZE_REPAIRS = "SELECT *, DATE '2025-07-01' AS landing_date FROM repair_history"
