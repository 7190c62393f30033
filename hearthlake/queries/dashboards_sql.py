"""DuckDB reference SQL for the dashboard metrics. Queries build on the Gold tables where possible."""

from hearthlake.queries import gold_sql as gold
from hearthlake.queries import silver_sql as silver

OCCUPANCY_BY_MONTH = f"""
SELECT region, date_trunc('month', as_of_date)::DATE AS month,
    sum(occupied_units)::BIGINT AS occupied, sum(available_units)::BIGINT AS available,
    sum(occupied_units) / nullif(sum(available_units), 0) AS occupancy_rate
FROM ({silver.LATEST_OCCUPANCY}) GROUP BY ALL
"""

CURRENT_PROPERTIES = f"""
SELECT p.property_id, p.region, p.tenancy_id, p.tenant_id, p.repair_count_lifetime, p.last_repair_date,
    (SELECT count(*) FROM compliance_records c WHERE c.property_id = p.property_id) AS certificates,
    (SELECT min(expiry_date) FROM compliance_records c
        WHERE c.property_id = p.property_id AND c.expiry_date >= DATE '2025-07-01') AS next_expiry,
    p.as_of_date,
    CASE WHEN p.as_of_date IS NOT NULL THEN p.occupied_units END AS occupied_units,
    CASE WHEN p.as_of_date IS NOT NULL THEN p.available_units END AS available_units
FROM (SELECT * FROM ({gold.PROPERTY_360}) {silver.qualify_latest("property_id", "as_of_date")}) p
"""

CONTRACTOR_SERVICE_LEVELS = f"""
SELECT contractor_id, region, contractor_name, count(*) AS requests,
    count(*) FILTER (sla_status = 'BREACHED') AS breached,
    count(*) FILTER (sla_status = 'BREACHED' AND completed_at IS NULL) AS open_breached,
    count(*) FILTER (completed_at > due_date) AS completed_late,
    completed_late / nullif(count(*) FILTER (completed_at IS NOT NULL AND due_date IS NOT NULL), 0) AS late_rate
FROM ({gold.MAINTENANCE_OPS}) GROUP BY contractor_id, region, contractor_name
"""

COMPLIANCE_BY_REGION = f"""
SELECT region, certificate_type, count(*) AS properties,
    count(*) FILTER (status = 'EXPIRED') AS expired,
    count(*) FILTER (status = 'EXPIRING_SOON') AS expiring_soon,
    count(*) FILTER (status = 'VALID') AS valid,
    count(*) FILTER (status <> 'EXPIRED') / count(*) AS compliant_rate
FROM (
    SELECT property_id, region, certificate_type, {gold.compliance_status("max(expiry_date)")} AS status
    FROM {silver.CERTIFICATES} JOIN {silver.PROPERTIES} USING (property_id)
    GROUP BY property_id, region, certificate_type
)
GROUP BY region, certificate_type
"""

SUPPORT_CASELOAD = f"""
SELECT tenant_id, count(DISTINCT property_id) AS homes, count(DISTINCT document_id) AS documents,
    coalesce(bool_or(doc_type = 'IDENTITY'), false) AS has_identity,
    coalesce(bool_or(occupied_units > available_units), false) AS ever_overcrowded,
    max(as_of_date) AS last_reading
FROM ({gold.HOUSING_SUPPORT}) WHERE tenant_id IS NOT NULL GROUP BY tenant_id
"""

REPEAT_REPAIRS = f"""
WITH visits AS (
    SELECT DISTINCT property_id, category, repair_date FROM {silver.REPAIRS}
    WHERE category IS NOT NULL AND repair_date IS NOT NULL
), returns AS (
    SELECT * FROM visits v WHERE EXISTS (
        SELECT 1 FROM visits e
        WHERE e.property_id = v.property_id AND e.category = v.category
            AND v.repair_date - e.repair_date BETWEEN 1 AND 30
    )
)
SELECT property_id, count(*) AS repair_count_lifetime, max(repair_date) AS last_repair_date,
    (SELECT count(*) FROM visits v WHERE v.property_id = r.property_id) AS visits,
    (SELECT count(*) FROM returns v WHERE v.property_id = r.property_id) AS repeat_visits
FROM repair_history r WHERE property_id IS NOT NULL GROUP BY property_id
"""

INCOME_AND_REPAIR_SPEND = f"""
SELECT region, date_trunc('month', day)::DATE AS month,
    count(*) FILTER (kind = 'income') AS transactions,
    coalesce(sum(pence) FILTER (kind = 'income'), 0)::BIGINT AS income_pence,
    count(*) FILTER (kind = 'spend') AS repairs,
    coalesce(sum(pence) FILTER (kind = 'spend'), 0)::BIGINT AS spend_pence,
    income_pence - spend_pence AS net_pence
FROM (
    SELECT 'income' AS kind, property_id, txn_date AS day, amount_pence AS pence FROM ({silver.BOOKED_TRANSACTIONS})
    UNION ALL SELECT 'spend', property_id, repair_date, cost_pence FROM repair_history
) LEFT JOIN {silver.PROPERTIES} USING (property_id)
WHERE day IS NOT NULL GROUP BY 1, 2
"""

FANOUT_PER_PROPERTY = "SELECT property_id, {counts} FROM property_details p".format(
    counts=", ".join(
        f"(SELECT count(*) FROM ({subquery}) x WHERE x.property_id = p.property_id) AS {alias}"
        for alias, subquery in [
            ("certificates", silver.CLEANSED_CERTIFICATES),
            ("readings", silver.LATEST_OCCUPANCY),
            ("change_requests", silver.LATEST_CHANGE_REQUESTS),
            ("property_360_rows", gold.PROPERTY_360),
            ("compliance_audit_rows", gold.COMPLIANCE_AUDIT),
        ]
    )
)

REQUESTED_CHANGES = f"""
WITH forms AS (
    SELECT change_request_id, details,
        CASE WHEN json_valid(details) THEN CASE WHEN json_type(details) = 'OBJECT' THEN details END END AS form
    FROM ({silver.LATEST_CHANGE_REQUESTS})
), changes AS (
    SELECT change_request_id, unnest(list) AS change, generate_subscripts(list, 1) AS change_no
    FROM (SELECT change_request_id, json_extract(form, '$.changes[*]') AS list FROM forms)
)
SELECT change_request_id,
    CASE WHEN details IS NULL THEN 'EMPTY' WHEN form IS NULL THEN 'MALFORMED' ELSE 'OK' END AS parse_status,
    form->>'channel' AS channel, try_cast(form->>'urgent' AS BOOLEAN) AS urgent, change_no::INTEGER AS change_no,
    change->>'field' AS field_name, change->>'old' AS old_value, change->>'new' AS new_value
FROM forms LEFT JOIN changes USING (change_request_id)
"""
