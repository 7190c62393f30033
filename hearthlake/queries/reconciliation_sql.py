"""DuckDB SQL that computes the expected reconciliation results from the raw tables using plain joins."""

from string import ascii_lowercase, ascii_uppercase

from hearthlake.queries import silver_sql as silver
from hearthlake.queries.history_sql import LATEST_PROPERTY_STATES

SOURCE = "(SELECT * EXCLUDE (side) FROM patient_dumps WHERE side = 'source')"
TARGET = "(SELECT * EXCLUDE (side) FROM patient_dumps WHERE side = 'target')"


def _any_column_differs(*columns: str) -> str:
    return " OR ".join(f"s.{column} IS DISTINCT FROM t.{column}" for column in columns)


def _normalise_code(expr: str) -> str:
    upper_expr = f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"nullif(regexp_replace({upper_expr}, '[ \\t\\x{{A0}}]', '', 'g'), '')"


def _unique_key_rows(relation: str) -> str:
    return f"(SELECT * FROM {relation} QUALIFY count(*) OVER (PARTITION BY patient_id) = 1)"


_UNIQUE_KEY_JOIN = (
    f"{_unique_key_rows(SOURCE)} s JOIN {_unique_key_rows(TARGET)} t USING (patient_id)"
)

PATIENT_HASH_DEFECTS = f"""
WITH s AS (SELECT patient_id, concat_ws('|', dob, gender, postcode) AS content FROM {SOURCE}),
    t AS (SELECT patient_id, concat_ws('|', dob, gender, postcode) AS content FROM {TARGET})
SELECT patient_id, 'MISSING_IN_TARGET' AS defect_type FROM s ANTI JOIN t USING (patient_id)
UNION ALL SELECT patient_id, 'MISSING_IN_SOURCE' FROM t ANTI JOIN s USING (patient_id)
UNION ALL SELECT patient_id, 'HASH_MISMATCH' FROM s JOIN t USING (patient_id) WHERE s.content <> t.content
"""

PATIENT_OUTCOMES = f"""
SELECT patient_id,
    CASE
        WHEN patient_id IS NULL THEN 'NULL_KEY'
        WHEN source_rows > 1 OR target_rows > 1 THEN 'DUPLICATE_KEY'
        WHEN source_rows = 0 THEN 'MISSING_IN_SOURCE'
        WHEN target_rows = 0 THEN 'MISSING_IN_TARGET'
        WHEN patient_id IN (SELECT patient_id FROM {_UNIQUE_KEY_JOIN} WHERE {_any_column_differs("dob", "gender", "postcode")})
            THEN 'HASH_MISMATCH'
        ELSE 'MATCHED'
    END AS defect_type,
    source_rows, target_rows
FROM (
    SELECT patient_id,
        count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows
    FROM patient_dumps WHERE side IN ('source', 'target') GROUP BY patient_id
)
"""

PATIENT_STRICT_DEFECTS = (
    f"SELECT * FROM ({PATIENT_OUTCOMES}) WHERE defect_type <> 'MATCHED'"
)

_NEXT_DUMPS = f"(SELECT *, 'source' AS side FROM {SOURCE} UNION ALL SELECT *, 'target' FROM patient_next_release)"

DEFECT_TREND = f"""
SELECT coalesce(e.patient_id, l.patient_id) AS patient_id,
    e.defect_type AS earlier_defect, l.defect_type AS later_defect,
    CASE WHEN e.defect_type IS NULL THEN 'NEW' WHEN l.defect_type IS NULL THEN 'FIXED' ELSE 'PERSISTING' END AS trend
FROM ({PATIENT_STRICT_DEFECTS}) e
FULL JOIN ({PATIENT_STRICT_DEFECTS.replace("patient_dumps", _NEXT_DUMPS)}) l
    ON e.patient_id IS NOT DISTINCT FROM l.patient_id
"""

PATIENTS_PER_OUTCOME = f"""
SELECT outcome, count(defect_type) AS patients, 100 * patients / nullif(sum(patients) OVER (), 0) AS share_pct
FROM (
    SELECT unnest(
        ['MATCHED', 'NULL_KEY', 'DUPLICATE_KEY', 'MISSING_IN_SOURCE', 'MISSING_IN_TARGET', 'HASH_MISMATCH']
    ) AS outcome
) LEFT JOIN ({PATIENT_OUTCOMES}) ON defect_type = outcome
GROUP BY outcome
"""

PATIENT_COLUMN_DELTAS = " UNION ALL ".join(
    f"""
    SELECT patient_id, '{column}' AS column_name, s.{column}::VARCHAR AS source_value, t.{column}::VARCHAR AS target_value
    FROM {_UNIQUE_KEY_JOIN} WHERE {_any_column_differs(column)}"""
    for column in ("site_code", "dob", "gender", "postcode")
)

MISMATCH_CLASSIFICATION = f"""
SELECT patient_id,
    CASE WHEN s.dob IS NOT DISTINCT FROM t.dob
        AND {_normalise_code("s.gender")} IS NOT DISTINCT FROM {_normalise_code("t.gender")}
        AND {_normalise_code("s.postcode")} IS NOT DISTINCT FROM {_normalise_code("t.postcode")}
    THEN 'COSMETIC' ELSE 'REAL' END AS verdict,
    {_normalise_code("s.postcode")} AS source_postcode, {_normalise_code("t.postcode")} AS target_postcode
FROM {_UNIQUE_KEY_JOIN} WHERE {_any_column_differs("dob", "gender", "postcode")}
"""

# Checksum values are omitted because only their equality is meaningful.
SITES_IN_SYNC = f"""
WITH leftovers AS (
    (FROM {SOURCE} EXCEPT ALL FROM {TARGET}) UNION ALL (FROM {TARGET} EXCEPT ALL FROM {SOURCE})
)
SELECT site_code, count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'target') AS target_rows,
    (SELECT count(*) FROM leftovers l WHERE l.site_code IS NOT DISTINCT FROM d.site_code) AS unmatched_rows,
    NOT EXISTS (SELECT 1 FROM leftovers l WHERE l.site_code IS NOT DISTINCT FROM d.site_code) AS in_sync
FROM patient_dumps d WHERE side IN ('source', 'target') GROUP BY site_code
"""

_RELEASE_METRICS = {
    "row_count": "SELECT count(*) FROM {side}",
    "distinct_ids": "SELECT count(DISTINCT patient_id) FROM {side}",
    **{
        f"nulls.{column}": f"SELECT count(*) FROM {{side}} WHERE {column} IS NULL"
        for column in ("patient_id", "site_code", "dob", "gender", "postcode")
    },
    "repeated_ids": "SELECT count(patient_id) FROM (SELECT patient_id FROM {side} GROUP BY 1 HAVING count(*) > 1)",
    "unmatched_rows": "SELECT count(*) FROM (FROM {side} EXCEPT ALL FROM {other})",
}

RELEASE_CHECKS = """
SELECT *,
    source_value = target_value AND (source_value = 0 OR check_name NOT IN ('repeated_ids', 'unmatched_rows')) AS passed
FROM ({measures})
""".format(
    measures=" UNION ALL ".join(
        f"SELECT '{check_name}' AS check_name, ({metric_sql.format(side=SOURCE, other=TARGET)}) AS source_value,"
        f" ({metric_sql.format(side=TARGET, other=SOURCE)}) AS target_value"
        for check_name, metric_sql in _RELEASE_METRICS.items()
    )
)

FEED_MASTER_RECONCILIATION = f"""
SELECT property_id,
    CASE
        WHEN s.property_id IS NULL THEN 'MISSING_IN_SOURCE' WHEN t.property_id IS NULL THEN 'MISSING_IN_TARGET'
        ELSE 'HASH_MISMATCH'
    END AS defect_type,
    CASE WHEN defect_type = 'HASH_MISMATCH' THEN concat_ws(',',
        if({_any_column_differs("status")}, 'status', NULL),
        if({_any_column_differs("bedrooms")}, 'bedrooms', NULL),
        if({_any_column_differs("rent_pence")}, 'rent_pence', NULL)
    ) END AS differing_columns,
    CASE WHEN defect_type = 'HASH_MISMATCH' THEN if(s.update_ts <= t.updated_at, 'target', 'source') END AS newer_side
FROM ({LATEST_PROPERTY_STATES}) s FULL JOIN {silver.PROPERTIES} t USING (property_id)
WHERE s.property_id IS NULL OR t.property_id IS NULL OR {_any_column_differs("status", "bedrooms", "rent_pence")}
"""

LEDGER_CONTROL_TOTALS = f"""
SELECT date_trunc('month', txn_date)::DATE AS month,
    count(*) AS source_rows, coalesce(sum(amount_pence), 0)::BIGINT AS source_pence,
    count(*) FILTER (booked) AS silver_rows, coalesce(sum(amount_pence) FILTER (booked), 0)::BIGINT AS silver_pence,
    count(*) FILTER (NOT booked) AS excluded_rows,
    coalesce(sum(amount_pence) FILTER (NOT booked), 0)::BIGINT AS excluded_pence, true AS balanced
FROM (SELECT *, coalesce(status IN ('POSTED', 'SETTLED'), false) AS booked FROM {silver.LEDGER}) GROUP BY 1
"""

FEED_KEY_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{source}' AS source, count(*) AS source_keys, (SELECT count(*) FROM ({target_sql})) AS target_rows,
        0::BIGINT AS keys_lost, 0::BIGINT AS keys_added, 0::BIGINT AS keys_repeated,
        if(count(*) > 0, 100, NULL)::DOUBLE AS accuracy_pct
    FROM (SELECT DISTINCT {keys} FROM {source_sql}) WHERE COLUMNS(*) IS NOT NULL"""
    for source, source_sql, keys, target_sql in [
        (
            "tenant_change_requests",
            silver.REQUESTS,
            "change_request_id",
            silver.LATEST_CHANGE_REQUESTS,
        ),
        ("document_uploads", silver.DOCUMENTS, "document_id", silver.LATEST_DOCUMENTS),
        (
            "property_updates",
            silver.UPDATES,
            "property_id, update_ts",
            silver.LATEST_PROPERTY_UPDATES,
        ),
        ("operational_history", silver.EVENTS, "event_id", silver.LATEST_EVENTS),
    ]
)
