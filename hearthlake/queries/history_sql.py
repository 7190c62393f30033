"""DuckDB SQL that computes the expected SCD2 property histories from the raw tables."""

from hearthlake.queries import silver_sql as silver
from hearthlake.queries.silver_sql import RUN_TIME, qualify_latest


def versions(states_sql: str) -> str:
    """Return SQL for an SCD2 history with one row per property change. The input must have `valid_from`."""
    return f"""
    SELECT property_id, status, bedrooms, rent_pence, valid_from,
        lead(valid_from) OVER (PARTITION BY property_id ORDER BY valid_from) AS valid_to, valid_to IS NULL AS is_current
    FROM (
        SELECT * FROM ({states_sql})
        WINDOW in_time AS (PARTITION BY property_id ORDER BY valid_from)
        QUALIFY row_number() OVER in_time = 1
            OR status IS DISTINCT FROM lag(status) OVER in_time
            OR bedrooms IS DISTINCT FROM lag(bedrooms) OVER in_time
            OR rent_pence IS DISTINCT FROM lag(rent_pence) OVER in_time
    )"""


LATEST_PROPERTY_STATES = f"SELECT * FROM ({silver.LATEST_PROPERTY_UPDATES}) {qualify_latest('property_id', 'update_ts')}"

UPSERTED_HISTORY = versions(f"""
SELECT property_id, status, bedrooms, rent_pence, TIMESTAMP '2025-04-01' AS valid_from FROM {silver.PROPERTIES}
UNION ALL SELECT property_id, status, bedrooms, rent_pence, {RUN_TIME} FROM ({LATEST_PROPERTY_STATES})
""")

DAILY_HISTORY = versions(f"""
SELECT *, landing_date + INTERVAL 9 HOUR AS valid_from FROM {silver.UPDATES}
WHERE property_id IS NOT NULL AND update_ts IS NOT NULL
{qualify_latest("property_id, landing_date", f"update_ts, {silver.UPDATE_RANKING}")}
""")

REQUESTS_WITH_STATE = f"""
SELECT m.request_id, m.property_id, m.raised_at, h.valid_from, h.status AS property_status, h.bedrooms, h.rent_pence
FROM ({silver.LATEST_MAINTENANCE_REQUESTS}) m
LEFT JOIN ({DAILY_HISTORY}) h
    ON h.property_id = m.property_id AND h.valid_from <= m.raised_at AND m.raised_at < coalesce(h.valid_to, 'infinity')
"""

HISTORY_VALIDATION = f"""
SELECT property_id, count(*) AS versions, count(*) FILTER (valid_to IS NULL) AS open_versions,
    count(valid_to) FILTER (valid_to IS DISTINCT FROM next_from) AS loose_ends,
    count(*) FILTER (valid_to <= valid_from OR is_current <> (valid_to IS NULL)) AS malformed,
    open_versions = 1 AND loose_ends = 0 AND malformed = 0 AS is_sound
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY property_id ORDER BY valid_from) AS next_from FROM ({DAILY_HISTORY})
)
GROUP BY property_id
"""
