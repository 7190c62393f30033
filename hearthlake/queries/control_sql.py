"""DuckDB reference SQL over the raw tables, for the control-table queries that can be expressed in SQL."""

from hearthlake.queries import silver_sql as silver
from hearthlake.queries.quality_sql import SOURCE_CELLS, SOURCE_COLUMNS, SOURCE_TABLES
from hearthlake.queries.silver_sql import (
    cleanse_sql,
    qualify_latest,
    iso_date,
    whole_number,
)

VALID_TENANCIES = f"""
SELECT * FROM (
    SELECT * REPLACE ({iso_date("start_date")} AS start_date, {iso_date("end_date")} AS end_date)
    FROM {silver.TENANCIES}
)
WHERE status <> 'SUSPENDED' AND tenancy_id IS NOT NULL AND start_date IS NOT NULL
    AND coalesce(rent_pence BETWEEN 1 AND 200000, true)
"""

DEDUPLICATED_TENANCIES = (
    f"{VALID_TENANCIES} {qualify_latest('tenancy_id', silver.TENANCY_RANKING)}"
)

CONFIGURED_RULE_VIOLATIONS = f"""
WITH jobs AS (
    SELECT job_id, source_config->>'table' AS table_name, transform_rules AS rules
    FROM etl_config WHERE json_valid(transform_rules)
), rules AS (
    SELECT *, 'nulls' AS kind, unnest(rules->>'$.not_null[*]') AS column_name FROM jobs
    UNION SELECT *, 'dupes', unnest(rules->>'$.unique[*]') FROM jobs
    UNION SELECT *, 'range', unnest(json_keys(rules, '$.range')) FROM jobs
), counted AS (
    SELECT job_id, kind, column_name,
        (rules->'range'->column_name->>0)::DOUBLE AS low, (rules->'range'->column_name->>1)::DOUBLE AS high,
        CASE rules->'casts'->>column_name
            WHEN 'date' THEN {iso_date("text")}::VARCHAR WHEN 'long' THEN {whole_number("text")}::VARCHAR ELSE text
        END AS value,
        count(cell) AS copies
    FROM rules JOIN ({SOURCE_COLUMNS}) USING (table_name, column_name)
        LEFT JOIN {cleanse_sql(f"({SOURCE_CELLS})", "text")} USING (table_name, column_name)
    GROUP BY ALL
)
SELECT job_id, kind || '.' || column_name AS rule_name, sum(copies)::BIGINT AS rows_checked,
    sum(CASE
        WHEN kind = 'nulls' AND value IS NULL THEN copies
        WHEN kind = 'dupes' AND copies > 1 THEN 1
        WHEN kind = 'range' AND try_cast(value AS DOUBLE) NOT BETWEEN low AND high THEN copies
        ELSE 0
    END)::BIGINT AS violations
FROM counted GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
WITH jobs AS (
    SELECT job_id, source_config->>'table' AS table_name, schema_json FROM etl_config
    WHERE json_valid(schema_json) AND (source_config->>'table') IN {SOURCE_TABLES}
), expected AS (
    SELECT job_id, lower(field->>'name') AS column_name, field->>'type' AS expected_type
    FROM (SELECT job_id, unnest(json_extract(schema_json, '$.fields[*]')) AS field FROM jobs)
), actual AS (
    SELECT job_id, column_name,
        CASE column_type
            WHEN 'BIGINT' THEN 'long' WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(column_type)
        END AS actual_type
    FROM jobs JOIN ({SOURCE_COLUMNS}) USING (table_name)
)
SELECT job_id, column_name,
    CASE
        WHEN actual_type IS NULL THEN 'MISSING' WHEN expected_type IS NULL THEN 'EXTRA' ELSE 'TYPE_MISMATCH'
    END AS issue,
    expected_type, actual_type
FROM expected FULL JOIN actual USING (job_id, column_name) WHERE expected_type IS DISTINCT FROM actual_type
"""

# All paths in the dependency graph. Path length is capped at the job count so the recursion ends on cycles.
_DEPENDENCY_PATHS_CTE = """
WITH RECURSIVE links AS (
    SELECT * FROM (SELECT unnest(dependencies) AS upstream, job_id AS downstream FROM etl_config)
    WHERE upstream IS NOT NULL
), walks AS (
    SELECT upstream, downstream, 1 AS length FROM links
    UNION
    SELECT w.upstream, l.downstream, length + 1 FROM walks w JOIN links l ON l.upstream = w.downstream
    WHERE length < (SELECT count(*) FROM etl_config)
)
"""

JOB_WAVES = f"""
{_DEPENDENCY_PATHS_CTE}
SELECT job_id,
    CASE
        WHEN bool_or(upstream = job_id) THEN 'CYCLE'
        WHEN bool_or(upstream NOT IN (SELECT job_id FROM etl_config)) THEN 'BLOCKED'
        WHEN bool_or(upstream IN (SELECT upstream FROM walks WHERE upstream = downstream)) THEN 'BLOCKED'
        ELSE 'READY'
    END AS state,
    CASE WHEN state = 'READY' THEN coalesce(max(length), 0) END AS wave
FROM etl_config LEFT JOIN walks ON downstream = job_id GROUP BY job_id
"""

DOWNSTREAM_JOBS = f"""
{_DEPENDENCY_PATHS_CTE}
SELECT upstream AS failed_job, downstream AS affected_job, min(length) AS distance, target_table AS affected_table
FROM walks JOIN etl_config ON job_id = downstream
WHERE upstream <> downstream AND upstream IN (SELECT job_id FROM etl_config)
GROUP BY ALL
"""

JOB_HEALTH = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY job_key ORDER BY started_at NULLS FIRST, run_id) AS place,
        if(status = 'SUCCEEDED' AND ended_at >= started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) AS micros
    FROM (SELECT DISTINCT * FROM job_runs)
), changes AS (
    SELECT run_id, quantile_disc(rows_written::HUGEINT, 0.5) OVER earlier AS baseline,
        2 * rows_written::HUGEINT < baseline AS is_drop, rows_written > 2 * baseline AS is_spike
    FROM runs WHERE status = 'SUCCEEDED' AND rows_written IS NOT NULL
    WINDOW earlier AS (PARTITION BY job_key ORDER BY place ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 7
)
SELECT job_key, count(*) AS runs,
    count(*) FILTER (status = 'SUCCEEDED') AS successes, count(*) FILTER (status = 'FAILED') AS failures,
    failures / nullif(failures + successes, 0) AS failure_rate, last(status ORDER BY place) AS last_status,
    count(*) FILTER (status = 'FAILED' AND place > last_success) AS open_failures,
    median(micros) / 1e6 AS median_seconds, max(micros) / 1e6 AS max_seconds,
    count(*) FILTER (is_drop) AS drops, count(*) FILTER (is_spike) AS spikes,
    arg_max(run_id, place) FILTER (is_drop OR is_spike) AS last_change_run
FROM (SELECT *, max(if(status = 'SUCCEEDED', place, 0)) OVER (PARTITION BY job_key) AS last_success FROM runs)
LEFT JOIN changes USING (run_id)
GROUP BY job_key
"""
