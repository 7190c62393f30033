"""Incremental loads based on a high watermark.

The watermark is saved last, and every preceding write is idempotent. If a run fails at any point,
the next run recovers from the stored state alone, without losing or duplicating rows.

Rows whose watermark column is null, or that arrive at or below the stored watermark, are never loaded.
"""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hearthlake.functions.columns import column
from hearthlake.jobs.configured import ConfiguredRun
from hearthlake.jobs.run_log import LoadResult, JobOutcome, retried
from hearthlake.jobs.runs import Job, run_jobs
from hearthlake.operators.transform import apply_rules
from hearthlake.sources.control import LAYERS, ControlRow, collect_control_rows
from hearthlake.sources.systems import Systems
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.merges import refresh_copy, upsert_history, upsert_latest
from hearthlake.tables.versions import WRITE_ID_COLUMN
from hearthlake.tables.watermarks import Watermark, read_watermark, save_watermark

_LOAD = "_load"


@dataclass(frozen=True)
class Increment:
    """Newly landed rows and the watermark to save once all downstream writes have completed."""

    rows: DataFrame
    row_count: int
    watermark: Watermark


def land_increment(
    lake: Lakehouse,
    source: DataFrame,
    watermark_column: str,
    bronze_table: str,
    job_id: str | None = None,
) -> Increment:
    """Append source rows strictly above the stored watermark to Bronze, recording it in `loaded_after`.

    The filter is pushed down to the source scan. Each load writes a numbered partition. The number
    advances only with the watermark, so a restart overwrites the output of an interrupted run.

    The watermark is keyed by `job_id`, which defaults to the table name. A table is owned by the job
    that first loaded it, and pointing a job at a new table resets its watermark.
    """
    job_id = job_id or bronze_table
    if (owner := lake.properties(bronze_table).get("job_id", job_id)) != job_id:
        raise ValueError(f"{bronze_table} belongs to the job {owner}")
    stored_watermark = read_watermark(lake, job_id)
    if stored_watermark.loads and not lake.exists(bronze_table):
        save_watermark(lake, job_id, watermark_column, stored_watermark := Watermark())
    watermark_expr = column(watermark_column)
    lower_bound = lit(stored_watermark.value).cast(
        source.select(watermark_expr).schema[0].dataType
    )
    new_df = source.where(
        watermark_expr.isNotNull()
        if stored_watermark.value is None
        else watermark_expr > lower_bound
    )
    partition_filter = {_LOAD: [stored_watermark.loads + 1]}
    observation = Observation()
    bronze_df = new_df.withColumns(
        {"loaded_after": lower_bound, _LOAD: lit(stored_watermark.loads + 1)}
    ).observe(observation, F.max(watermark_expr).cast("string").alias("value"))
    rows_copied = lake.append(
        bronze_table,
        bronze_df,
        [_LOAD],
        replacing=partition_filter,
        skip_empty=True,
        properties={"job_id": job_id},
    )
    watermark = (
        Watermark(observation.get["value"], stored_watermark.loads + 1)
        if rows_copied
        else stored_watermark
    )
    return Increment(
        lake.table(bronze_table, partition_filter if rows_copied else {_LOAD: []}).drop(
            "loaded_after"
        ),
        rows_copied,
        watermark,
    )


def append_increment(
    lake: Lakehouse, source: DataFrame, watermark_column: str, bronze_table: str
) -> int:
    """Append new source rows to Bronze, advance the watermark and return the number of rows copied."""
    increment = land_increment(lake, source, watermark_column, bronze_table)
    if increment.row_count:
        save_watermark(lake, bronze_table, watermark_column, increment.watermark)
    return increment.row_count


def run_incremental(
    lake: Lakehouse, systems: Systems, control: DataFrame, run_time: datetime
) -> list[JobOutcome]:
    """Update Bronze, Silver and Gold for each enabled control row with a `watermark_column`.

    The three table names are derived from the row's target, and jobs whose table names collide fail. A load
    reports the rows copied as `rows_read` and the merged table's row count as `rows_written`. With `change_cols`,
    the increment is merged into the SCD Type 2 history at the row's target, the same table a full load updates.
    Each job waits for its upstream jobs, and those without a watermark column run as full loads.
    """
    run = ConfiguredRun(lake, systems, collect_control_rows(control), run_time)
    incremental_rows = [
        row for row in run.rows if row.is_enabled and row.setting("watermark_column")
    ]
    bronze_table_by_job = {
        row.job_id: _layer_table_name(row, "bronze") for row in incremental_rows
    }
    job_count_by_table = Counter(bronze_table_by_job.values())

    def run_load(row: ControlRow) -> list[LoadResult]:
        if row.job_id not in bronze_table_by_job:
            return run.load(row)
        if job_count_by_table[bronze_table_by_job[row.job_id]] > 1:
            raise ValueError(
                f"another job would load {bronze_table_by_job[row.job_id]} too"
            )
        row.require_loadable()
        return [
            retried(
                lake,
                row.target,
                partial(_run_incremental_load, run, row, run.read_source(row)),
            )
        ]

    jobs = [
        Job(row.job_id, partial(run_load, row), row.upstream, row.is_enabled)
        for row in run.with_upstream(bronze_table_by_job)
    ]
    return run_jobs(lake, jobs, run_time)


def get_incremental_status(
    lake: Lakehouse, row: ControlRow
) -> tuple[str | None, int, int]:
    """Return an incremental load's watermark and the row counts of its merged and Gold tables."""
    _, merged_table, gold_table = get_layer_table_names(row)
    return (
        read_watermark(lake, row.job_id).value,
        lake.row_count(merged_table),
        lake.row_count(gold_table),
    )


def get_layer_table_names(row: ControlRow) -> tuple[str, str, str]:
    """Return the Bronze, merged and Gold table names. SCD Type 2 history is merged at its target, even in Gold."""
    bronze_table, silver_table, gold_table = (
        _layer_table_name(row, layer) for layer in LAYERS
    )
    return (
        bronze_table,
        (
            gold_table
            if row.rules().change_cols and row.target == gold_table
            else silver_table
        ),
        gold_table,
    )


def _layer_table_name(row: ControlRow, layer: str) -> str:
    *catalog, _, table = row.target.split(".")
    return ".".join([*catalog, layer, table])


def _run_incremental_load(
    run: ConfiguredRun, row: ControlRow, source: DataFrame
) -> LoadResult:
    lake = run.lake
    rules = row.rules()
    watermark_column = row.setting("watermark_column")
    bronze_table, merged_table, gold_table = get_layer_table_names(row)
    increment = land_increment(lake, source, watermark_column, bronze_table, row.job_id)
    if not rules.change_cols:
        _refresh_silver(lake, row, increment)
    elif increment.row_count or not lake.exists(merged_table):
        upsert_history(
            lake,
            merged_table,
            apply_rules(increment.rows, rules),
            rules.dedup_keys,
            rules.change_cols,
            run.run_time,
        )
    if merged_table != gold_table:
        refresh_copy(lake, merged_table, gold_table)
    if increment.row_count:
        save_watermark(lake, row.job_id, watermark_column, increment.watermark)
    return LoadResult(
        row.job_id,
        merged_table,
        lake.row_count(merged_table),
        rows_read=increment.row_count,
    )


def _refresh_silver(lake: Lakehouse, row: ControlRow, increment: Increment) -> None:
    """Update Silver to match the result of applying the transform rules to all of Bronze.

    Normally only the increment is merged. Silver is rebuilt from Bronze if it was not built with the
    current rules: on the first run, after the rules change, or after a full load overwrites it.
    """
    bronze_table, silver_table, _ = get_layer_table_names(row)
    rules = row.rules()
    rules_text = row.transform_rules or "{}"
    if lake.properties(silver_table).get("rules") != rules_text:
        partition_cols = [] if rules.dedup_keys else [_LOAD]
        bronze_df = lake.table(bronze_table, with_hidden=bool(partition_cols)).drop(
            "loaded_after", WRITE_ID_COLUMN
        )
        lake.overwrite(
            silver_table,
            apply_rules(bronze_df, rules),
            partition_cols,
            properties={"rules": rules_text},
        )
    elif increment.row_count:
        transformed_df = apply_rules(increment.rows, replace(rules, dedup_keys=()))
        load_no = increment.watermark.loads
        if rules.dedup_keys:
            upsert_latest(
                lake, silver_table, transformed_df, rules.dedup_keys, rules.order_by
            )
        else:
            lake.append(
                silver_table,
                transformed_df.withColumn(_LOAD, lit(load_no)),
                [_LOAD],
                replacing={_LOAD: [load_no]},
            )
