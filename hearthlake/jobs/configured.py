"""Metadata-driven loads defined by rows in the control table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hearthlake.jobs.run_log import LoadResult, JobOutcome, retried, format_run_label
from hearthlake.jobs.runs import Job, run_jobs
from hearthlake.operators.transform import get_valid_rows, apply_rules_with_metrics
from hearthlake.quality.offenders import VIOLATING_VALUES_SCHEMA, find_violating_values
from hearthlake.quality.schema import require_schema
from hearthlake.reconciliation.reports import store_report
from hearthlake.runtime.frames import local_frame, union_all
from hearthlake.runtime.scratch import materialize
from hearthlake.runtime.tasks import map_concurrently, run_concurrently
from hearthlake.sources.control import ControlRow, collect_control_rows
from hearthlake.sources.pulls import ITEM_ORDER, Pulls
from hearthlake.sources.registry import Endpoint, WarehouseTable
from hearthlake.sources.systems import Systems
from hearthlake.sources.warehouse import ExtractWarehouse
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.merges import upsert_history


@dataclass(frozen=True)
class ConfiguredRun:
    """Context shared by all loads in a run: the lakehouse, source systems, control rows and run time."""

    lake: Lakehouse
    systems: Systems
    rows: Sequence[ControlRow]
    run_time: datetime

    def with_upstream(self, job_ids: Collection[str]) -> list[ControlRow]:
        """Return the control rows for the given jobs and their transitive dependencies."""
        by_id = {row.job_id: row for row in self.rows}
        if unknown_ids := set(job_ids) - by_id.keys():
            raise LookupError(
                f"the control table has no job {', '.join(sorted(unknown_ids))}"
            )
        visited, frontier = set(), set(job_ids)
        while frontier:
            visited |= frontier
            frontier = {
                dep_id
                for job_id in frontier
                for dep_id in by_id[job_id].upstream
                if dep_id in by_id
            } - visited
        return [row for row in self.rows if row.job_id in visited]

    def stored_table(self, row: ControlRow, name: str | None) -> DataFrame | None:
        """Resolve `name`, which may be an upstream job's `target_table`, to a lakehouse table, or None if not found."""
        name = next(
            (
                other.target
                for other in self.rows
                if other.target_table == name and other.job_id in row.upstream
            ),
            name,
        )
        return (
            self.lake.table(name)
            if name and self.lake.could_have(name) and self.lake.exists(name)
            else None
        )

    def read_source(self, row: ControlRow) -> DataFrame:
        """Read a control row's source and validate it against the expected schema.

        A `table` that exists in the lakehouse is treated as another job's target and read from there. Any
        other source is read from the system specified by `source_type`.
        """
        if row.source_type not in _READERS:
            raise ValueError(f"no reader for source type {row.source_type!r}")
        expected_schema = row.expected_schema()
        source_df = self.stored_table(row, row.setting("table")) or _READERS[
            row.source_type
        ](self.systems, row)
        if expected_schema is not None:
            require_schema(source_df.schema, expected_schema)
        return source_df

    def load(self, row: ControlRow) -> list[LoadResult]:
        """Run one load. Bronze is loaded unchanged; other layers apply the row's rules and report violations."""
        row.require_loadable()
        source_df = self.read_source(row)
        write = partial(
            retried, self.lake, row.target, partial(self._write, row, source_df)
        )
        return run_concurrently(
            self.lake.spark, write, partial(self.report_offenders, row, source_df)
        )[:1]

    def report_offenders(self, row: ControlRow, source_df: DataFrame) -> None:
        """Store the values that violate the row's `unique` and `references` rules, tagged with the job and run ids."""
        rules = row.rules()
        if row.target_layer != "bronze" and (rules.unique or rules.references):
            violations_df = find_violating_values(
                get_valid_rows(source_df, rules), rules, partial(self.stored_table, row)
            )
            violations_df = violations_df.select(lit(row.job_id).alias("job_id"), "*")
            store_report(
                self.lake,
                _violations_table_name(row),
                violations_df,
                format_run_label(self.run_time),
            )

    def _write(self, row: ControlRow, source_df: DataFrame) -> LoadResult:
        lake = self.lake
        rules = row.rules()
        target = row.target
        if row.target_layer == "bronze":
            rows_written = lake.overwrite(target, source_df, keep_columns=True)
            return LoadResult(
                row.job_id,
                target,
                rows_written,
                rows_read=rows_written,
                rows_rejected=0,
            )

        transformed_df, metrics = apply_rules_with_metrics(source_df, rules)
        if rules.change_cols:
            # Materialize first so that the metrics are collected in a result stage, where Spark counts exactly once.
            staged_df = materialize(transformed_df, "states")
            upsert_history(
                lake,
                target,
                staged_df,
                rules.dedup_keys,
                rules.change_cols,
                self.run_time,
            )
            rows_written = lake.row_count(target)
        else:
            rows_written = lake.overwrite(
                target, transformed_df, keep_columns=row.target_layer == "silver"
            )
        return LoadResult(row.job_id, target, rows_written, **metrics.get)


def run_configured(
    lake: Lakehouse,
    systems: Systems,
    control: DataFrame,
    run_time: datetime,
    job_id: str | None = None,
) -> list[JobOutcome]:
    """Run every configured load in dependency order, or only `job_id` and its upstream dependencies."""
    run = ConfiguredRun(lake, systems, collect_control_rows(control), run_time)
    rows = run.rows if job_id is None else run.with_upstream([job_id])
    return run_jobs(
        lake,
        [
            Job(row.job_id, partial(run.load, row), row.upstream, row.is_enabled)
            for row in rows
        ],
        run_time,
    )


def read_violations(
    lake: Lakehouse, rows: Sequence[ControlRow], run_time: datetime
) -> DataFrame:
    """Read the rule violations that the given jobs recorded in one run."""
    tables = [
        name
        for name in dict.fromkeys(map(_violations_table_name, rows))
        if lake.exists(name)
    ]
    reports = map_concurrently(
        lake.spark,
        lambda name: lake.table(name, {"run_id": [format_run_label(run_time)]}),
        tables,
    )
    empty_df = local_frame(
        lake.spark, [], f"job_id string, {VIOLATING_VALUES_SCHEMA}, run_id string"
    )
    return union_all([empty_df, *reports]).drop("run_id")


def _violations_table_name(row: ControlRow) -> str:
    """Return a per-target violations table name, so jobs in different applications never write to the same table."""
    return f"audit.{'_'.join(row.target.split('.')[-2:])}_violations"


def _read_landed(systems: Systems, row: ControlRow) -> DataFrame:
    """Read landing zone files. Parquet is self-describing and queryable; other formats use the expected schema."""
    source = _build_warehouse_source(row)
    file_format = row.settings().get("format", "parquet")
    if source.query:
        return ExtractWarehouse(systems.landing).read(source)
    schema = None if file_format == "parquet" else _get_declared_schema(row).toDDL()
    multi_line = row.settings().get("multi_line", True)
    return systems.landing.read(
        source.table, schema=schema, file_format=file_format, multi_line=multi_line
    )


def _read_warehouse(systems: Systems, row: ControlRow) -> DataFrame:
    return systems.warehouse.read(_build_warehouse_source(row))


def _read_endpoint(systems: Systems, row: ControlRow) -> DataFrame:
    settings = row.settings()
    schema = _get_declared_schema(row)
    if "endpoint" not in settings:
        raise ValueError("source_config names no endpoint")
    name = settings["endpoint"]
    endpoint = Endpoint(
        name, settings.get("path", f"/{name}"), row.target_table, (), schema.toDDL()
    )
    return Pulls.of(systems.api, [endpoint]).items(name).drop(*ITEM_ORDER)


_READERS = {"adls": _read_landed, "snowflake": _read_warehouse, "api": _read_endpoint}


def _build_warehouse_source(row: ControlRow) -> WarehouseTable:
    settings = row.settings()
    if not settings.get("table") and not settings.get("query"):
        raise ValueError("source_config names neither a table nor a query")
    return WarehouseTable(
        database=settings.get("database"),
        schema=settings.get("schema"),
        table=settings.get("table") or row.job_id,
        target=row.target_table,
        query=settings.get("query"),
        split_by=settings.get("split_by"),
    )


def _get_declared_schema(row: ControlRow) -> StructType:
    schema = row.expected_schema()
    if schema is None:
        raise ValueError("a source without a schema of its own needs a schema_json")
    return schema
