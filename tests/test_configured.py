import json
from datetime import date, datetime
from functools import cache

import duckdb
import pytest

from hearthlake.jobs import incremental
from hearthlake.jobs.configured import run_configured, read_violations
from hearthlake.jobs.incremental import append_increment, run_incremental
from hearthlake.queries import silver_sql
from hearthlake.queries.control import metadata_driven_run
from hearthlake.sources.control import CONTROL_SCHEMA, collect_control_rows
from hearthlake.sources.systems import Systems
from hearthlake.tables.watermarks import Watermark, read_watermark
from tests.support import to_multiset, connect_duckdb_to_extracts

MONDAY = datetime(2025, 6, 30, 9)
TUESDAY = datetime(2025, 7, 1, 9)
HOMES_SCHEMA = "id bigint, status string, edit int"
DEDUP_RULES = {"not_null": ["id"], "dedup_keys": ["id"], "order_by": "edit"}
DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def job(target, source, rules=None, upstream=(), kind="snowflake", schema=None):
    """Build a control row with `target` as its job ID. `source` and `rules` are JSON-encoded unless str or None."""
    source, rules = (
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in (source, rules)
    )
    return (
        target,
        kind,
        source,
        target.split(".")[0],
        target,
        schema,
        rules,
        list(upstream),
        None,
        1,
    )


def schema_json(**column_types):
    fields = [
        {"name": name, "type": dtype, "nullable": True, "metadata": {}}
        for name, dtype in column_types.items()
    ]
    return json.dumps({"type": "struct", "fields": fields})


@pytest.fixture
def systems_with(spark, frame, tmp_path_factory):
    """Return a factory for source systems with a single `homes` table containing the given rows."""

    def build(rows):
        extracts_dir = tmp_path_factory.mktemp("extracts")
        frame(rows, HOMES_SCHEMA).write.parquet(str(extracts_dir / "homes"))
        return Systems.from_extracts(spark, str(extracts_dir))

    return build


def load_in_duckdb(connection, row):
    """Run a control row's load step by step in DuckDB and return the (read, rejected, written) row counts."""

    def run_step(sql):
        connection.execute(f"CREATE OR REPLACE TABLE step AS {sql}")
        return connection.sql("SELECT count(*) FROM step").fetchall()[0][0]

    source = json.loads(row.source_config)
    rules = json.loads(row.transform_rules or "{}")
    if "endpoint" in source:
        fields = [
            f"try_cast(item->>'{f.name}' AS {f.dataType.typeName()}) AS {f.name}"
            for f in row.expected_schema()
        ]
        items_sql = (
            f"({silver_sql.PULLED_ITEMS}) WHERE endpoint = '{source['endpoint']}'"
        )
        rows_read = run_step(f"SELECT {', '.join(fields)} FROM {items_sql}")
    else:
        rows_read = run_step(source.get("query") or f'FROM "{source["table"]}"')
    column_types = dict(
        connection.sql(
            "SELECT column_name, column_type FROM (DESCRIBE step)"
        ).fetchall()
    )
    for field in row.expected_schema() or ():
        dtype = field.dataType.simpleString()
        if column_types.get(field.name.lower()) != DUCKDB_TYPES.get(
            dtype, dtype.upper()
        ):
            raise TypeError(f"{field.name} has drifted")
    rows_selected = rows_valid = rows_written = rows_read
    if row.target_layer != "bronze":
        for name in (
            name for name, dtype in column_types.items() if dtype == "VARCHAR"
        ):
            run_step(silver_sql.cleanse_sql("step", name))
        for name, dtype in rules.get("casts", {}).items():
            cast = silver_sql.iso_date if dtype == "date" else silver_sql.whole_number
            run_step(f"SELECT * REPLACE ({cast(name)} AS {name}) FROM step")
        rows_selected = run_step(
            "FROM step WHERE " + " AND ".join(["true", *rules.get("filters", [])])
        )
        checks = [f"{name} IS NOT NULL" for name in rules.get("not_null", [])]
        checks += [
            f"({c} BETWEEN {low} AND {high}) IS NOT FALSE"
            for c, (low, high) in rules.get("range", {}).items()
        ]
        rows_valid = rows_written = run_step(
            "FROM step WHERE " + " AND ".join(["true", *checks])
        )
        if "dedup_keys" in rules:
            order_by = ", ".join(filter(None, [rules.get("order_by"), *column_types]))
            rows_written = run_step(
                "FROM step "
                + silver_sql.qualify_latest(", ".join(rules["dedup_keys"]), order_by)
            )
    connection.execute(f'CREATE TABLE "{row.target_table}" AS FROM step')
    return rows_read, rows_selected - rows_valid, rows_written


def test_metadata_driven_run_matches_duckdb_reference(spark, extracts):
    connection = connect_duckdb_to_extracts(extracts)
    jobs = {
        row.job_id: row
        for row in collect_control_rows(
            spark.read.parquet(str(extracts / "etl_config.parquet"))
        )
    }
    in_progress = set()

    @cache
    def run_job(job_id):
        if not jobs[job_id].is_enabled:
            return "DISABLED", None, None, None
        in_progress.add(job_id)
        upstream_ok = all(
            n in jobs and n not in in_progress and run_job(n)[0] == "SUCCEEDED"
            for n in jobs[job_id].upstream
        )
        in_progress.remove(job_id)
        try:
            return (
                ("SUCCEEDED", *load_in_duckdb(connection, jobs[job_id]))
                if upstream_ok
                else ("SKIPPED", None, None, None)
            )
        except (duckdb.CatalogException, TypeError):
            return "FAILED", None, None, None

    assert to_multiset(
        metadata_driven_run(spark, str(extracts)).drop("message")
    ) == to_multiset((n, *run_job(n)) for n in jobs)


def test_invalid_control_row_fails_only_its_own_job(lake, frame, systems_with):
    source = {"table": "homes"}
    invalid_jobs = {
        "no reader": job("silver.a", source, kind="ftp"),
        "JSONDecodeError": job("silver.b", "{"),
        "no dataset": job("silver.c", {"table": "gone"}),
        "edit should be long but is integer": job(
            "silver.d", source, schema=schema_json(edit="long")
        ),
        "rent should be long but is absent": job(
            "silver.e", source, schema=schema_json(rent="long")
        ),
        "not a schema": job("silver.f", source, schema="{}"),
        "UNRESOLVED_COLUMN": job("silver.g", source, {"filters": ["rent > 0"]}),
        "needs a schema_json": job("silver.h", {"endpoint": "homes"}, kind="api"),
        "needs dedup_keys": job("silver.i", source, {"change_cols": ["status"]}),
        "unknown layer": job("tin.j", source),
    }
    valid_job = job(
        "gold.z",
        {"query": "SELECT * FROM homes"},
        kind="adls",
        schema=schema_json(ID="long"),
    )
    control_df = frame([*invalid_jobs.values(), valid_job], CONTROL_SCHEMA)
    outcomes = run_configured(lake, systems_with([(1, "LET", 1)]), control_df, MONDAY)
    assert [outcome.status for outcome in outcomes] == ["SUCCEEDED"] + ["FAILED"] * len(
        invalid_jobs
    )
    for expected_error, outcome in zip(invalid_jobs, outcomes[1:]):
        assert expected_error in outcome.message


def test_csv_source_is_read_with_expected_schema(spark, lake, frame, tmp_path):
    (tmp_path / "notes" / "date=2025-01-01").mkdir(parents=True)
    (tmp_path / "notes" / "date=2025-01-01" / "a.csv").write_text("id,note\n1, a \n")
    source = {"table": "notes", "format": "csv"}
    schema = schema_json(id="long", note="string")
    control_df = frame(
        [job("silver.notes", source, kind="adls", schema=schema)], CONTROL_SCHEMA
    )
    run_configured(
        lake, Systems.from_extracts(spark, str(tmp_path)), control_df, MONDAY
    )
    assert lake.table("silver.notes").collect() == [(1, "a", date(2025, 1, 1))]


def test_selected_job_runs_with_upstream_and_tracks_scd2_history(
    lake, frame, systems_with
):
    scd2_job = job(
        "gold.homes",
        {"table": "bronze.homes"},
        {**DEDUP_RULES, "change_cols": ["status"]},
        ["bronze.homes"],
    )
    bronze_jobs = [
        job(target, {"table": "homes"})
        for target in ("bronze.homes", "bronze.unrelated")
    ]
    control_df = frame([scd2_job, *bronze_jobs], CONTROL_SCHEMA)
    run_configured(
        lake,
        systems_with([(1, " LET", 1), (2, "LET", 1)]),
        control_df,
        MONDAY,
        "gold.homes",
    )
    updated_rows = [(1, "LET", 1), (2, "LET", 1), (2, "VOID", 2), (None, "LET", 1)]
    outcomes = run_configured(
        lake, systems_with(updated_rows), control_df, TUESDAY, "gold.homes"
    )
    assert {o.job_id: o.counts for o in outcomes} == {
        "bronze.homes": (4, 0, 4),
        "gold.homes": (4, 1, 3),
    }
    assert to_multiset(
        lake.table("gold.homes").select("id", "status", "valid_from", "valid_to")
    ) == to_multiset(
        [
            (1, "LET", MONDAY, None),
            (2, "LET", MONDAY, TUESDAY),
            (2, "VOID", TUESDAY, None),
        ]
    )


@pytest.mark.parametrize(
    ("rules", "stopping_step", "expected"),
    [
        (DEDUP_RULES, "refresh_copy", [(1, "b", 10), (2, "a", 9), (3, "c", 11)]),
        (
            {},
            "save_watermark",
            [(1, "a", 8), (2, "a", 9), (1, "b", 10), (3, "c", 11), (3, "c", 11)],
        ),
    ],
)
def test_incremental_load_recovers_from_partial_failure(
    lake, frame, systems_with, monkeypatch, rules, stopping_step, expected
):
    control_df = frame(
        [job("silver.homes", {"table": "homes", "watermark_column": "edit"}, rules)],
        CONTROL_SCHEMA,
    )
    initial_rows = [(1, "a", 8), (2, "a", 9), (4, "never", None)]
    updated_systems = systems_with(
        [*initial_rows, (1, "b", 10), (3, "c", 11), (3, "c", 11)]
    )
    run_incremental(lake, systems_with(initial_rows), control_df, MONDAY)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, stopping_step, lambda *_: 1 / 0)
        assert (
            run_incremental(lake, updated_systems, control_df, TUESDAY)[0].status
            == "FAILED"
        )
    assert read_watermark(lake, "silver.homes") == Watermark("9", 1)

    assert [
        run_incremental(lake, updated_systems, control_df, TUESDAY)[0]
        .loads[0]
        .rows_read
        for _ in range(2)
    ] == [3, 0]
    assert read_watermark(lake, "silver.homes") == Watermark("11", 2)
    assert lake.row_count("bronze.homes") == 5
    assert (
        to_multiset(lake.table("silver.homes"))
        == to_multiset(lake.table("gold.homes"))
        == to_multiset(expected)
    )


def test_rule_changes_apply_to_previously_loaded_rows(lake, frame, systems_with):
    systems = systems_with([(1, "a", 1), (1, "b", 2)])
    source = {"table": "homes", "watermark_column": "edit"}
    for rules, expected in (
        (DEDUP_RULES, (1, "b", 2)),
        ({"filters": ["status = 'a'"]}, (1, "a", 1)),
    ):
        run_incremental(
            lake,
            systems,
            frame([job("silver.homes", source, rules)], CONTROL_SCHEMA),
            MONDAY,
        )
        assert lake.table("gold.homes").collect() == [expected]


def test_empty_first_increment_does_not_set_watermark(lake, frame):
    assert (
        append_increment(
            lake, frame([(1, "a", None)], HOMES_SCHEMA), "edit", "bronze.homes"
        )
        == 0
    )
    assert (read_watermark(lake, "bronze.homes"), lake.row_count("bronze.homes")) == (
        Watermark(),
        0,
    )
    assert (
        append_increment(
            lake, frame([(1, "a", -5)], HOMES_SCHEMA), "edit", "bronze.homes"
        )
        == 1
    )


INCREMENTAL_SOURCE_CONFIG = {"table": "homes", "watermark_column": "edit"}


@pytest.mark.parametrize("target", ["silver.homes", "gold.homes"])
def test_full_and_incremental_loads_share_scd2_history(
    lake, frame, systems_with, target
):
    control_df = frame(
        [
            job(
                target,
                INCREMENTAL_SOURCE_CONFIG,
                {**DEDUP_RULES, "change_cols": ["status"]},
            )
        ],
        CONTROL_SCHEMA,
    )
    updates = [(1, "LET", 1), (1, "VOID", 2), (1, "SOLD", 3)]
    wednesday = datetime(2025, 7, 2, 9)
    for num_updates, (run_load, run_time) in enumerate(
        [
            (run_configured, MONDAY),
            (run_incremental, TUESDAY),
            (run_configured, wednesday),
        ],
        1,
    ):
        assert (
            run_load(lake, systems_with(updates[:num_updates]), control_df, run_time)[
                0
            ].status
            == "SUCCEEDED"
        )
    assert to_multiset(
        lake.table(target).select("status", "valid_from", "valid_to")
    ) == to_multiset(
        [
            ("LET", MONDAY, TUESDAY),
            ("VOID", TUESDAY, wednesday),
            ("SOLD", wednesday, None),
        ]
    )


def test_incremental_load_requires_upstream_success(lake, frame, systems_with):
    jobs = [
        job("silver.broken", {"table": "gone"}),
        job("silver.behind", INCREMENTAL_SOURCE_CONFIG, upstream=["silver.broken"]),
    ]
    jobs += [
        job("silver.full", {"table": "homes"}),
        job(
            "silver.after",
            INCREMENTAL_SOURCE_CONFIG,
            upstream=["silver.full"],
            kind="adls",
        ),
    ]
    outcomes = run_incremental(
        lake, systems_with([(1, "LET", 1)]), frame(jobs, CONTROL_SCHEMA), MONDAY
    )
    assert [outcome.status for outcome in outcomes] == [
        "SUCCEEDED",
        "SKIPPED",
        "FAILED",
        "SUCCEEDED",
    ]


def test_jobs_cannot_share_watermark_or_table(lake, frame, systems_with):
    def run_jobs(*targets):
        control_df = frame(
            [job(target, INCREMENTAL_SOURCE_CONFIG) for target in targets],
            CONTROL_SCHEMA,
        )
        return [
            outcome.status
            for outcome in run_incremental(
                lake, systems_with([(1, "LET", 1)]), control_df, MONDAY
            )
        ]

    assert run_jobs("silver.x", "gold.x") == ["FAILED", "FAILED"]
    assert run_jobs("silver.x") + run_jobs("gold.x") == ["SUCCEEDED", "FAILED"]


def test_target_table_is_qualified_by_layer(lake, frame, systems_with):
    def make_control_row(name, layer, source_table, upstream=()):
        return (
            name,
            "adls",
            json.dumps({"table": source_table}),
            layer,
            name,
            None,
            None,
            list(upstream),
            None,
            1,
        )

    jobs = [
        make_control_row("flats", "silver", "homes"),
        make_control_row("finance.flats", "gold", "flats", ["flats"]),
    ]
    control_df = frame(
        [*jobs, make_control_row("prod.silver.flats", "silver", "homes")],
        CONTROL_SCHEMA,
    )
    outcomes = run_configured(lake, systems_with([(1, "LET", 1)]), control_df, MONDAY)
    assert [load.target for outcome in outcomes for load in outcome.loads] == [
        "gold.finance_flats",
        "silver.flats",
    ]
    assert "not in this lakehouse" in outcomes[2].message


def test_duplicates_and_orphans_are_recorded_as_violations_but_still_loaded(
    lake, frame, systems_with
):
    references = dict.fromkeys(
        ["id", "absent"], {"table": "silver.let", "column": "id"}
    )
    rules = {
        "filters": ["edit < 9"],
        "unique": ["id", "status", "absent"],
        "references": references,
    }
    parent_job = job("silver.let", {"table": "homes"}, {"filters": ["status = 'LET'"]})
    control_df = frame(
        [parent_job, job("gold.all", {"table": "homes"}, rules, ["silver.let"])],
        CONTROL_SCHEMA,
    )
    homes = [
        (1, "LET", 1),
        (2, " VOID", 1),
        (2, "void", 2),
        (None, "VOID ", 1),
        (None, "x", 1),
        (3, "filtered", 9),
    ]
    run_configured(lake, systems_with(homes), control_df, MONDAY)
    expected = [
        ("dupes.id", "2", 2),
        ("dupes.id", None, 2),
        ("dupes.status", "VOID", 2),
        ("orphan.id", "2", 2),
    ]
    assert to_multiset(
        read_violations(lake, collect_control_rows(control_df), MONDAY)
    ) == to_multiset(("gold.all", *row) for row in expected)
    assert lake.row_count("gold.all") == 5
