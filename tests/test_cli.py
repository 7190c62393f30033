from datetime import date

import pytest

from hearthlake.cli import main
from hearthlake.queries import dashboards_sql, quality_sql
from hearthlake.queries.reconciliation import PATIENT_SCRIPTS
from hearthlake.sources.control import CONTROL_SCHEMA
from tests.support import assert_matches_sql, to_multiset


@pytest.fixture
def hearthlake(lake):
    """Provide a function that runs a CLI command against the test lakehouse and returns its exit code."""

    def run(command, *args):
        return main(
            [
                command,
                "--lakehouse",
                lake.root,
                "--run-time",
                "2025-07-01T09:00",
                *map(str, args),
            ]
        )

    return run


def test_daily_and_report_tables_are_queryable_by_name(
    spark, hearthlake, odd_dir, capsys
):
    assert [
        hearthlake(command, "--extracts", odd_dir) for command in ("daily", "reports")
    ] == [0, 0]
    assert "SUCCEEDED silver_to_gold_job" in capsys.readouterr().out
    assert_matches_sql(
        spark.table("gold.contractor_sla_kpi"),
        dashboards_sql.CONTRACTOR_SERVICE_LEVELS,
        odd_dir,
    )
    assert_matches_sql(
        spark.table("gold.current_properties"),
        dashboards_sql.CURRENT_PROPERTIES,
        odd_dir,
    )
    assert_matches_sql(
        spark.table("audit.orphans").drop("run_id"), quality_sql.ORPHAN_COUNTS, odd_dir
    )
    assert spark.sql(
        "SELECT count(*) = count(DISTINCT property_id) FROM gold.property_history"
    ).first()[0]
    assert hearthlake("status") == 0


def test_daily_and_status_exit_nonzero_on_job_failure(hearthlake, tmp_path, capsys):
    assert (
        hearthlake("daily", "--extracts", tmp_path, "--job", "silver_to_gold_job") == 1
    )
    assert hearthlake("status") == 1
    assert "TableNotFoundError" in capsys.readouterr().out


def test_configured_incremental_and_compact_commands(lake, frame, hearthlake, tmp_path):
    source_config = '{"table": "homes", "watermark_column": "id"}'
    control_row = (
        "homes",
        "adls",
        source_config,
        "silver",
        "silver.homes",
        None,
        None,
        None,
        None,
        1,
    )
    frame([control_row], CONTROL_SCHEMA).write.parquet(str(tmp_path / "control"))
    load_args = "--extracts", tmp_path, "--control", tmp_path / "control"
    for key in (1, 2):
        frame([(key,)], "id int").write.mode("append").parquet(str(tmp_path / "homes"))
        assert hearthlake("incremental", *load_args) == 0
        assert hearthlake("configured", *load_args, "--job", "homes") == 0
    assert hearthlake("compact", "gold.homes") == 0
    assert (
        to_multiset(lake.table("silver.homes"))
        == to_multiset(lake.table("gold.homes"))
        == to_multiset([(1,), (2,)])
    )


def test_stream_ingests_new_date_partitions(lake, frame, hearthlake, tmp_path):
    for day in (1, 2):
        partition_dir = tmp_path / "document_uploads" / f"date=2025-01-0{day}"
        frame(
            [("a", day), (f"b{day}", day)], "document_id string, ingested_at int"
        ).write.parquet(str(partition_dir))
        assert hearthlake("stream", "document_uploads", "--extracts", tmp_path) == 0
    landing_dates = dict(
        lake.table("silver.document_uploads")
        .select("document_id", "landing_date")
        .collect()
    )
    assert landing_dates == {
        "a": date(2025, 1, 2),
        "b1": date(2025, 1, 1),
        "b2": date(2025, 1, 2),
    }


def test_landing_partitions_can_be_reloaded_and_curated(
    lake, frame, hearthlake, tmp_path
):
    feed_dir = tmp_path / "document_uploads"
    schema = "document_id string"
    for day in (1, 2, 3):
        frame([(f" d{day}",), (None,)], schema).write.parquet(
            str(feed_dir / f"date=2025-01-0{day}")
        )
    assert (
        hearthlake(
            "reload",
            "document_uploads",
            "--extracts",
            tmp_path,
            "--days",
            "2025-01-02",
            "2025-01-02",
        )
        == 0
    )
    assert lake.table("bronze.document_uploads").collect() == [
        ("d2", date(2025, 1, 2), "20250701-0900")
    ]
    assert (
        hearthlake(
            "curate",
            "--folder",
            feed_dir,
            "--schema",
            schema,
            "--table",
            "silver.papers",
        )
        == 0
    )
    assert lake.row_count("silver.papers") == 6


def test_reconcile_writes_audit_tables_and_enforces_min_accuracy(
    lake, frame, hearthlake
):
    frame(
        [(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id int, note string"
    ).createOrReplaceTempView("notes_before")
    frame(
        [(1, "a"), (2, None), (4, "d")], "id int, note string"
    ).createOrReplaceTempView("notes_after")
    dataset_args = (
        "--source",
        "notes_before",
        "--target",
        "notes_after",
        "--subject",
        "notes",
    )
    for threshold, exit_code in ((50, 0), (51, 1)):
        assert (
            hearthlake(
                "reconcile",
                *dataset_args,
                "--key",
                "id",
                "--compare",
                "note",
                "--min-accuracy",
                threshold,
            )
            == exit_code
        )
    defects_df = lake.table("audit.notes_defects").select("id", "defect_type")
    assert to_multiset(defects_df) == to_multiset(
        [(2, "HASH_MISMATCH"), (3, "MISSING_IN_TARGET")]
    )
    assert lake.table("audit.notes_deltas").collect() == [
        (2, "note", "b", None, "20250701-0900")
    ]


@pytest.mark.parametrize(("postcode", "exit_code"), [("AB1 2CD", 0), ("nowhere", 1)])
def test_identical_target_is_released_only_if_validation_scripts_pass(
    frame, hearthlake, tmp_path, postcode, exit_code
):
    schema = (
        "patient_id bigint, site_code string, dob date, gender string, postcode string"
    )
    # Synthetic patient record.
    frame([(1, "S1", date(1980, 1, 1), "F", postcode)], schema).write.parquet(
        str(tmp_path / "dump")
    )
    dataset_args = (
        "--source",
        tmp_path / "dump",
        "--target",
        tmp_path / "dump",
        "--key",
        "patient_id",
    )
    release_args = (
        "--subject",
        "patients",
        "--release-id",
        "r1",
        "--scripts",
        PATIENT_SCRIPTS,
    )
    assert hearthlake("release", *dataset_args, *release_args) == exit_code


def test_query_writes_output_and_help_lists_queries(spark, odd_dir, tmp_path, capsys):
    assert (
        main(
            [
                "query",
                "occupancy_kpi",
                "--extracts",
                str(odd_dir),
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        dashboards_sql.OCCUPANCY_BY_MONTH,
        odd_dir,
    )
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "The occupancy rate per region and month." in capsys.readouterr().out
