import math
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from hearthlake.queries import reconciliation, reconciliation_sql
from hearthlake.reconciliation.release import check_release
from hearthlake.reconciliation.reports import store_report
from hearthlake.reconciliation.rows import (
    find_hash_defects,
    estimate_accuracy,
    get_strict_defects,
    reconcile_rows,
)
from hearthlake.reconciliation.scripts import (
    SCRIPT_DEFECTS,
    read_scripts,
    build_release_tables,
    run_scripts,
)
from hearthlake.reconciliation.staging import compare_staged_dumps
from hearthlake.reconciliation.totals import (
    compute_key_coverage,
    reconcile_monthly_totals,
    reconcile_partitions,
)
from tests.support import assert_matches_sql, to_multiset, connect_duckdb_to_extracts

PEOPLE_SCHEMA = "id int, site string, a string, b string"
PATIENTS_SCHEMA = (
    "patient_id bigint, site_code string, dob date, gender string, postcode string"
)

SOURCE_ROWS = [
    (1, "n", "x", "y"),
    (2, "n", "x", None),
    (3, "s", "x", "y"),
    (5, "s", "x", "y"),
    (None, None, "x", "y"),
]
TARGET_ROWS = [
    (1, "n", "x", "y"),
    (2, "n", None, "x"),
    (4, "s", "x", "y"),
    (None, None, "x", "y"),
]
TARGET_ROWS += [(5, "s", "X", "y")] * 2


@pytest.fixture
def dumps(frame):
    return frame(SOURCE_ROWS, PEOPLE_SCHEMA), frame(TARGET_ROWS, PEOPLE_SCHEMA)


def test_hash_comparison_reports_row_pairs_and_misses_column_shift(dumps):
    assert to_multiset(find_hash_defects(*dumps, ["id"], ["a", "b"])) == to_multiset(
        [(key, "MISSING_IN_TARGET") for key in (3, None)]
        + [(key, "MISSING_IN_SOURCE") for key in (4, None)]
        + [(5, "HASH_MISMATCH")] * 2
    )


def test_strict_comparison_reports_one_defect_per_key(dumps):
    defects_df = get_strict_defects(reconcile_rows(*dumps, ["id"], ["a", "b"]), ["id"])
    assert {row[0]: row[1:] for row in defects_df.collect()} == {
        2: ("HASH_MISMATCH", 1, 1),
        3: ("MISSING_IN_TARGET", 1, 0),
        4: ("MISSING_IN_SOURCE", 0, 1),
        5: ("DUPLICATE_KEY", 1, 2),
        None: ("NULL_KEY", 1, 1),
    }


def test_duplicate_keys_on_both_sides_do_not_cause_join_explosion(spark):
    df = spark.range(1_000_000).selectExpr("1 AS id", "'x' AS a")
    assert find_hash_defects(df, df, ["id"], ["a"]).collect() == []


def test_checksums_match_exactly_when_partitions_are_in_sync(spark, extracts):
    sites_df = reconciliation.partition_checksum_reconciliation(spark, str(extracts))
    assert (
        sites_df.where("in_sync <> (source_checksum = target_checksum)").collect() == []
    )
    assert_matches_sql(
        sites_df.drop("source_checksum", "target_checksum"),
        reconciliation_sql.SITES_IN_SYNC,
        extracts,
    )


def test_checksum_detects_column_shift(dumps, either_size):
    sites_df = reconcile_partitions(*dumps, ["site"], ["id", "a", "b"]).select(
        "site", "unmatched_rows", "in_sync"
    )
    assert to_multiset(sites_df) == to_multiset(
        [("n", 2, False), ("s", 5, False), (None, 0, True)]
    )


def test_sampled_accuracy_is_deterministic_and_within_tolerance(spark, extracts):
    outcomes_sql = (
        f"({reconciliation_sql.PATIENT_OUTCOMES}) WHERE patient_id IS NOT NULL"
    )
    exact_stats = connect_duckdb_to_extracts(extracts).sql(
        f"SELECT count(*), avg((defect_type = 'MATCHED')::INTEGER) FROM {outcomes_sql}"
    )
    ((id_count, accuracy),) = exact_stats.fetchall()
    first, second = (
        reconciliation.sampled_accuracy_estimate(spark, str(extracts)).first()
        for _ in range(2)
    )
    sample_size = first.sampled_ids
    assert first == second
    assert abs(sample_size - id_count / 10) <= 1.5 * math.sqrt(id_count) + 2
    assert (
        abs(first.accuracy - accuracy)
        <= 4 * math.sqrt(accuracy * (1 - accuracy) / sample_size) + 3 / sample_size
    )


@pytest.mark.parametrize(
    ("fraction", "expected"), [(1, (5, 6, 5, 0.2)), (0, (5, 6, 0, None))]
)
def test_accuracy_estimate_handles_full_and_empty_samples(dumps, fraction, expected):
    assert estimate_accuracy(*dumps, ["id"], ["a", "b"], fraction).collect() == [
        expected
    ]


def test_keys_match_after_type_widening(spark):
    target_df = spark.range(500).selectExpr("id", "id % 2 AS site", "id = 7 AS a")
    source_df = target_df.selectExpr("int(id) AS id", "int(site) AS site", "false AS a")
    assert (
        estimate_accuracy(source_df, target_df, ["id"], ["site"]).first().accuracy == 1
    )
    sites_df = reconcile_partitions(source_df, target_df, ["site"], ["id", "a"])
    assert dict(sites_df.select("site", "unmatched_rows").collect()) == {0: 0, 1: 2}


def test_key_coverage_counts_missing_extra_and_duplicate_keys(dumps):
    assert compute_key_coverage(*dumps, ["id"]).collect() == [
        (4, 6, 1, 2, 1, pytest.approx(100 / 3))
    ]


def test_control_totals_detect_missing_and_extra_amounts(frame):
    may, june, july = (date(2025, month, 1) for month in (5, 6, 7))
    source_df = frame(
        [(may, 5), (may, -1), (june, 7), (None, None)], "day date, pence bigint"
    )
    silver_df = frame(
        [(may, 5), (june, 6), (july, 1), (None, None)], "day date, pence bigint"
    )
    monthly_totals_df = reconcile_monthly_totals(
        source_df, silver_df, expr("pence <=> -1"), "day", "pence"
    )
    assert dict(monthly_totals_df.select("month", "balanced").collect()) == {
        may: True,
        june: False,
        july: False,
        None: True,
    }


def test_store_report_overwrites_only_matching_run_id(lake, frame):
    for run_id, key in (("r1", 1), ("r/2", 2), ("r/2", 3)):
        assert store_report(
            lake, "audit.found", frame([(key,)], "id int"), run_id
        ).collect() == [(key,)]
    assert to_multiset(lake.table("audit.found")) == to_multiset(
        [(1, "r1"), (3, "r/2")]
    )


def test_release_passes_only_if_all_checks_pass(lake, dumps):
    source_df, target_df = dumps
    assert check_release(
        lake,
        "people",
        source_df,
        source_df.select("B", "A", "SITE", "ID"),
        ["id"],
        "same",
    ).passed

    retyped_result = check_release(
        lake, "people", source_df, source_df.withColumn("b", lit(1)), ["id"], "retyped"
    )
    assert (
        retyped_result.passed,
        retyped_result.failed_checks,
        retyped_result.schema_differences[0].issue,
    ) == (False, [], "TYPE_MISMATCH")

    altered_result = check_release(
        lake, "people", source_df, target_df, ["id"], "altered"
    )
    assert altered_result.failed_checks == [
        "row_count",
        "nulls.a",
        "nulls.b",
        "repeated_ids",
        "unmatched_rows",
    ]
    verdicts = dict(
        lake.table("audit.people_verdicts").select("release_id", "passed").collect()
    )
    assert verdicts == {"same": True, "retyped": False, "altered": False}
    unmatched_df = (
        lake.table("audit.people_unmatched")
        .where("id = 5")
        .select("side", "copies", "release_id")
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [("source", 1, "altered"), ("target", 2, "altered")]
    )


def test_staging_drops_tables_and_preserves_external_files(
    spark, lake, dumps, tmp_path
):
    source_df, target_df = dumps
    source_df.write.partitionBy("site").parquet(str(tmp_path / "source"))
    ratios_df = compare_staged_dumps(
        lake, str(tmp_path / "source"), target_df, "site", "audit.ratios", "r1"
    )
    assert to_multiset(
        ratios_df.where("column_name = 'a'").drop("column_name")
    ) == to_multiset([("n", 2, 2, 0, 0.5), ("s", 2, 3, 0, 0), (None, 1, 1, 0, 0)])
    assert spark.catalog.listDatabases("staging_*") == []
    assert spark.read.parquet(str(tmp_path / "source")).count() == len(SOURCE_ROWS)


def test_script_errors_do_not_block_other_scripts(spark, lake, dumps, tmp_path):
    script_files = {
        "nulls/any.sql": "SELECT id FROM target WHERE ${column} IS NULL",
        "clean.sql": "-- Nothing is wrong.\nWITH ids AS (SELECT id FROM source) SELECT * FROM ids WHERE id < 0;\n",
        "misspelt.sql": "SELEKT 1",
        "crashing.sql": "SELECT raise_error('no') FROM source",
        "notes.txt": "not a script",
    }
    (tmp_path / "scripts" / "nulls").mkdir(parents=True)
    for name, text in script_files.items():
        (tmp_path / "scripts" / name).write_text(text)
    loaded_scripts = read_scripts(spark, str(tmp_path / "scripts"), ["a", "b"])
    results_df = run_scripts(
        lake, loaded_scripts, build_release_tables(*dumps, date(2025, 7, 1)), "r1"
    )
    assert {row.script: (row.status, row.defects) for row in results_df.collect()} == {
        "nulls/any[a]": ("FAILED", 1),
        "nulls/any[b]": ("PASSED", 0),
        "clean": ("PASSED", 0),
        "misspelt": ("ERROR", None),
        "crashing": ("ERROR", None),
    }
    assert lake.table(SCRIPT_DEFECTS).collect() == [("nulls/any[a]", '{"id":2}', "r1")]


def test_hundreds_of_scripts_produce_single_report(spark, lake):
    scripts = {
        f"below_{bound}": f"SELECT id FROM numbers WHERE id < {bound}"
        for bound in range(200)
    }
    results_df = run_scripts(
        lake, scripts, {"numbers": spark.range(0, 200, numPartitions=1)}, "r1"
    )
    assert dict(results_df.select("script", "defects").collect()) == {
        f"below_{bound}": bound for bound in range(200)
    }


def test_patient_scripts_detect_injected_defects(spark, lake, frame):
    # Synthetic patient records.
    patients = [(n, "S1", date(1980, 1, n), "F", "AB1 2CD") for n in (1, 2, 3)]
    migrated = [
        patients[0],
        (2, "S1", date(2030, 1, 1), "f ", "ab12cd"),
        (3, "S1", date(1980, 1, 3), "F", "AB1"),
    ]
    source_df = frame(patients, PATIENTS_SCHEMA)
    target_df = frame(migrated, PATIENTS_SCHEMA)
    scripts = read_scripts(spark, reconciliation.PATIENT_SCRIPTS, source_df.columns)
    results_df = run_scripts(
        lake,
        scripts,
        build_release_tables(source_df, target_df, date(2025, 7, 1)),
        "r1",
    )
    rule_scripts = [
        f"business_rules/{name}"
        for name in ("birth_date_in_range", "postcode_kept", "postcode_well_formed")
    ]
    checksum_scripts = [
        f"checksums/by_site[{name}]" for name in ("dob", "gender", "postcode")
    ]
    failures_df = results_df.where("status <> 'PASSED'").select("script", "defects")
    assert dict(failures_df.collect()) == dict.fromkeys(
        rule_scripts + checksum_scripts, 1
    )


def test_patient_scripts_detect_site_change_column_shift_and_type_change(
    spark, lake, frame
):
    # Synthetic patient record.
    source_df = frame([(1, "S1", None, None, "AB1 2CD")], PATIENTS_SCHEMA)
    target_df = frame(
        [(1, "S2", None, "AB1 2CD", None)], PATIENTS_SCHEMA.replace("bigint", "int")
    )
    scripts = read_scripts(spark, reconciliation.PATIENT_SCRIPTS, source_df.columns)
    expected = {
        "referential/site_kept": 1,
        "business_rules/value_in_its_column": 1,
        "schema/same_type[patient_id]": 1,
        "schema/same_type[dob]": 0,
    }
    tables = build_release_tables(source_df, target_df, date(2025, 7, 1))
    results_df = run_scripts(
        lake, {name: scripts[name] for name in expected}, tables, "r1"
    )
    assert dict(results_df.select("script", "defects").collect()) == expected


def test_script_suite_matches_reconciliation(spark, extracts):
    results = {
        row.script: row
        for row in reconciliation.validation_script_suite(
            spark, str(extracts)
        ).collect()
    }
    count_exprs = "count(*) FILTER (source_rows * target_rows = 0), count(*) FILTER (target_rows > 1)"
    reference_sql = f"SELECT {count_exprs} FROM ({reconciliation_sql.PATIENT_OUTCOMES}) WHERE patient_id IS NOT NULL"
    defect_counts = (
        results["keys/lost_or_added"].defects,
        results["keys/repeated"].defects,
    )
    assert [defect_counts] == connect_duckdb_to_extracts(extracts).sql(
        reference_sql
    ).fetchall()
    assert not any(row.status == "ERROR" for row in results.values())
