from bisect import bisect_left, bisect_right
from datetime import date, datetime

import pytest
from pyspark.sql.types import StructType

from hearthlake.operators.transform import Rules
from hearthlake.quality.arrival import compute_watermark_losses
from hearthlake.quality.gates import (
    KeyCheckResult,
    load_csv_with_quarantine,
    quarantine_null_keys,
    quarantine_rule_violations,
)
from hearthlake.quality.history import validate_scd2_history
from hearthlake.quality.rules import check_rules, violations
from hearthlake.quality.schema import detect_schema_drift
from hearthlake.queries.quality import approx_key_profile, approx_range_bounds
from tests.support import to_multiset, connect_duckdb_to_extracts, physical_plan

PEOPLE_RULES = Rules(
    not_null=("id", "email"), unique=("id", "email"), range={"age": (0, 120)}
)


def test_rules_count_invalid_rows_and_duplicate_values(frame):
    rows = [
        (1, "a", 0),
        (1, "", 120),
        (1, None, 121),
        (None, "b", -1),
        (None, "c", None),
        (2, "d", 5),
    ]
    violation_counts = violations(
        frame(rows, "id int, email string, age int"), PEOPLE_RULES
    )
    assert violation_counts == {
        "nulls.id": 2,
        "nulls.email": 1,
        "range.age": 2,
        "dupes.id": 2,
        "dupes.email": 0,
    }


def test_all_rules_share_one_scan(spark):
    people_df = spark.range(9).selectExpr("id", "string(id) AS email", "id AS age")
    assert physical_plan(check_rules(people_df, PEOPLE_RULES)).count("Range (") == 1
    assert violations(people_df, Rules()) == {}


def test_schema_drift_ignores_case_order_and_nullability(spark):
    actual_schema = StructType.fromDDL("B int, a string NOT NULL, extra date")
    assert to_multiset(
        detect_schema_drift(
            actual_schema, StructType.fromDDL("A string, b bigint, gone double")
        )
    ) == to_multiset(
        [
            ("b", "TYPE_MISMATCH", "long", "integer"),
            ("gone", "MISSING", "double", None),
            ("extra", "EXTRA", None, "date"),
        ]
    )


def test_approx_distinct_key_counts_are_within_tolerance(spark, extracts):
    connection = connect_duckdb_to_extracts(extracts)
    estimates = approx_key_profile(spark, str(extracts)).collect()
    assert len(estimates) == 17
    for table, column, non_null_count, estimate in estimates:
        exact_counts = connection.sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        )
        ((exact_non_null_count, distinct_count),) = exact_counts.fetchall()
        assert estimate <= non_null_count == exact_non_null_count
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)


def test_approx_range_bounds_are_within_rank_tolerance(spark, extracts):
    costs_sql = "SELECT nullif(trim(category, ' '), ''), list_sort(list(cost_pence)) FROM repair_history"
    costs_by_category = dict(
        connect_duckdb_to_extracts(extracts)
        .sql(f"{costs_sql} WHERE cost_pence IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    estimates = approx_range_bounds(spark, str(extracts)).collect()
    assert {row.category: row.row_count for row in estimates} == {
        name: len(costs) for name, costs in costs_by_category.items()
    }
    for category, row_count, *bounds in estimates:
        for quantile, cost in zip((0.01, 0.5, 0.99), bounds):
            ranks = range(
                bisect_left(costs_by_category[category], cost) + 1,
                bisect_right(costs_by_category[category], cost) + 1,
            )
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 0.002 * row_count + 1
            )


def test_scd2_validation_detects_each_violation_type(frame):
    histories = {
        None: [(1, 2, False), (2, 5, False), (5, None, True)],
        "gap": [(1, 2, False), (3, None, True)],
        "overlap": [(1, 4, False), (3, None, True)],
        "copied": [(1, 2, False), (1, 2, False), (2, None, True)],
        "two current": [(1, None, True), (2, None, True)],
        "none current": [(1, 2, False)],
        "backwards": [(3, 2, False), (2, None, True)],
        "wrongly marked": [(1, 2, True), (2, None, True)],
        "unmarked": [(1, None, None)],
    }
    rows = [
        (key, *version) for key, versions in histories.items() for version in versions
    ]
    validation_df = validate_scd2_history(
        frame(rows, "id string, valid_from int, valid_to int, is_current boolean"),
        ["id"],
    )
    expected = [
        (key, len(versions), key is None) for key, versions in histories.items()
    ]
    assert to_multiset(
        validation_df.select("id", "versions", "is_sound")
    ) == to_multiset(expected)


def test_rows_at_or_below_watermark_are_reported_as_lost(frame):
    first_landing = date(2025, 1, 1)
    second_landing = date(2025, 1, 3)
    noon = datetime(2025, 1, 1, 12)
    timestamps = [noon, noon.replace(hour=9, minute=30), noon.replace(day=3), None]
    landed_df = frame(
        [
            (first_landing, noon),
            *((second_landing, timestamp) for timestamp in timestamps),
        ],
        "landing_date date, at timestamp_ntz",
    )
    expected = [
        ("notes", first_landing, None, 1, 0, 0, None),
        ("notes", second_landing, noon, 4, 2, 1, 3),
    ]
    assert to_multiset(
        compute_watermark_losses({"notes": landed_df}, "at")
    ) == to_multiset(expected)


def test_key_quarantine_distinguishes_partially_and_fully_null_keys(lake, frame):
    df = frame([(1, 1), (1, None), (None, None), (None, None)], "id int, part int")
    assert quarantine_null_keys(
        lake, df, ["id", "part"], "silver.a", "quarantine.a"
    ) == KeyCheckResult(1, 3, 2)
    assert to_multiset(lake.table("quarantine.a")) == to_multiset(
        [(1, None, "part"), *[(None, None, "id,part")] * 2]
    )


def test_rule_quarantine_records_all_reasons_and_drops_no_rows(
    lake, frame, either_size
):
    valid_rows = [(1, 7, 10), (2, 7, None)]
    invalid_row_reasons = {
        (3, None, 0): "nulls.home,range.cost",
        (4, 8, 5): "orphan.home",
        (5, 7, 5): "dupes.id",
        (5, 9, 11): "range.cost,orphan.home,dupes.id",
    }
    rules = Rules(not_null=("home",), unique=("id",), range={"cost": (1, 10)})
    df = frame([*valid_rows, *invalid_row_reasons], "id int, home int, cost int")
    homes_df = frame([(7,), (7,), (None,)], "home int")
    assert quarantine_rule_violations(
        lake, df, rules, {"home": homes_df}, "silver.a", "quarantine.a"
    ) == (2, 4)
    assert to_multiset(lake.table("silver.a")) == to_multiset(valid_rows)
    assert to_multiset(lake.table("quarantine.a")) == to_multiset(
        (*row, reasons) for row, reasons in invalid_row_reasons.items()
    )


def test_csv_load_quarantines_malformed_records_with_raw_text(lake, tmp_path):
    # Synthetic test data with deliberately malformed records.
    lines = [
        "id,day,note",
        ' 1 , 2024-02-29 ,"a,\nb"',
        ",,",
        "x,2023-02-29, c",
        "4,2024-01-01",
        "5,2024-01-01,d,e",
    ]
    (tmp_path / "notes.csv").write_text("\n".join(lines))
    schema = StructType.fromDDL("id int, day date, note string")
    assert load_csv_with_quarantine(
        lake, str(tmp_path / "notes.csv"), schema, "silver.a", "quarantine.a"
    ) == (2, 3)
    assert to_multiset(lake.table("silver.a")) == to_multiset(
        [(1, date(2024, 2, 29), "a,\nb"), (None, None, None)]
    )
    assert to_multiset(
        lake.table("quarantine.a").select("id", "reasons", "original_text")
    ) == to_multiset(
        [
            (None, "type.id,type.day", lines[3]),
            (4, "fields", lines[4]),
            (5, "fields", lines[5]),
        ]
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_load_preserves_quarantined_records_verbatim(lake, tmp_path, multi_line):
    # Synthetic test data with deliberately malformed records.
    lines = [
        "id,note,day",
        '"1","","31/01/2024"',
        '2, "a""b" ,2024-13-01',
        "3",
        '4,"",2024-01-31',
    ]
    (tmp_path / "notes.csv").write_text("\r\n".join(lines) + "\r\n")
    schema = StructType.fromDDL("id int, note string, day date")
    assert load_csv_with_quarantine(
        lake,
        str(tmp_path / "notes.csv"),
        schema,
        "silver.a",
        "quarantine.a",
        multi_line,
    ) == (1, 3)
    assert to_multiset(
        lake.table("quarantine.a").select("original_text")
    ) == to_multiset(zip(lines[1:4]))


def test_csv_load_rejects_mismatched_header(lake, tmp_path):
    (tmp_path / "notes.csv").write_text("day,id\n2024-01-01,1")
    with pytest.raises(Exception, match="header"):
        load_csv_with_quarantine(
            lake,
            str(tmp_path / "notes.csv"),
            StructType.fromDDL("id int, day date"),
            "silver.a",
            "quarantine.a",
        )
    assert not lake.exists("silver.a")
