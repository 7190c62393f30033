from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, StructType

from hearthlake.functions.casts import strict_cast_sql
from hearthlake.functions.columns import sql_string
from hearthlake.functions.hashing import content_hash, group_checksum, row_fingerprint
from hearthlake.functions.json import (
    parse_object_sql,
    record_fields_sql,
    parse_records_sql,
)
from hearthlake.functions.sql import register_sql_functions
from hearthlake.functions.status import compliance_status, sla_status


def evaluate_expression(frame, inputs, data_type, expression):
    input_df = frame([(value,) for value in inputs], f"x {data_type}")
    result_df = input_df.select(
        expr(expression) if isinstance(expression, str) else expression
    )
    return [row[0] for row in result_df.collect()]


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(["2023-02-29", "2024-1-5", "2024", "05/01/2024"])
            | dict.fromkeys(["2024-01-05\n", "0000-01-01", "tbc", None]),
        ),
        (
            "long",
            {"+12": 12, "-9223372036854775808": -(2**63), "007": 7}
            | dict.fromkeys(
                ["9223372036854775808", "1,204", "4.0", "12\t", "412 KB", "١٢", ""]
            ),
        ),
        (
            "double",
            {"4": 4.0, "-4.5e1": -45.0} | dict.fromkeys(["NaN", "1d", "Infinity"]),
        ),
        (
            "timestamp_ntz",
            {"2025-03-30 01:30:00.000001": datetime(2025, 3, 30, 1, 30, 0, 1)}
            | dict.fromkeys(
                ["2025-03-30", "2025-03-30T25:00:00", "2025-03-30T01:30:00Z"]
            ),
        ),
    ],
)
def test_strict_cast_parses_only_expected_format(frame, kind, cases):
    assert evaluate_expression(
        frame, cases, "string", strict_cast_sql("x", DataType.fromDDL(kind))
    ) == list(cases.values())


def test_parse_object_accepts_only_single_valid_json_object(frame):
    # Synthetic inputs that are deliberately malformed or not a single JSON object.
    invalid_inputs = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"}}',
        '{"a":"1"},{"a":"2"}',
        '[{"a":"1"}]',
        "{'a':'1'}",
    ]
    invalid_inputs += ["null", "5", "", None]
    valid_cases = {' {"a":"1"}\n': "1", "{}": None, '{"a":"1","a":"2","b":[]}': "2"}
    parsed = evaluate_expression(
        frame,
        [*invalid_inputs, *valid_cases],
        "string",
        parse_object_sql("x", "a: string"),
    )
    assert parsed[: len(invalid_inputs)] == [None] * len(invalid_inputs)
    assert [row.a for row in parsed[len(invalid_inputs) :]] == list(
        valid_cases.values()
    )


def test_type_mismatch_does_not_affect_other_fields_or_records(frame):
    schema = StructType.fromDDL(
        "id bigint, `first-day` date, home struct<rooms: int>, tags array<string>"
    )
    valid_json = '{"id":1,"first-day":"2025-01-02","home":{"rooms":2},"tags":["a",null],"extra":0}'
    mismatch_cases = {
        '{"id":"x","first-day":"soon","home":{"rooms":3},"tags":[]}': (
            None,
            None,
            (3,),
            [],
        ),
        '{"id":2,"home":7,"tags":"a"}': (2, None, None, None),
        '{"id":3,"home":{"rooms":99999999999},"tags":["b"]}': (3, None, (None,), ["b"]),
        '{"id":4.5,"home":[{"rooms":1}]}': (None, None, None, None),
        "17": (None, None, None, None),
        "[1]": (None, None, None, None),
        "null": (None, None, None, None),
    }
    bodies = [
        f'{{"items":[{valid_json},{mismatched_json},{valid_json}]}}'
        for mismatched_json in mismatch_cases
    ]
    pages_df = frame(enumerate(bodies), "page int, x string")
    records_df = pages_df.selectExpr(
        "page", f"posexplode({parse_records_sql('x', 'items', schema)})"
    ).orderBy("page", "pos")
    valid_row = (1, date(2025, 1, 2), (2,), ["a", None])
    expected = [
        record
        for mismatched_row in mismatch_cases.values()
        for record in (valid_row, mismatched_row, valid_row)
    ]
    assert (
        records_df.selectExpr(*record_fields_sql("col", schema)).collect() == expected
    )


def test_fingerprint_distinguishes_null_position_but_content_hash_does_not(frame):
    df = frame(
        [("a", None, "b"), ("a", "b", None), ("a", "", "b")],
        "x string, y string, z string",
    )
    hashes, fingerprints = zip(
        *df.select(content_hash("xyz"), row_fingerprint("xyz")).collect()
    )
    assert hashes[0] == hashes[1] != hashes[2]
    assert len(set(fingerprints)) == 3


def test_checksum_ignores_order_but_not_duplicates(frame):
    def compute_checksum(*values):
        return (
            frame([(value,) for value in values], "x string")
            .agg(group_checksum(["x"], lit(True)))
            .first()[0]
        )

    assert compute_checksum("a", "b", None) == compute_checksum(None, "b", "a")
    distinct_groups = [("a",), ("a", "b", "b"), ("a", "c", "c"), ("A",), (None,), ("",)]
    assert len({compute_checksum(*values) for values in distinct_groups}) == 6


def test_compliance_status_boundaries(frame):
    today = date(2025, 7, 1)
    expiry_dates = [today + timedelta(days) for days in (-1, 0, 30, 31)] + [None]
    statuses = evaluate_expression(
        frame, expiry_dates, "date", compliance_status(col("x"), today)
    )
    assert statuses == ["EXPIRED", "EXPIRING_SOON", "EXPIRING_SOON", "VALID", "VALID"]


def test_sla_is_breached_only_after_due_time(frame):
    now = datetime(2025, 7, 1, 9)
    due_times = [now - timedelta(microseconds=1), now, None]
    assert evaluate_expression(
        frame, due_times, "timestamp_ntz", sla_status(col("x"), now)
    ) == ["BREACHED", "OK", "OK"]


def test_registered_functions_are_callable_from_sql(spark, frame):
    register_sql_functions(spark)
    codes = ["\N{NO-BREAK SPACE}qm39 7ko\t", " \t", "é", None]
    assert evaluate_expression(frame, codes, "string", "normalise_code(x)") == [
        "QM397KO",
        None,
        "é",
        None,
    ]
    assert evaluate_expression(
        frame, codes, "string", "normalise_code(normalise_code(x))"
    ) == ["QM397KO", None, "é", None]
    assert evaluate_expression(
        frame, ["2025-01-31", "2025-02-31"], "string", "iso_date(x)"
    ) == [date(2025, 1, 31), None]


def test_sql_string_round_trips_special_characters_and_null(spark):
    text = 'St Ivrel\'s \\n "Reach"\t%'
    assert spark.sql(f"SELECT {sql_string(text)}, {sql_string(None)}").first() == (
        text,
        None,
    )
