import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hearthlake.operators.cleanse import cleanse
from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.pairing import repeat_rows
from hearthlake.operators.transform import Rules, apply_rules, apply_rules_with_metrics
from tests.support import to_multiset, nulls_first, physical_plan

LETTINGS_SCHEMA = "id bigint, start string, status string, rent bigint, edited int"
RULES = {
    "casts": {"start": "date"},
    "filters": ["status <> 'SUSPENDED'"],
    "not_null": ["id", "start"],
    "range": {"rent": [1, 100]},
    "dedup_keys": ["id"],
    "order_by": "edited",
}
ROWS = [
    (1, " 2024-01-01 ", "OPEN", 100, 1),
    (1, "2024-01-02", "OPEN", None, 2),
    (1, "2024-01-03", "OPEN", 101, 3),
    (2, "tbc", "OPEN", 1, 1),
    (None, "2024-01-01", "OPEN", 1, 1),
    (None, "tbc", " SUSPENDED", 0, 1),
    (3, "2024-01-01", None, 1, 1),
    (4, "2024-01-01", "OPEN", 1, None),
]


def test_cleanse_trims_only_spaces_and_is_idempotent(frame):
    df = frame(
        [(" a b ", 1), ("  ", 2), ("", None), (None, 4), ("\ta ", 5)],
        "`odd.name` string, n int",
    )
    expected = [("a b", 1), (None, 2), (None, None), (None, 4), ("\ta", 5)]
    assert cleanse(df).collect() == cleanse(cleanse(df)).collect() == expected
    assert cleanse(df).columns == df.columns


def test_keep_latest_matches_sort_order_regardless_of_partitioning(frame):
    choice = random.Random(1).choice
    column_values = ["é", "z", None], [1, 1, 1, 2, None], ["a", "b"], [1, 2, None]
    rows = [tuple(map(choice, column_values)) for _ in range(300)]
    groups = {}
    for row in rows:
        groups.setdefault(row[1:3], []).append(row)
    expected = to_multiset(
        max(group, key=lambda row: nulls_first((row[3], *row)))
        for group in groups.values()
    )
    df = frame(rows, "text string, id int, part string, stamp int")
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert (
            to_multiset(keep_latest(partitioned_df, ["id", "part"], ["stamp"]))
            == expected
        )


def test_keep_latest_supports_aggregates_and_case_insensitive_columns(frame):
    df = frame([(1, 5, 9), (1, 6, 3)], "id int, stamp int, first_seen int")
    latest_df = keep_latest(
        df, ["ID"], ["Stamp"], {"first_seen": F.min("first_seen"), "copies": count("*")}
    )
    assert [row.asDict() for row in latest_df.collect()] == [
        {"id": 1, "stamp": 6, "first_seen": 3, "copies": 2}
    ]
    assert keep_latest(df.select("id"), ["id"]).collect() == [(1,)]


def test_keep_latest_preserves_non_orderable_columns(spark):
    df = spark.sql(
        "SELECT 1 AS id, stamp, map('a', stamp) AS labels FROM VALUES (1), (2) AS t(stamp)"
    )
    assert keep_latest(df, ["id"], ["stamp"]).collect() == [(1, 2, {"a": 2})]


def test_keep_latest_uses_partial_aggregation_before_shuffle(spark):
    plan = physical_plan(
        keep_latest(spark.range(9).selectExpr("id % 2 AS key", "id"), ["key"], ["id"])
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_rules_apply_in_order_to_cast_values(frame):
    rules = Rules.parse(json.dumps(RULES))
    expected = to_multiset(
        [(1, date(2024, 1, 2), "OPEN", None, 2), (4, date(2024, 1, 1), "OPEN", 1, None)]
    )
    assert to_multiset(apply_rules(frame(ROWS, LETTINGS_SCHEMA), rules)) == expected


@pytest.mark.parametrize(("without", "kept"), [(None, 2), ("dedup_keys", 3)])
def test_filtered_rows_do_not_count_as_rejected(frame, without, kept):
    rules = Rules.parse(
        json.dumps({name: rule for name, rule in RULES.items() if name != without})
    )
    result_df, metrics = apply_rules_with_metrics(frame(ROWS, LETTINGS_SCHEMA), rules)
    actual = to_multiset(result_df)
    assert actual == to_multiset(apply_rules(frame(ROWS, LETTINGS_SCHEMA), rules))
    assert actual.total() == kept
    assert metrics.get == {"rows_read": 8, "rows_rejected": 3}


def test_empty_rules_apply_only_cleansing(frame):
    assert to_multiset(
        apply_rules(frame(ROWS, LETTINGS_SCHEMA), Rules.parse(None))
    ) == to_multiset(cleanse(frame(ROWS, LETTINGS_SCHEMA)))


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        '{"not_null": [1]}',
        '{"range": {"a": [1]}}',
        '{"casts": {"a": "colour"}}',
    ],
)
def test_invalid_rules_raise_value_error(spark, text):
    with pytest.raises(ValueError):
        Rules.parse(text)


def test_unknown_rule_is_logged_and_ignored(caplog):
    assert Rules.parse('{"notnull": ["id"]}') == Rules()
    assert "notnull" in caplog.text


def test_rows_are_repeated_across_chunks(frame):
    df = frame([("a", 0), ("b", 1), (None, 7), ("d", 6)], "name string, times bigint")
    assert to_multiset(repeat_rows(df, "times", chunk=3)) == {
        ("b",): 1,
        (None,): 7,
        ("d",): 6,
    }
