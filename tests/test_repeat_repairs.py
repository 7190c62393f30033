"""Test the repeat repairs report on synthetic data, covering edge cases and shuffle volume."""

from datetime import date, timedelta
from types import SimpleNamespace

import pytest

from hearthlake.plans import dashboards, gold
from tests.support import to_multiset, settings

SCHEMA = "property_id bigint, category string, repair_date date"


def day(offset):
    return None if offset is None else date(2025, 1, 1) + timedelta(offset)


def repeat_repairs(repairs_df):
    return dashboards.repeat_repairs(
        gold.SilverInputs(SimpleNamespace(table=lambda name: repairs_df))
    )


def make_repairs_df(spark, property_id_expr):
    """Generate 20,000 repairs across two categories and 25 days."""
    return spark.range(20_000, numPartitions=4).selectExpr(
        f"{property_id_expr} AS property_id",
        "string(id % 2) AS category",
        "DATE'2025-01-01' + int(id % 25) AS repair_date",
    )


def count_shuffled_rows(repairs_df):
    """Run the report and return the total shuffle records written by all Exchange nodes in its plan."""

    def sum_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_records + sum(
            sum_shuffle_records(node.children().apply(index))
            for index in range(node.children().size())
        )

    with settings(repairs_df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        report_df = repeat_repairs(repairs_df)
        report_df.collect()
        return sum_shuffle_records(report_df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("copies", [1, 200])
def test_edge_cases_are_counted_consistently_with_and_without_skew(
    spark, frame, either_size, copies
):
    # ROOF repairs are 0, 30, 31 and 1 days apart. Including the other two categories gives six visits, two of them repeats.
    history = [("ROOF", offset) for offset in (None, None, 0, 0, 30, 61, 62)]
    history += [
        ("roof", 1),
        ("DOOR", 62),
        (None, 70),
        (None, 70),
        (None, 71),
        (None, None),
    ]
    rows = [
        (property_id, category, day(offset))
        for property_id in (-1, None, *[-2] * copies)
        for category, offset in history
    ]
    rows += [(-3, None, None), (-4, "ROOF", None), (-4, "ROOF", None)]
    report_df = repeat_repairs(frame(rows, SCHEMA).union(make_repairs_df(spark, "id")))
    assert to_multiset(
        report_df.where("property_id < 0 OR property_id IS NULL")
    ) == to_multiset(
        [
            (-1, 13, day(71), 6, 2),
            (-2, 13 * copies, day(71), 6, 2),
            (-3, 1, None, 0, 0),
            (-4, 2, None, 0, 0),
        ]
    )
    assert to_multiset(
        report_df.selectExpr("count(*)", "sum(repair_count_lifetime)")
    ) == to_multiset([(20_004, 20_016 + 13 * copies)])


@pytest.mark.parametrize("rows", [[], [(None, "ROOF", day(0))]])
def test_report_is_empty_without_property_ids(frame, either_size, rows):
    report_df = repeat_repairs(frame(rows, SCHEMA))
    assert report_df.collect() == []
    assert [dtype for _, dtype in report_df.dtypes] == [
        "bigint",
        "bigint",
        "date",
        "bigint",
        "bigint",
    ]


def test_non_skewed_keys_are_shuffled_once(spark, either_size):
    # Allow a margin because a few non-skewed keys may share a hash bucket that is classified as hot.
    assert count_shuffled_rows(make_repairs_df(spark, "id DIV 2")) <= 1.25 * 20_000


def test_hot_key_is_pre_aggregated_before_shuffle(spark, no_broadcast):
    assert (
        count_shuffled_rows(make_repairs_df(spark, "if(id < 18000, 0, id DIV 4)"))
        < 4_000
    )
