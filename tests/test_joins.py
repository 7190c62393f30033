import random

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from hearthlake.operators import joins
from hearthlake.operators.enrich import Cardinality, Dimension, enrich
from hearthlake.operators.joins import even_join, fanout_join, lookup_join
from tests.support import to_multiset, physical_plan, settings

JOIN_KEY_SCHEMA = "id int, part string"


def generate_skewed_rows(seed, count):
    """Generate rows with many duplicates, where about a third share a hot key and a sixth have a partly null key."""
    random_choice = random.Random(seed).choice
    keys = (
        [(1, "a")] * 4
        + [(None, "a"), (1, None)]
        + [(n, "a") for n in range(seed + 1, seed + 7)]
    )
    return [(*random_choice(keys), random_choice(range(4))) for _ in range(count)]


def nested_loop_join(left, right, how, predicate=lambda left_value, right_value: True):
    for row in left:
        candidates = [
            right_row[2]
            for right_row in right
            if None not in row[:2] and right_row[:2] == row[:2]
        ]
        matches = [value for value in candidates if predicate(row[2], value)]
        if how in ("left", "inner"):
            yield from (
                (*row, value) for value in matches or ([None] if how == "left" else [])
            )
        elif bool(matches) == (how == "semi"):
            yield row


@pytest.fixture
def sides(frame):
    def build_join_inputs(left, right):
        return frame(left, f"{JOIN_KEY_SCHEMA}, mine int").repartition(3), frame(
            right, f"{JOIN_KEY_SCHEMA}, theirs int"
        )

    return build_join_inputs


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_nested_loop_join(sides, either_size, how):
    left = generate_skewed_rows(1, 200)
    right = list(set(generate_skewed_rows(3, 30)))
    joined_df = lookup_join(
        *sides(left, right), ["id", "part"], how, where=expr("mine < theirs")
    )
    assert to_multiset(joined_df) == to_multiset(
        nested_loop_join(
            left, right, how, lambda left_value, right_value: left_value < right_value
        )
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(120, 120), (4, 200), (200, 0), (0, 20)]
)
def test_fanout_join_matches_nested_loop_join(
    spark, sides, either_size, how, left_rows, right_rows
):
    left = generate_skewed_rows(1, left_rows)
    right = generate_skewed_rows(3, right_rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        left_df, right_df = sides(left, right)
        joined_df = fanout_join(left_df, [right_df], ["id", "part"], how)
        assert joined_df.columns == ["id", "part", "mine", "theirs"]
        assert to_multiset(joined_df) == to_multiset(nested_loop_join(left, right, how))


@pytest.mark.parametrize(
    ("join", "left_key", "right_key"),
    [
        (lookup_join, "if(id % 3 = 0, 0, id)", "id"),
        (lookup_join, "if(id % 3 = 0, NULL, id)", "id"),
        (
            lambda left_df, right_df, keys: fanout_join(left_df, [right_df], keys),
            "id",
            "if(id % 3 = 0, 0, id)",
        ),
    ],
)
def test_hot_key_is_spread_across_partitions(
    spark, no_broadcast, join, left_key, right_key
):
    left_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        f"{left_key} AS key", "id AS mine"
    )
    right_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        f"{right_key} AS key", "id AS theirs"
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        rows_per_partition = [
            row[1]
            for row in join(left_df, right_df, ["key"])
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert max(rows_per_partition) < 0.15 * sum(rows_per_partition)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_three_way_fanout_join_matches_nested_loop_joins(frame, either_size, how):
    first = generate_skewed_rows(1, 40)
    second = generate_skewed_rows(2, 60)
    third = [row for row in generate_skewed_rows(3, 50) if row[0] != 5]
    right_dfs = [
        frame(second, f"{JOIN_KEY_SCHEMA}, second int"),
        frame(third, "id bigint, part string, third int"),
    ]
    joined_df = fanout_join(
        frame(first, f"{JOIN_KEY_SCHEMA}, first int"), right_dfs, ["id", "part"], how
    )
    assert joined_df.columns == ["id", "part", "first", "second", "third"]
    assert to_multiset(joined_df) == to_multiset(
        nested_loop_join(nested_loop_join(first, second, how), third, how)
    )


@pytest.mark.parametrize("value", ["id", "'copy'"])
def test_fanout_join_spreads_key_skewed_only_in_output(spark, either_size, value):
    """The hot key has 300 rows (1%) in each of the two right inputs but produces 75% of the output."""
    left_df = spark.range(30_000).selectExpr("id AS key")
    right_dfs = [
        spark.range(30_000).selectExpr(
            "if(id < 300, 0, id) AS key", f"{value} AS {name}"
        )
        for name in "ab"
    ]
    joined_df = fanout_join(left_df, right_dfs, ["key"]).select(
        spark_partition_id().alias("task")
    )
    rows_per_partition = [
        row_count for _, row_count in joined_df.groupBy("task").count().collect()
    ]
    assert (
        max(rows_per_partition)
        <= 2.5 * sum(rows_per_partition) / spark.sparkContext.defaultParallelism
    )


def test_salted_fanout_join_shuffles_each_side_once(spark, no_broadcast):
    left_df, *right_dfs = [
        spark.range(900).selectExpr("if(id < 300, 0, id) AS key", f"id AS {name}")
        for name in "abc"
    ]
    assert (
        physical_plan(fanout_join(left_df, right_dfs, ["key"])).count(
            "Exchange hashpartitioning"
        )
        == 3
    )


def test_uniform_keys_are_not_salted(spark, no_broadcast):
    df = spark.range(1000).selectExpr("id AS key")
    assert "Generate" not in physical_plan(
        lookup_join(df, df.withColumn("found", lit(1)), ["key"])
    )


@pytest.mark.parametrize(("threshold", "broadcast"), [("1MB", True), ("1KB", False)])
def test_join_respects_broadcast_threshold(spark, threshold, broadcast):
    df = spark.range(10_000)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert (
            "BroadcastHashJoin" in physical_plan(even_join(df, df, ["id"]))
        ) == broadcast


def test_enrich_keeps_column_names_unique(frame):
    facts_df = frame(
        [(1, "open", "x"), (None, "shut", "y")],
        "id int, status string, home_status string",
    )
    home_rows = [(1, "LET", "North", 7), (None, "VOID", "South", 8)]
    homes_df = frame(home_rows, "ID int, STATUS string, region string, firm int")
    firms_df = frame(
        [(7, "East", "Ash", 3)], "firm int, region string, name string, crews int"
    )
    firm_dimension = Dimension(
        firms_df, ["firm"], "firm_", columns=["region", "name"], prefixed=["name"]
    )
    enriched_df = enrich(
        facts_df, [Dimension(homes_df, ["id"], "home_"), firm_dimension]
    )
    assert enriched_df.columns == [
        *facts_df.columns,
        "home_home_STATUS",
        "region",
        "firm",
        "firm_region",
        "firm_name",
    ]
    assert to_multiset(enriched_df) == to_multiset(
        [
            (1, "open", "x", "LET", "North", 7, "East", "Ash"),
            (None, "shut", "y", *[None] * 5),
        ]
    )


def test_hot_key_detection_does_not_recompute_joins(spark, no_broadcast, monkeypatch):
    captured_plans = []
    monkeypatch.setattr(
        joins,
        "find_hot_keys",
        lambda dfs, *_: captured_plans.extend(map(physical_plan, dfs)),
    )
    facts_df = spark.range(9).selectExpr("id AS a", "id AS b")
    dimension_df = spark.range(9)
    join_specs = [
        ("a", Cardinality.ONE_TO_ONE),
        ("b", Cardinality.MANY_TO_ONE),
        ("a", Cardinality.MANY_TO_MANY),
    ]
    enrich(
        facts_df,
        [
            Dimension(
                dimension_df.selectExpr(f"id AS {key}", "id"), [key], "x_", cardinality
            )
            for key, cardinality in join_specs
        ],
    )
    assert len(captured_plans) == 4 and not any(
        "Join" in plan for plan in captured_plans
    )


def test_broadcast_fanout_join_shuffles_only_hot_key_rows_of_large_side(spark):
    left_df = spark.range(30_000).selectExpr("id AS key")
    right_dfs = [
        spark.range(300).selectExpr("if(id < 200, 0, id) AS key", f"id AS {name}")
        for name in "ab"
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        joined_df = fanout_join(left_df, right_dfs, ["key"])
        assert joined_df.count() == 29_999 + 200 * 200
        non_skewed_plan = physical_plan(joined_df).split("LeftAnti")[0]
    assert (
        "Exchange hashpartitioning" not in non_skewed_plan
        and "RoundRobin" not in physical_plan(joined_df)
    )
