import random
from datetime import date, datetime, time, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr, max_by, struct

from hearthlake.operators.history import HistoryColumns, as_of_join, build_scd2_history
from hearthlake.plans.properties import TRACKED_COLUMNS, build_daily_history
from hearthlake.tables.merges import upsert_history, write_history
from tests.support import to_multiset

STATES_SCHEMA = "id int, status string"
HISTORY_SCHEMA = "id int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
DAY_1, DAY_2, DAY_3 = (datetime(2025, 1, day, 9) for day in (1, 2, 3))


def generate_random_states(seed, count=400):
    rng = random.Random(seed)
    timestamps = [
        DAY_1 + timedelta(minutes=minutes)
        for minutes in rng.sample(range(0, 9000, 7), count)
    ]
    keys = [1, 1, 2, 3, None]
    statuses = ["LET", "LET", "LET", "VOID", None]
    return [(rng.choice(keys), rng.choice(statuses), ts) for ts in timestamps]


def build_expected_history(states):
    """Yield the expected SCD2 rows by scanning each key's states in timestamp order."""
    for key in {state[0] for state in states}:
        key_states = sorted(
            (state for state in states if state[0] == key), key=lambda state: state[2]
        )
        changes = [
            next(group) for _, group in groupby(key_states, key=lambda state: state[1])
        ]
        end_times = [change[2] for change in changes[1:]] + [None]
        yield from (
            (*change, valid_to, valid_to is None)
            for change, valid_to in zip(changes, end_times)
        )


@pytest.mark.parametrize("history_is_large", [False, True])
def test_upsert_closes_changed_versions_and_inserts_new_ones(
    request, lake, frame, history_is_large
):
    if history_is_large:
        request.getfixturevalue("small_increments")
    initial_df = frame(
        [(1, "a"), (2, "b"), (3, None), (4, "d"), (None, "n")], STATES_SCHEMA
    )
    upsert_history(lake, "gold.homes", initial_df, ["id"], ["status"], DAY_1)
    batch_df = frame(
        [(1, "a"), (2, None), (3, "c"), (5, "e"), (None, "n")], STATES_SCHEMA
    )
    expected = to_multiset(
        [
            *[
                (key, status, DAY_1, None, True)
                for key, status in [(1, "a"), (4, "d"), (None, "n")]
            ],
            *[
                (key, status, DAY_1, DAY_2, False)
                for key, status in [(2, "b"), (3, None)]
            ],
            *[
                (key, status, DAY_2, None, True)
                for key, status in [(2, None), (3, "c"), (5, "e")]
            ],
        ]
    )
    for effective_at in (DAY_2, DAY_2, DAY_3):
        upsert_history(lake, "gold.homes", batch_df, ["id"], ["status"], effective_at)
        assert to_multiset(lake.table("gold.homes")) == expected


def test_upsert_does_not_rewrite_closed_versions(lake, frame):
    for status, effective_at in (("a", DAY_1), ("b", DAY_2)):
        upsert_history(
            lake,
            "gold.homes",
            frame([(1, status)], STATES_SCHEMA),
            ["id"],
            ["status"],
            effective_at,
        )
    closed_version_files = set(
        lake.table("gold.homes", {"is_current": [False]}).inputFiles()
    )
    upsert_history(
        lake, "gold.homes", frame([(1, "c")], STATES_SCHEMA), ["id"], ["status"], DAY_3
    )
    assert closed_version_files < set(lake.table("gold.homes").inputFiles())


def test_upsert_supports_custom_column_names_ordering_and_schema_evolution(lake, frame):
    history_columns = HistoryColumns("since", "until", "is_live")
    upsert_history(
        lake,
        "gold.homes",
        frame([(1, "a")], STATES_SCHEMA),
        ["id"],
        ["status"],
        DAY_1,
        names=history_columns,
    )
    batch_df = frame([(1, "z", 1), (1, "b", 2)], f"{STATES_SCHEMA}, edit int")
    upsert_history(
        lake,
        "gold.homes",
        batch_df,
        ["id"],
        ["status"],
        DAY_2,
        order_by=["edit"],
        names=history_columns,
    )
    history_df = lake.table("gold.homes").select(
        "status", "edit", "since", "until", "is_live"
    )
    assert to_multiset(history_df) == to_multiset(
        [("a", None, DAY_1, DAY_2, False), ("b", 2, DAY_2, None, True)]
    )


def test_upsert_replaces_version_at_same_timestamp_and_rejects_earlier_change(
    lake, frame
):
    for status in ("a", "b"):
        upsert_history(
            lake,
            "gold.homes",
            frame([(1, status)], STATES_SCHEMA),
            ["id"],
            ["status"],
            DAY_2,
        )
    with pytest.raises(Exception, match="began later"):
        upsert_history(
            lake,
            "gold.homes",
            frame([(1, "c")], STATES_SCHEMA),
            ["id"],
            ["status"],
            DAY_1,
        )
    assert lake.table("gold.homes").collect() == [(1, "b", DAY_2, None, True)]


@pytest.mark.parametrize(
    "slices",
    [
        [],
        ["date_trunc('hour', at)"],
        ["to_date(at)"],
        ["at"],
        ["to_date(at)", "hour(at) div 6", "hour(at)"],
    ],
)
@pytest.mark.parametrize("seed", [1, 2])
def test_scd2_history_is_independent_of_time_buckets(frame, seed, slices):
    states = generate_random_states(seed)
    states_df = frame(states, f"{STATES_SCHEMA}, at timestamp_ntz")
    history_df = build_scd2_history(
        states_df,
        ["id"],
        ["status"],
        "at",
        [expr(bucket_expr) for bucket_expr in slices],
    )
    assert to_multiset(history_df) == to_multiset(build_expected_history(states))


def test_backfill_followed_by_upsert_matches_daily_upserts(lake, frame):
    random_choice = random.Random(5).choice
    days = [date(2025, 1, day) for day in (1, 2, 3, 5)]
    updates_df = frame(
        [
            (
                random_choice([1, 2, 3, None]),
                DAY_1 - timedelta(hours=n),
                random_choice([" LET", "VOID", ""]),
                2,
                None,
                None,
                random_choice(days),
            )
            for n in range(30)
        ],
        "property_id bigint, update_ts timestamp_ntz, status string, bedrooms int, rent_pence bigint,"
        " ingested_at timestamp_ntz, landing_date date",
    )

    def upsert_day(table_name, day):
        daily_df = updates_df.where(col("landing_date") == day).where(
            "property_id IS NOT NULL"
        )
        latest_df = daily_df.groupBy("property_id").agg(
            max_by(struct(*TRACKED_COLUMNS), "update_ts").alias("state")
        )
        batch_df = latest_df.select("property_id", "state.*").withColumn(
            "status", expr("nullif(trim(status), '')")
        )
        upsert_history(
            lake,
            table_name,
            batch_df,
            ["property_id"],
            TRACKED_COLUMNS,
            datetime.combine(day, time(9)),
        )

    for day in days:
        upsert_day("gold.day_by_day", day)
    write_history(
        lake,
        "gold.backfilled",
        build_daily_history(updates_df.where(col("landing_date") < days[-1]), time(9)),
    )
    upsert_day("gold.backfilled", days[-1])
    assert to_multiset(lake.table("gold.backfilled")) == to_multiset(
        lake.table("gold.day_by_day")
    )
    assert to_multiset(lake.table("gold.backfilled")) == to_multiset(
        build_daily_history(updates_df, time(9))
    )


def test_as_of_join_matches_version_valid_at_event_time(frame, either_size):
    history = [
        version
        for version in build_expected_history(generate_random_states(3, 25))
        if version[1] != "VOID"
    ]
    timestamps = [version[2] for version in history] + [
        DAY_1 + timedelta(hours=hours) for hours in range(-30, 200, 9)
    ]
    facts = [(key, ts) for key in (1, 1, 2, 9, None) for ts in (*timestamps, None)]

    def get_version_as_of(key, ts):
        matches = [
            v
            for v in history
            if key and ts and v[0] == key and v[2] <= ts and (v[3] is None or ts < v[3])
        ]
        return matches[0][1:] if matches else (None,) * 4

    joined_df = as_of_join(
        frame(facts, "id int, at timestamp_ntz"),
        frame(history, HISTORY_SCHEMA),
        ["id"],
        "at",
    )
    assert to_multiset(joined_df) == to_multiset(
        (*fact, *get_version_as_of(*fact)) for fact in facts
    )
