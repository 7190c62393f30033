import random
from datetime import date, datetime

import pytest

from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.joins import split_by_candidate_keys
from hearthlake.tables.merges import (
    insert_if_absent,
    replace_keys,
    read_rows_by_keys,
    upsert_history,
    upsert_latest,
)
from tests.support import to_multiset, settings

VERSIONS_SCHEMA = "id int, stamp int, status string"


def get_table_files(lake, name="silver.items"):
    return set(lake.table(name).inputFiles())


def generate_incremental_batches(seed):
    choice = random.Random(seed).choice
    return [
        [
            (choice([*range(40), None]), choice([1, 2, 3, None]), choice("ab"))
            for _ in range(50)
        ]
        for _ in range(3)
    ]


def test_incremental_upserts_match_full_load(lake, frame, either_size):
    batches = generate_incremental_batches(1)
    for rows in (*batches, batches[0], []):
        upsert_latest(
            lake, "silver.items", frame(rows, VERSIONS_SCHEMA), ["id"], ["stamp"]
        )
    assert to_multiset(lake.table("silver.items")) == to_multiset(
        keep_latest(frame(sum(batches, []), VERSIONS_SCHEMA), ["id"], ["stamp"])
    )


def test_upsert_rewrites_only_affected_files(lake, frame, either_size):
    def upsert_and_diff_files(*rows):
        files_before = get_table_files(lake)
        upsert_latest(
            lake, "silver.items", frame(rows, VERSIONS_SCHEMA), ["id"], ["stamp"]
        )
        return (
            files_before - get_table_files(lake),
            get_table_files(lake) - files_before,
        )

    lake.overwrite(
        "silver.items", frame([(n, 5, "first") for n in range(100)], VERSIONS_SCHEMA)
    )
    removed_files, added_files = upsert_and_diff_files((100, 5, "new"), (101, 5, "new"))
    assert not removed_files
    version = lake.version("silver.items")
    assert (
        upsert_and_diff_files((1, 4, "late"), (100, 5, "new")) == (set(), set())
        and lake.version("silver.items") == version
    )
    removed_files, _ = upsert_and_diff_files((1, 4, "late"), (100, 6, "newer"))
    assert removed_files and removed_files <= added_files
    assert to_multiset(lake.table("silver.items").where("id > 98")) == to_multiset(
        [(99, 5, "first"), (100, 6, "newer"), (101, 5, "new")]
    )


def test_upserted_table_supports_type_widening_and_appends(lake, frame, either_size):
    upsert_latest(
        lake, "silver.items", frame([(1, 1, "a")], VERSIONS_SCHEMA), ["id"], ["stamp"]
    )
    assert (
        insert_if_absent(
            lake,
            "silver.items",
            frame([(1, 9, "b"), (2, 2, "b")], VERSIONS_SCHEMA),
            ["id"],
        )
        == 1
    )
    upsert_latest(
        lake,
        "silver.items",
        frame([(2, 2.5, "c")], "id bigint, stamp double, status string"),
        ["id"],
        ["stamp"],
    )
    assert to_multiset(lake.table("silver.items")) == to_multiset(
        [(1, 1.0, "a"), (2, 2.5, "c")]
    )


def test_history_upsert_writes_only_changes(lake, frame):
    def upsert_batch(day, *rows):
        return upsert_history(
            lake,
            "silver.items",
            frame(rows, VERSIONS_SCHEMA),
            ["id"],
            ["status"],
            datetime(2025, 1, day),
        )

    upsert_batch(1, (1, 1, "a"))
    initial_files = get_table_files(lake)
    assert (
        upsert_batch(2),
        upsert_batch(2, (1, 2, "a")),
        lake.version("silver.items").number,
    ) == (0, 0, 1)
    assert (upsert_batch(3, (2, 1, "a")), upsert_batch(4, (2, 1, "b"))) == (
        1,
        2,
    ) and initial_files < get_table_files(lake)


def test_small_increment_merges_only_candidate_keys(lake, frame, small_increments):
    existing_rows = generate_incremental_batches(3)[0]
    incoming_rows = [(None, 9, "new", True), (99, 1, "new", True)]
    upsert_latest(
        lake,
        "silver.items",
        frame([*existing_rows, (None, 1, "old")], VERSIONS_SCHEMA),
        ["id"],
        ["stamp"],
    )
    existing_df = lake.table("silver.items")
    incoming_df = frame(incoming_rows, f"{VERSIONS_SCHEMA}, checked boolean")
    assert split_by_candidate_keys(existing_df, incoming_df, ["id"])[0].select(
        "id"
    ).collect() == [(None,)]
    upsert_latest(lake, "silver.items", incoming_df, ["id"], ["stamp"])
    unchanged_rows = [
        (*row, None) for row in existing_df.where("id IS NOT NULL").collect()
    ]
    assert to_multiset(lake.table("silver.items")) == to_multiset(
        unchanged_rows + incoming_rows
    )


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_upsert_with_key_time_pruning_matches_all_keys(lake, frame, kind):
    def make_days_df(*rows):
        return frame(rows, "day string, stamp int").selectExpr(
            f"cast(day AS {kind}) AS day", "stamp"
        )

    january = "2025-01-31 23:59:59"
    february = "2025-02-01 00:00:00"
    lake.overwrite("silver.days", make_days_df((january, 1), (february, 2), (None, 1)))
    for batch_df in (
        make_days_df((january, 2)),
        make_days_df((february, 1), (None, 2)),
        make_days_df((None, 3)),
    ):
        upsert_latest(lake, "silver.days", batch_df, ["day"], ["stamp"], key_time="day")
    assert to_multiset(lake.table("silver.days")) == to_multiset(
        make_days_df((january, 2), (february, 2), (None, 3))
    )


def test_upsert_tracks_insert_and_update_increment_numbers(lake, frame):
    batches = [[(1, 5, "a"), (2, 5, "a")], [(1, 4, "late"), (2, 6, "b"), (3, 1, "c")]]
    for increment_no, rows in [*enumerate(batches, start=1), (2, batches[1])]:
        upsert_latest(
            lake,
            "silver.items",
            frame(rows, VERSIONS_SCHEMA),
            ["id"],
            ["stamp"],
            increment_no=increment_no,
        )
    assert to_multiset(lake.table("silver.items")) == to_multiset(
        [(1, 5, "a", 1, 1), (2, 6, "b", 1, 2), (3, 1, "c", 2, 2)]
    )


def test_reads_and_replaces_all_rows_by_key(lake, frame, either_size):
    df = frame([(n % 10, n, "old") for n in range(40)], VERSIONS_SCHEMA)
    for _ in range(2):
        upsert_latest(lake, "silver.items", df, ["id", "stamp"], [])
    affected_keys_df = frame([(3,), (3,), (4,)], "id int")
    assert to_multiset(
        read_rows_by_keys(lake, "silver.items", affected_keys_df, ["id"])
    ) == to_multiset(df.where("id IN (3, 4)"))
    replace_keys(
        lake,
        "silver.items",
        frame([(3, 0, "new")], VERSIONS_SCHEMA),
        ["id"],
        affected_keys_df,
    )
    assert to_multiset(lake.table("silver.items")) == to_multiset(
        df.where("id NOT IN (3, 4)")
    ) + to_multiset([(3, 0, "new")])


@pytest.mark.parametrize("threshold", ["10MB", "400", "-1"])
def test_only_missing_keys_are_appended(spark, lake, frame, threshold):
    first_batch = [(1, 1, "a"), (None, 1, "a")]
    second_batch = [(1, 2, "b"), (None, 2, "b"), (2, 2, "b")]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        batches = [
            frame(rows, VERSIONS_SCHEMA)
            for rows in (first_batch, second_batch, second_batch)
        ]
        inserted_counts = [
            insert_if_absent(lake, "silver.items", batch_df, ["id"])
            for batch_df in batches
        ]
    assert inserted_counts == [2, 1, 0]
    assert to_multiset(lake.table("silver.items")) == to_multiset(
        [*first_batch, (2, 2, "b")]
    )


def test_insert_with_key_time_pruning_appends_only_missing_keys(lake, frame):
    days = [(date(2025, 1, 5),), (date(2025, 2, 5),), (None,), (date(2025, 2, 6),)]
    for rows in (days[:3], days[1:]):
        insert_if_absent(
            lake, "silver.days", frame(rows, "day date"), ["day"], key_time="day"
        )
    assert to_multiset(lake.table("silver.days")) == to_multiset(days)
