import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from hearthlake.operators.transform import Rules
from hearthlake.sources.files import stream_files
from hearthlake.sources.registry import FileFeed
from hearthlake.streaming.silver import (
    stream_booked_transactions,
    stream_feed,
    stream_scd2_history,
)
from hearthlake.streaming.totals import (
    MONITOR_STATE_PARTITIONS,
    monitor_feed,
    stream_repair_totals,
)
from tests.support import to_multiset, nulls_first

TARGET_TABLE = "silver.streamed"
NOON = datetime(2025, 1, 1, 12)
DAYS = [date(2025, 1, day) for day in (1, 2, 3)]


def generate_random_rows(*column_values, count=90):
    choice = random.Random(3).choice
    return [tuple(map(choice, column_values)) for _ in range(count)]


def get_latest_records(rows, key_length):
    """Return the latest row for each key, using the last column as the timestamp."""
    sorted_rows = sorted(rows, key=lambda row: nulls_first((row[-1], *row)))
    return list({row[:key_length]: row for row in sorted_rows}.values())


@pytest.fixture
def deliver(spark, lake, frame, tmp_path, monkeypatch):
    """Return a helper that streams rows in two micro-batches and collects the target table.

    The second batch fails after publishing the table but before checkpointing, so it is replayed on restart.
    """
    landing_dir = str(tmp_path / "landing")
    original_publish = lake._publish

    def publish_then_fail(name, *args):
        original_publish(name, *args)
        if name == TARGET_TABLE:
            raise OSError("stopped before the checkpoint")

    def run_with_restart(rows, schema, start_query):
        frame(rows[::2], schema).coalesce(1).write.parquet(landing_dir)
        start_query(stream_files(spark, landing_dir, schema)).awaitTermination()
        frame(rows[1::2], schema).coalesce(1).write.mode("append").parquet(landing_dir)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the checkpoint"
        ):
            patch.setattr(lake, "_publish", publish_then_fail)
            start_query(stream_files(spark, landing_dir, schema)).awaitTermination()
        restarted_query = start_query(stream_files(spark, landing_dir, schema))
        restarted_query.awaitTermination()
        assert [
            progress.batchId
            for progress in restarted_query.recentProgress
            if progress.numInputRows
        ] == [1]
        return to_multiset(lake.table(TARGET_TABLE))

    return run_with_restart


def test_stream_feed_keeps_latest_records_and_counts_rejects_once(lake, deliver):
    rows = generate_random_rows(
        [*"aaabcdefghij", None], ["x", "y", None], [1, 2, 3, 4, None]
    )
    feed = FileFeed("notes", "notes", TARGET_TABLE, ("id",))
    actual = deliver(
        rows,
        "id string, note string, ingested_at int",
        lambda stream: stream_feed(lake, stream, feed),
    )
    assert actual == to_multiset(
        (*row, "adls") for row in get_latest_records(rows, 1) if row[0]
    )
    assert lake.properties(TARGET_TABLE)["rows_rejected"] == sum(
        row[0] is None for row in rows
    )


def test_booked_transactions_are_deduplicated_across_batches(lake, deliver):
    rows = generate_random_rows(
        [1, 2, 3, None],
        ["POSTED", " POSTED", "SETTLED", "posted", None],
        [DAYS[0], date(2024, 3, 1), None],
    )
    schema = "id int, status string, txn_date date"
    actual = deliver(
        rows,
        schema,
        lambda stream: stream_booked_transactions(lake, stream, TARGET_TABLE),
    )
    assert actual == to_multiset(
        {
            (key, status.strip(), day)
            for key, status, day in rows
            if status and status.isupper()
        }
    )


def test_scd2_history_handles_late_and_corrected_updates(lake, deliver, either_size):
    timestamps = [
        NOON + timedelta(days=day, seconds=13 * n) for day in (0, 1) for n in range(8)
    ]
    rows = generate_random_rows(
        [1, 1, 2, 3, None],
        [*timestamps, None],
        ["LET", "LET", "VOID", None],
        [1, 2, None],
    )
    expected = []
    for _, updates in groupby(
        sorted(get_latest_records([row for row in rows if None not in row[:2]], 2)),
        lambda row: row[0],
    ):
        versions = [next(group) for _, group in groupby(updates, lambda row: row[2])]
        end_times = [version[1] for version in versions[1:]] + [None]
        expected += [
            (key, status, start, end, end is None)
            for (key, start, status, _), end in zip(versions, end_times)
        ]
    schema = "id int, at timestamp_ntz, status string, ingested_at int"
    actual = deliver(
        rows,
        schema,
        lambda stream: stream_scd2_history(
            lake, stream, ["id"], ["status"], "at", TARGET_TABLE
        ),
    )
    assert actual == to_multiset(expected)


def test_repair_totals_count_every_row_once(lake, frame, deliver):
    rows = [*generate_random_rows([1, 1, 2, 3, None], [*DAYS, None]), (4, None)]
    regions = {1: "North", 2: None}
    properties_df = frame(regions.items(), "property_id int, region string")
    schema = "property_id int, repair_date date"
    actual = deliver(
        rows,
        schema,
        lambda stream: stream_repair_totals(lake, stream, properties_df, TARGET_TABLE),
    )
    assert actual == to_multiset(
        (
            key,
            regions.get(key),
            count,
            max(
                (day for property_id, day in rows if property_id == key and day),
                default=None,
            ),
        )
        for key, count in Counter(
            property_id for property_id, _ in rows if property_id
        ).items()
    )


def test_monitor_feed_counts_daily_data_quality_issues(spark, lake, deliver, tmp_path):
    rows = generate_random_rows(DAYS, [NOON, None], [0, 20, 21, None])
    rules = Rules(not_null=("at",), range={"bedrooms": (0, 20)})
    schema = "landing_date date, at timestamp_ntz, bedrooms int"
    actual = deliver(
        rows,
        schema,
        lambda stream: monitor_feed(lake, stream, rules, "at", TARGET_TABLE),
    )
    flags = [
        (day, 1, ts is None, bedrooms == 21, ts is not None and day == DAYS[2])
        for day, ts, bedrooms in rows
    ]
    assert actual == to_multiset(
        (day, *map(sum, zip(*(row[1:] for row in flags if row[0] == day))))
        for day in DAYS
    )
    assert (
        len(list(tmp_path.glob("lake/checkpoints/silver/streamed/state/0/[0-9]*")))
        == MONITOR_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
