"""Streaming queries that update Silver tables as source files arrive."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, timestamp_diff
from pyspark.sql.streaming import StreamingQuery

from hearthlake.functions.columns import all_not_null, column
from hearthlake.operators.cleanse import cleanse
from hearthlake.operators.history import build_scd2_history
from hearthlake.plans.silver import booked_transactions
from hearthlake.runtime.sizes import fits_broadcast
from hearthlake.sources.registry import FileFeed
from hearthlake.streaming.batches import start_foreach_batch
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.merges import (
    insert_if_absent,
    replace_keys,
    read_rows_by_keys,
    upsert_latest,
)

log = logging.getLogger(__name__)


def stream_feed(
    lake: Lakehouse, stream_df: DataFrame, feed: FileFeed, every: str | None = None
) -> StreamingQuery:
    """Upsert a feed's cleansed rows into its Silver table, keeping the latest record per key.

    Rows with a null in any key column are rejected. The cumulative rejected count is committed with
    each micro-batch as the `rows_rejected` table property.
    """
    has_valid_key = all_not_null(feed.keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        props = lake.properties(feed.target)
        # Avoid double-counting a batch that is replayed after a restart.
        rejected_count = (
            0
            if props.get("batch_id") == batch_id
            else batch_df.where(~has_valid_key).count()
        )
        if rejected_count:
            log.warning(
                "%s: rejected %d rows without %s",
                feed.name,
                rejected_count,
                " or ".join(feed.keys),
            )
        props = {
            "batch_id": batch_id,
            "rows_rejected": props.get("rows_rejected", 0) + rejected_count,
        }
        valid_df = batch_df.where(has_valid_key)
        upsert_latest(
            lake,
            feed.target,
            valid_df,
            feed.keys,
            ["ingested_at"],
            key_time=feed.key_time,
            properties=props,
        )

    cleansed_df = cleanse(stream_df.withColumnRenamed(feed.stamp, "ingested_at"))
    tagged_df = cleansed_df.withColumn("source_system", lit(feed.source_system))
    return start_foreach_batch(lake, tagged_df, feed.target, upsert_batch, every=every)


def stream_booked_transactions(
    lake: Lakehouse, ledger_df: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append posted and settled ledger entries, deduplicating repeated deliveries.

    Duplicates can arrive arbitrarily late, so `dropDuplicates` would have to keep the whole ledger in
    state. Instead, each micro-batch is deduplicated against the target table over the batch's date range.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        insert_if_absent(
            lake, target, batch_df.distinct(), batch_df.columns, key_time="txn_date"
        )

    return start_foreach_batch(
        lake, booked_transactions(cleanse(ledger_df)), target, append_batch, every=every
    )


def stream_scd2_history(
    lake: Lakehouse,
    updates_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    event_time: str,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain an SCD Type 2 history in event-time order, handling late and corrected updates.

    `<target>_updates` stores the latest delivery of each update. A late update can split or merge
    versions at any point, so the history of every key in a micro-batch is rebuilt from that table.
    """
    update_keys = [*keys, event_time]
    updates_table = f"{target}_updates"
    event_date = column(event_time).cast("date")
    midnight = event_date.cast(updates_df.select(column(event_time)).schema[0].dataType)
    minute_of_day = timestamp_diff("MINUTE", midnight, column(event_time))

    def rebuild_history(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_latest(lake, updates_table, batch_df, update_keys, ["ingested_at"])
        events_df = read_rows_by_keys(lake, updates_table, batch_df, keys)
        # A bulk edit can skew much of a large table onto one key and date, so also bucket by minute.
        buckets = (
            [event_date] if fits_broadcast(events_df) else [event_date, minute_of_day]
        )
        replace_keys(
            lake,
            target,
            build_scd2_history(events_df, keys, tracked, event_time, buckets),
            keys,
            touched=batch_df,
        )

    return start_foreach_batch(
        lake,
        cleanse(updates_df).where(all_not_null(update_keys)),
        target,
        rebuild_history,
        every=every,
    )
