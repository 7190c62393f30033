"""Apply a numbered file feed increment to its target table without reloading every landing date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from hearthlake.functions.columns import all_not_null
from hearthlake.operators.cleanse import cleanse
from hearthlake.operators.transform import apply_rules
from hearthlake.plans.silver import build_feed_rules
from hearthlake.sources.registry import FileFeed
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.merges import insert_if_absent, upsert_latest


def upsert_feed_increment(
    lake: Lakehouse, feed: FileFeed, increment_df: DataFrame, increment_no: int
) -> None:
    """Upsert an increment so that the table matches a full load, regardless of arrival order."""
    valid_df = cleanse(increment_df).where(all_not_null(feed.keys))
    upsert_latest(
        lake,
        feed.target,
        valid_df,
        feed.keys,
        ["ingested_at"],
        key_time=feed.key_time,
        increment_no=increment_no,
    )


def insert_feed_increment(
    lake: Lakehouse, feed: FileFeed, increment_df: DataFrame, increment_no: int
) -> int:
    """Insert only rows with new keys, tagged with `inserted_in`, for tables whose rows must never change."""
    df = apply_rules(increment_df, build_feed_rules(feed)).withColumn(
        "inserted_in", lit(increment_no)
    )
    return insert_if_absent(lake, feed.target, df, feed.keys)
