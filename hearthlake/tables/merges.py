"""Idempotent merges of incremental data into stored tables.

The same copy-on-write strategy is used at every data size. Affected folders are found by scanning only the
key columns, and only folders with superseded rows are rewritten. New keys therefore cause no rewrites, and
a no-op increment writes no data. Each task writes to its own folder, which keeps rewrites small.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    date_from_unix_date,
    isnull,
    lit,
    unix_date,
)

from hearthlake.functions.columns import column, quoted
from hearthlake.operators.dedup import keep_latest
from hearthlake.operators.history import HistoryColumns, apply_scd2_batch, open_versions
from hearthlake.operators.joins import (
    filter_by_keys,
    lookup_join,
    split_by_candidate_keys,
)
from hearthlake.runtime.scratch import materialize, scratch_space
from hearthlake.tables.lakehouse import Lakehouse
from hearthlake.tables.versions import WRITE_ID_COLUMN, Partitions


def upsert_latest(
    lake: Lakehouse,
    name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    key_time: str | None = None,
    increment_no: int | None = None,
    properties: Mapping[str, Any] | None = None,
) -> None:
    """Upsert `source_df`, keeping the latest record per key across existing and incoming rows.

    A late-arriving older record never replaces a newer one. With `increment_no`, the table also records
    the increment that inserted each key (`inserted_in`) and the one that last updated it (`updated_in`).
    If a key column is a date or timestamp, pass it as `key_time` to skip files outside the source's range.
    """
    aggs = {}
    if increment_no is not None:
        source_df = source_df.withColumns(
            {"inserted_in": lit(increment_no), "updated_in": lit(increment_no)}
        )
        aggs = {"inserted_in": F.min("inserted_in")}
    if not lake.exists(name):
        lake.append(
            name,
            keep_latest(source_df, keys, order_by, aggs),
            by_task=True,
            properties=properties,
        )
        return

    matched_partitions = _get_write_partitions(
        filter_by_keys(
            _read_time_range(lake, name, source_df, key_time), source_df, keys, "semi"
        )
    )
    existing_df, _ = split_by_candidate_keys(
        lake.table(name, matched_partitions, with_hidden=True), source_df, keys
    )
    combined_df = existing_df.unionByName(source_df, allowMissingColumns=True)
    # Use the write ID as the final tiebreaker, so an existing row is kept over an identical incoming row.
    combined_df = combined_df.select(
        *[quoted(c) for c in combined_df.columns if c != WRITE_ID_COLUMN],
        WRITE_ID_COLUMN,
    )
    upserts_df = keep_latest(
        combined_df, keys, order_by, {**aggs, "_beaten": F.max(WRITE_ID_COLUMN)}
    ).where(isnull(WRITE_ID_COLUMN))
    observation = Observation()
    upserts_df = upserts_df.observe(
        observation, count("*").alias("rows"), collect_set("_beaten").alias("beaten")
    )
    with scratch_space(lake.spark):
        upserts_df = materialize(upserts_df.drop(WRITE_ID_COLUMN, "_beaten"), "winners")
        if observation.get["rows"]:
            stale_partitions = {WRITE_ID_COLUMN: list(observation.get["beaten"])}
            unchanged_df = filter_by_keys(
                lake.table(name, stale_partitions), upserts_df, keys, "anti"
            )
            _rewrite_partitions(
                lake, name, stale_partitions, unchanged_df, upserts_df, properties
            )
        elif properties:
            lake.annotate(name, properties)


def replace_keys(
    lake: Lakehouse,
    name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    touched: DataFrame,
) -> None:
    """Replace all existing rows for the non-null keys in `touched` with `source_df`."""
    if not lake.exists(name):
        lake.append(name, source_df, by_task=True)
        return
    touched = touched.select(*map(quoted, keys)).distinct()
    stale_partitions = _get_write_partitions(
        lookup_join(lake.table(name, with_hidden=True), touched, keys, "semi")
    )
    _rewrite_partitions(
        lake,
        name,
        stale_partitions,
        lookup_join(lake.table(name, stale_partitions), touched, keys, "anti"),
        source_df,
    )


def read_rows_by_keys(
    lake: Lakehouse, name: str, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table rows whose `keys` appear in `keys_df`."""
    return lookup_join(
        lake.table(name), keys_df.select(*map(quoted, keys)).distinct(), keys, "semi"
    )


def insert_if_absent(
    lake: Lakehouse,
    name: str,
    source_df: DataFrame,
    keys: Sequence[str],
    key_time: str | None = None,
) -> int:
    """Insert rows whose key is not in the table and return the number inserted. Existing rows never change.

    `source_df` must be unique on `keys`. Key matching is null-safe. See `upsert_latest` for `key_time`.
    """
    if not lake.exists(name):
        return lake.append(name, source_df)
    existing_df, _ = split_by_candidate_keys(
        _read_time_range(lake, name, source_df, key_time), source_df, keys
    )
    return lake.append(
        name,
        filter_by_keys(source_df, existing_df, keys, "anti"),
        lake.version(name).partition_by,
        skip_empty=True,
    )


def upsert_history(
    lake: Lakehouse,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    at: datetime,
    order_by: Sequence[str] = (),
    names: HistoryColumns = HistoryColumns(),
) -> int:
    """Merge a batch into an SCD Type 2 table and return the number of versions opened or closed.

    Duplicate keys in the batch resolve to the row with the greatest `order_by`. Versions are closed and
    opened in one commit, so every key always has a current version. Closed versions are appended and
    never reread, so the cost scales with the number of keys rather than the length of the history.
    """
    if not lake.exists(name):
        initial_df = open_versions(keep_latest(batch, keys, order_by), at, names)
        return lake.append(name, initial_df, [names.is_current], by_task=True)
    current_filter = {names.is_current.lower(): [True]}
    latest_df = keep_latest(batch, keys, order_by) if order_by else batch
    existing_df, _ = split_by_candidate_keys(
        lake.table(name, current_filter), batch, keys
    )
    observation = Observation()
    changes_df = apply_scd2_batch(
        existing_df, latest_df, keys, tracked, at, names, changed_only=True
    )
    with scratch_space(lake.spark):
        changes_df = materialize(
            changes_df.observe(observation, count("*").alias("rows")), "versions"
        )
        if observation.get["rows"]:
            stale_partitions = current_filter | _get_write_partitions(
                filter_by_keys(
                    lake.table(name, current_filter, with_hidden=True),
                    changes_df,
                    keys,
                    "semi",
                )
            )
            _rewrite_partitions(
                lake,
                name,
                stale_partitions,
                filter_by_keys(
                    lake.table(name, stale_partitions), changes_df, keys, "anti"
                ),
                changes_df,
            )
    return observation.get["rows"]


def write_history(
    lake: Lakehouse,
    name: str,
    history_df: DataFrame,
    names: HistoryColumns = HistoryColumns(),
) -> int:
    """Overwrite an SCD Type 2 table using the partitioning that `upsert_history` expects."""
    return lake.overwrite(name, history_df, [names.is_current])


def refresh_copy(lake: Lakehouse, source: str, target: str) -> int:
    """Overwrite `target` with `source` and return the number of rows copied.

    The copy is skipped if `target` was already built from the current source version.
    """
    version = lake.version(source)
    lineage = {"source": source, "source_version": version.number}
    if lake.properties(target) == lineage:
        return 0
    partition_cols = [
        name for name in version.partition_by if name in version.visible_schema.names
    ]
    return lake.overwrite(
        target, lake.table(source), partition_cols, properties=lineage
    )


def compact(lake: Lakehouse, name: str) -> str | None:
    """Compact a table into a few large files under one folder and return its path.

    The table's other folders can then be expired.
    """
    version = lake.version(name)
    df = (
        lake.table(name, with_hidden=True)
        .drop(WRITE_ID_COLUMN)
        .hint("rebalance", *version.partition_by)
    )
    lake.overwrite(name, df, version.partition_by, properties=version.properties)
    return next(
        (
            f"{lake.data_folder(name)}/{WRITE_ID_COLUMN}={write_id}"
            for write_id in lake.version(name).writes
        ),
        None,
    )


def _read_time_range(
    lake: Lakehouse, name: str, source_df: DataFrame, time_col: str | None
) -> DataFrame:
    """Read the table rows whose `time_col` is null or within the date range of `source_df`.

    Parquet statistics let the scan skip data outside that range.
    """
    existing_df = lake.table(name, with_hidden=True)
    if time_col is None:
        return existing_df
    key_date = column(time_col).cast("date")
    start, end = source_df.agg(
        unix_date(F.min(key_date)), unix_date(F.max(key_date)) + 1
    ).first()
    start, end = (date_from_unix_date(lit(bound).cast("int")) for bound in (start, end))
    return existing_df.where(
        column(time_col).isNull() | column(time_col).between(start, end)
    )


def _get_write_partitions(df: DataFrame) -> Partitions:
    """Return a partition filter for the write IDs in `df`.

    The collected result is bounded by the number of folders in the table version.
    """
    return {
        WRITE_ID_COLUMN: [
            row[0] for row in df.select(WRITE_ID_COLUMN).distinct().collect()
        ]
    }


def _rewrite_partitions(
    lake: Lakehouse,
    name: str,
    partitions: Partitions,
    unchanged_df: DataFrame,
    upserts_df: DataFrame,
    properties: Mapping[str, Any] | None = None,
) -> None:
    df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
    partition_cols = lake.version(name).partition_by
    insert_only = not partitions[WRITE_ID_COLUMN]
    lake.append(
        name,
        df,
        partition_cols,
        replacing=partitions,
        by_task=True,
        skip_empty=insert_only,
        properties=properties,
    )
