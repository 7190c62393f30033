"""Deduplicate rows by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from hearthlake.functions.columns import quoted, struct_sql
from hearthlake.runtime.frames import get_comparable_columns


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep the row with the greatest `order_by` for each key. Null is a valid key, and nulls sort first.

    Ties are broken by taking the greatest row, column by column, so the result does not depend on input
    order or partitioning. Partial aggregation drops duplicates before the shuffle: even a skewed key
    covering a third of the table shuffles only one row per input partition.

    `aggregations` are additional aggregates over all rows for the key. Each replaces the column with
    the same name, or is appended as a new column.
    """
    aggregations = aggregations or {}
    excluded_columns = {name.lower() for name in (*keys, *aggregations)}
    value_columns = [
        name
        for name in dict.fromkeys(n.lower() for n in (*order_by, *df.columns))
        if name not in excluded_columns
    ]
    comparable_columns = {name.lower() for name in get_comparable_columns(df)}
    row_struct = struct_sql(value_columns)
    sort_key = struct_sql(
        [name for name in value_columns if name in comparable_columns]
    )
    latest_row = F.expr(
        f"max({row_struct})"
        if row_struct == sort_key
        else f"max_by({row_struct}, {sort_key})"
    ).alias("_winner")
    aggregated_df = _group_by_keys(df, keys).agg(
        latest_row, *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return aggregated_df.selectExpr(
        *[
            (
                quoted(name)
                if name.lower() in excluded_columns
                else f"_winner.{quoted(name)} AS {quoted(name)}"
            )
            for name in dict.fromkeys([*df.columns, *aggregations])
        ]
    )


def _group_by_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by the keys, prepending a hash column for string or composite keys.

    Spark uses a sort-based aggregate here, which is fast only when the eight-byte sort prefix distinguishes
    the keys. That is not the case for composite keys or string ids with a common prefix.
    """
    quoted_keys = [quoted(key) for key in keys]
    string_columns = {name.lower() for name, dtype in df.dtypes if dtype == "string"}
    if len(keys) > 1 or any(key.lower() in string_columns for key in keys):
        return df.groupBy(xxhash64(*quoted_keys).alias("_key_hash"), *quoted_keys)
    return df.groupBy(*quoted_keys)
