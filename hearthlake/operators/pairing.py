"""Align source and target tables by key without a join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthlake.functions.columns import quoted, struct_sql


def union_source_and_target(
    source_df: DataFrame, target_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the given columns of both tables, flagging each row's origin in `_is_source`."""
    projection = [quoted(name) for name in dict.fromkeys(columns)]
    return source_df.selectExpr(*projection, "true AS _is_source").unionByName(
        target_df.selectExpr(*projection, "false AS _is_source")
    )


def align_by_key(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key found in either table, including null keys.

    `source_rows` and `target_rows` are the key's row counts on each side. `source` and `target` hold
    that side's values as a struct: null if the key is missing, or the maximum if it has duplicates.

    A full outer join would fan out duplicate keys and send all null keys to one task. A single
    aggregation reduces both map-side, before the shuffle.
    """
    value_struct = struct_sql(value_cols)
    return (
        union_source_and_target(source_df, target_df, [*keys, *value_cols])
        .groupBy(*map(quoted, keys))
        .agg(
            expr("count_if(_is_source) AS source_rows"),
            expr("count_if(NOT _is_source) AS target_rows"),
            expr(f"max(if(_is_source, {value_struct}, NULL)) AS source"),
            expr(f"max(if(_is_source, NULL, {value_struct})) AS target"),
        )
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, and drop that column.

    Large counts are split into chunks and repartitioned so that no single task emits every copy.
    """
    output_cols = [quoted(name) for name in df.columns if name != count_col]
    count = quoted(count_col)
    return (
        df.where(f"{count} > 0")
        .selectExpr(
            *output_cols,
            count,
            f"explode(sequence(0L, {count} - 1, {chunk}L)) AS _first",
        )
        .repartition(*output_cols, "_first")
        .selectExpr(
            *output_cols,
            f"explode(array_repeat(true, int(least({count} - _first, {chunk})))) AS _copy",
        )
        .drop("_copy")
    )
