"""Equi-joins that handle skewed join keys.

The right side is broadcast if its source files fit within Spark's broadcast threshold. Otherwise only
the hot keys are salted; see `hearthlake.operators.salting`. Spark's adaptive skew handling is not
enough for these jobs: it detects skew from input bytes rather than output rows, and it cannot split
a join with an aggregate or the right side of a left join.

In all joins in this module, null keys never match and the left columns come first.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr, lit

from hearthlake.functions.columns import all_not_null, quoted
from hearthlake.operators.salting import HotKeys, find_hot_keys
from hearthlake.runtime.scratch import materialize_if_large
from hearthlake.runtime.sizes import fits_broadcast, estimate_task_count


def even_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames that have at most a few rows per key and so need no skew handling."""
    return _join(left, broadcast(right) if fits_broadcast(right) else right, keys, how)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with few rows per key.

    `how` is 'left', 'inner', 'semi' or 'anti'; `where` is an additional join condition.
    `counted` optionally replaces `rows` for hot key detection; it should have the same keys but be cheaper to compute.
    """
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), keys, how, where)
    # Exclude the lookup from the counts so it is never split: each cell gets all lookup rows for its hot key.
    hot_keys = find_hot_keys(
        [counted or rows, lookup.limit(0)], keys, estimate_task_count(rows)
    )
    if hot_keys is None:
        return _join(rows, lookup, keys, how, where)
    salted_lookup = hot_keys.salted(lookup, side=1).drop(hot_keys.PARTS)
    return _join(
        hot_keys.salted(rows, side=0),
        salted_lookup,
        [*keys, *hot_keys.cell],
        how,
        where,
    ).drop(hot_keys.PARTS, *hot_keys.cell)


def fanout_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many join across several DataFrames. `how` is 'left' or 'inner'.

    A key's rows multiply across all inputs, so the inputs are sized and salted together. Each input is
    shuffled at most once, and intermediate join results are not reshuffled. If all right sides are
    broadcast, only the hot keys of a large left side are shuffled. See `lookup_join` for
    `counted`.
    """
    num_tasks = estimate_task_count(left, *right_dfs)
    right_dfs = [right.where(all_not_null(keys)) for right in right_dfs]

    def join_unsalted(
        rows: DataFrame, dfs: Sequence[DataFrame] = right_dfs
    ) -> DataFrame:
        return reduce(lambda acc, right: even_join(acc, right, keys, how), dfs, rows)

    can_broadcast_right = all(map(fits_broadcast, right_dfs))
    if can_broadcast_right and fits_broadcast(left):
        # For inputs this small, repartitioning before the final fan-out is cheaper than detecting hot keys.
        return join_unsalted(
            join_unsalted(left, right_dfs[:-1]).repartition(num_tasks), right_dfs[-1:]
        )
    hot_keys = find_hot_keys([counted or left, *right_dfs], keys, num_tasks)
    if hot_keys is None:
        return join_unsalted(left)
    if can_broadcast_right:
        hot_df = _salted_fanout_join(
            hot_keys,
            [hot_keys.filter(df, "semi") for df in (left, *right_dfs)],
            how,
            num_tasks,
        )
        return join_unsalted(hot_keys.filter(left, "anti")).unionByName(hot_df)
    return _salted_fanout_join(hot_keys, [left, *right_dfs], how, num_tasks)


def with_key_count(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add a column `name` with the row count per key, or null for null keys.

    A window would shuffle every full row of a hot key to one task. Instead, the counts are aggregated
    from the key columns alone and joined back, using a broadcast if they are small enough.
    """
    counts_df = rows.groupBy(*map(quoted, keys)).agg(count("*").alias(name))
    return lookup_join(rows, materialize_if_large(counts_df, "counts"), keys)


def split_by_candidate_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidates that may match a key in `keys_df` and rows that definitely do not.

    Key comparison is null-safe. If `rows` is large and `keys_df` is small, the keys are broadcast so that
    only the candidates need a shuffle later. Otherwise all rows are returned as candidates.
    """
    if fits_broadcast(rows) or not fits_broadcast(keys_df):
        return rows, rows.limit(0)
    return filter_by_keys(rows, keys_df, keys, "semi"), filter_by_keys(
        rows, keys_df, keys, "anti"
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return rows whose key is ('semi') or is not ('anti') in `keys_df`, using null-safe equality."""
    key_aliases = {
        quoted(key): f"_wanted_{position}" for position, key in enumerate(keys)
    }
    aliased_df = keys_df.selectExpr(
        *[f"{key} AS {alias}" for key, alias in key_aliases.items()]
    )
    keys_match = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        broadcast(aliased_df) if fits_broadcast(keys_df) else aliased_df.distinct(),
        keys_match,
        how,
    )


def _salted_fanout_join(
    hot_keys: HotKeys, dfs: Sequence[DataFrame], how: str, num_tasks: int
) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes but expensive to join.
    joined_df = hot_keys.salted(dfs[0], side=0, in_turn=True).repartition(
        num_tasks, *map(quoted, hot_keys.keys), *hot_keys.cell
    )
    for side, right in enumerate(dfs[1:], start=1):
        salted_right = (
            hot_keys.salted(right, side, in_turn=True)
            .drop(hot_keys.PARTS)
            .withColumn("_matched", lit(True))
        )
        joined_df = _join(
            joined_df, salted_right, [*hot_keys.keys, *hot_keys.cell], how
        )
        # A key split on this side always has matches, but some cells may be empty. Drop their unmatched rows.
        joined_df = joined_df.where(col("_matched") | ~hot_keys.is_cut(side)).drop(
            "_matched"
        )
    return joined_df.drop(hot_keys.PARTS, *hot_keys.cell)


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None = None,
) -> DataFrame:
    key_aliases = {key: f"_key_{position}" for position, key in enumerate(keys)}
    keys_match = expr(
        " AND ".join(f"{quoted(key)} = {alias}" for key, alias in key_aliases.items())
    )
    condition = keys_match if where is None else keys_match & where
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
