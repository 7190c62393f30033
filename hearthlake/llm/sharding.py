"""Shard documents with a k-d tree over their metadata, using only Spark SQL.

Each node is split along its widest dimension at the weighted median, adjusted so that both sides hold an
integer number of shards, until every leaf is one shard. Shards are therefore balanced by bytes, and each covers
a narrow range of languages, sources and lengths. All nodes of a level are split together. Medians are found
by iteratively refining distributed histograms, and only one row per node is collected to the driver.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from hearthlake.functions.columns import column
from hearthlake.llm.documents import aggregate_for_skew_join, flatten_structs
from hearthlake.runtime.scratch import materialize

# A document's size includes its ID as well as its text.
ID_BYTES = 8

# A split key packs a coordinate into its high bits and a tie-breaking hash into its low bits.
COORDINATE_BITS = 20
TIE_BITS = 42
NO_SPLIT = 1 << (COORDINATE_BITS + TIE_BITS)
HISTOGRAM_BINS = 4096

# Identical texts share a shard unless their total size exceeds both this fraction of a shard and the largest document.
WHOLE_GROUP_SHARE = 0.05
BUCKETS_PER_TASK = 8


@dataclass
class _ShardNode:
    """A tree node covering `shards` shards starting at `first`. `before` is the total bytes of preceding nodes."""

    first: int
    shards: int
    before: int


@dataclass
class _SplitSearch:
    """Split search state: keys `low` to `high` hold `weight` bytes, and the split is `wanted` bytes into that range."""

    low: int = NO_SPLIT
    high: int = NO_SPLIT
    weight: int = 0
    wanted: int = 0
    passed: int = 0


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] = ("lang", "source"),
    keep: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return each document's `keep` columns with its `size`, `shard` and `slot`, a contiguous index within the shard.

    The shard count is `shards` if given, and is otherwise derived from `target_bytes`. The tree splits on the
    `dimensions` columns (numeric ones by value, others by hash) and on log size. Slot order is pseudorandom.

    Null text has the same size as empty text, and null is a distinct value in a dimension. Ties are broken by
    hash, so shards are balanced even if all rows are identical. Documents are never split, so a document larger
    than a shard, or too few documents, leaves shards empty. Output columns overwrite `keep` columns of the same name.
    """
    if (shards is not None and shards < 1) or target_bytes < 1:
        raise ValueError("shards and target_bytes must be positive")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ID_BYTES
    coordinates = [*(_coordinate(docs, name) for name in dimensions), log(size)]
    axes = [f"axis_{axis}" for axis in range(len(coordinates))]
    df = docs.select(
        struct(*keep).alias("given"),
        size.alias("size"),
        xxhash64("text").alias("content"),
        xxhash64("doc_id", "text").alias("turn"),
        xxhash64(monotonically_increasing_id()).alias("ticket"),
        *[coordinate.alias(axis) for coordinate, axis in zip(coordinates, axes)],
    )
    df = materialize(df, "shard-rows")
    corpus_stats = df.agg(
        F.sum("size").alias("weight"),
        F.max("size").alias("largest"),
        *_axis_bounds(axes),
    ).first()
    total_bytes = corpus_stats.weight or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    max_group_bytes = max(
        total_bytes / shards * WHOLE_GROUP_SHARE, corpus_stats.largest or 0
    )
    points_df = materialize(
        _quantize_points(df, axes, corpus_stats, max_group_bytes), "points"
    )
    tree, nodes = [], [_ShardNode(0, shards, 0)]
    while any(node.shards > 1 for node in nodes):
        splits, nodes = _split_level(
            _route_points(points_df, tree, axes), nodes, axes, total_bytes / shards
        )
        tree.append(splits)
    shard = _lookup_by_node([node.first for node in nodes]).cast("int")
    return _with_slots(
        _route_points(points_df, tree, axes).withColumn("shard", shard), shards
    )


def write_shards(docs: DataFrame, path: str, **shard_options) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot. `path` must not exist."""
    sharded_df = assign_shards(docs, **shard_options).repartitionByRange(
        "shard", "slot"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _coordinate(docs: DataFrame, name: str) -> Column:
    if not isinstance(docs.select(column(name)).schema[0].dataType, NumericType):
        return F.hash(column(name)).cast("double")
    value = column(name).cast("double")
    return when(F.abs(value) < math.inf, value)


def _axis_bounds(axes: Sequence[str]) -> list[Column]:
    return [array(F.min(axis), F.max(axis)).alias(axis) for axis in axes]


def _quantize_points(
    df: DataFrame, axes: Sequence[str], bounds, max_group_bytes: float
) -> DataFrame:
    """Scale every axis to the same integer range, and map each small group of identical texts to one point."""
    group_stats_df = aggregate_for_skew_join(
        df,
        "content",
        F.sum("size").alias("weight"),
        *[F.min(axis).alias(f"group_{axis}") for axis in axes],
    )
    is_small_group = col("weight") <= max_group_bytes

    def quantize_axis(axis: str) -> Column:
        low, high = (bound or 0 for bound in bounds[axis])
        normalized = (
            when(is_small_group, col(f"group_{axis}")).otherwise(col(axis)) - low
        ) / (high - low or 1)
        return coalesce(
            floor(normalized * ((1 << COORDINATE_BITS) - 2)) + 1, lit(0)
        ).alias(axis)

    tiebreaker = shiftrightunsigned(
        when(is_small_group, col("content")).otherwise(col("ticket")), 64 - TIE_BITS
    )
    sort_key = when(is_small_group, col("turn")).otherwise(col("ticket"))
    return df.join(group_stats_df, "content").select(
        "given",
        "size",
        tiebreaker.alias("tie"),
        sort_key.alias("turn"),
        *map(quantize_axis, axes),
    )


def _route_points(
    points_df: DataFrame, tree: list[dict], axes: Sequence[str]
) -> DataFrame:
    """Add each point's leaf `node`. The tree is a single literal, so the query plan does not grow with it."""

    def descend(node: Column, splits: Column) -> Column:
        return 2 * node + (
            _split_key(axes, get(splits.axes, node)) >= get(splits.cuts, node)
        ).cast("int")

    levels = from_json(
        lit(json.dumps(tree)), "array<struct<axes: array<int>, cuts: array<long>>>"
    )
    return points_df.withColumn("node", aggregate(levels, lit(0), descend))


def _split_key(axes: Sequence[str], axis: Column) -> Column:
    return shiftleft(get(array(*axes), axis), TIE_BITS) + col("tie")


def _split_level(
    points_df: DataFrame,
    nodes: list[_ShardNode],
    axes: Sequence[str],
    shard_bytes: float,
) -> tuple[dict, list[_ShardNode]]:
    """Return each node's split axis and threshold, and the next level, where node n has children 2n and 2n + 1.

    Each split targets a global byte offset, so errors do not accumulate across levels.
    """
    split_axes = [0] * len(nodes)
    searches = [_SplitSearch() for _ in nodes]
    for row in (
        points_df.groupBy("node")
        .agg(F.sum("size").alias("weight"), *_axis_bounds(axes))
        .collect()
    ):
        node = nodes[row.node]
        if node.shards > 1:
            axis = max(axes, key=lambda name: row[name][1] - row[name][0])
            low, high = row[axis]
            target_offset = min(
                max(
                    round((node.first + _left_shard_count(node)) * shard_bytes)
                    - node.before,
                    0,
                ),
                row.weight - 1,
            )
            split_axes[row.node] = axes.index(axis)
            searches[row.node] = _SplitSearch(
                low << TIE_BITS, (high + 1 << TIE_BITS) - 1, row.weight, target_offset
            )

    points_df = points_df.withColumn(
        "key", _split_key(axes, _lookup_by_node(split_axes).cast("int"))
    )
    while any(search.low < search.high for search in searches):
        _narrow_searches(points_df, searches)

    thresholds, children = [], []
    for node, search in zip(nodes, searches):
        goes_left = 2 * search.wanted > search.weight
        left_shards = _left_shard_count(node)
        thresholds.append(search.low + goes_left)
        children.append(_ShardNode(node.first, left_shards, node.before))
        left_bytes = search.passed + goes_left * search.weight
        children.append(
            _ShardNode(
                node.first + left_shards,
                node.shards - left_shards,
                node.before + left_bytes,
            )
        )
    return {"axes": split_axes, "cuts": thresholds}, children


def _narrow_searches(points_df: DataFrame, searches: list[_SplitSearch]) -> None:
    """Narrow each search in place to the histogram bin that contains its split point."""
    low = _lookup_by_node([search.low for search in searches])
    high = _lookup_by_node([search.high for search in searches])
    bin_width = _lookup_by_node(
        [(search.high - search.low) // HISTOGRAM_BINS + 1 for search in searches]
    )
    # Out-of-range points go to one bin with null weight. A filter would make Spark route each point several times.
    in_range = col("key").between(low, high)
    weight = F.sum(when(in_range, col("size"))).alias("weight")
    histogram_df = (
        points_df.groupBy(
            "node",
            when(in_range, call_function("div", col("key") - low, bin_width)).alias(
                "bin"
            ),
        )
        .agg(weight, F.min("key").alias("low"), F.max("key").alias("high"))
        .withColumn(
            "passed",
            F.sum("weight").over(Window.partitionBy("node").orderBy("bin"))
            - col("weight"),
        )
        .withColumn(
            "wanted",
            _lookup_by_node([search.wanted for search in searches]) - col("passed"),
        )
    )
    for row in histogram_df.where("wanted >= 0 AND wanted < weight").collect():
        preceding_bytes = searches[row.node].passed + row.passed
        searches[row.node] = _SplitSearch(
            row.low, row.high, row.weight, row.wanted, preceding_bytes
        )


def _with_slots(points_df: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows by hash bucket, so that no task has to sort an entire shard."""
    n_buckets = math.ceil(
        BUCKETS_PER_TASK
        * int(points_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        / shards
    )
    points_df = points_df.select(
        "given", "size", "shard", "turn", pmod("turn", lit(n_buckets)).alias("lane")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    # Safe to broadcast: one row per shard and bucket, regardless of the number of documents.
    offsets_df = (
        points_df.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", bucket_offset.alias("before"))
    )
    slot = (
        col("before")
        + row_number().over(Window.partitionBy("shard", "lane").orderBy("turn"))
        - 1
    )
    numbered_df = points_df.join(
        broadcast(offsets_df), ["shard", "lane"], "left"
    ).withColumn("slot", slot)
    return flatten_structs(
        numbered_df.select("given", struct("size", "shard", "slot").alias("added"))
    )


def _left_shard_count(node: _ShardNode) -> int:
    return (node.shards + 1) // 2


def _lookup_by_node(values: list[int]) -> Column:
    """Look up `values[node]` for each row. The JSON is constant-folded into one array literal for any node count."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), col("node"))
