"""Cluster near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Index documents by each (coordinate, value) pair and count the length of each posting list.
2. Apply prefix filtering: keep each document only in its shortest lists. Skipping the long lists caused by common
   passages is safe, as a pair at the match threshold shares a prefix token. Identical sets become one node.
3. Near duplicates co-occur in dozens of lists. Merge lists with the same first node into one candidate group
   (`bundle`), so that each node is shuffled to a few tasks instead of dozens.
4. Process each group in tiles of bounded size. A task counts collisions and verifies the pairs that reach the
   threshold against their full shingle sets. It emits only spanning edges, not every pair.
5. Overlapping tiles connect a large group's near duplicates in linear work. Nodes left in different
   components are then compared exhaustively, so tiling loses no matches.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    signum,
    struct,
    when,
    xxhash64,
)

from hearthlake.llm.arrays import buffers_to_strings, mix64, lengths_to_offsets
from hearthlake.llm.blocks import Block, Blocks, BlockSummary
from hearthlake.llm.components import connected_components
from hearthlake.llm.documents import doc_key, aggregate_for_skew_join, settled
from hearthlake.llm.minhash import DIGEST_BYTES, MinHash
from hearthlake.runtime.scratch import materialize

# Groups are split into parts of about this many nodes, or fewer for long documents. A tile has at most two parts.
PART_NODES = 512
PART_SHINGLES = 1 << 20

# Overestimating a posting list's length is safe: the list just sorts later, consistently for all its documents.
_SPARE_KEY_BITS = 8
_SKETCH = "n_shingles long, node binary, signature binary, tokens array<long>"


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each document's `n_shingles`, its cluster's `component_id`, and whether it is `kept`.

    Words are split on ASCII whitespace, with A to Z lowercased. A cluster is a connected component, identified by
    its minimum `doc_id`. A null or blank text has no shingles and forms its own cluster. A cluster's id is null
    only if all its ids are null. Duplicate input rows each produce an output row, and other columns are ignored.
    """

    def build_clusters() -> DataFrame:
        sketches = materialize(_build_sketches(docs, minhash), "sketches")
        members = _with_component_labels(
            sketches.where("n_shingles > 0"), _find_components(docs, sketches, minhash)
        )
        first_key = (
            F.min(struct(isnull("doc_key.doc_id"), "doc_key"))
            .getField("doc_key")
            .alias("first_key")
        )
        blank_docs = sketches.where("n_shingles = 0").selectExpr(
            "doc_key", "n_shingles", "doc_key AS first_key"
        )
        return blank_docs.union(
            members.join(
                aggregate_for_skew_join(members, "label", first_key), "label"
            ).select(*blank_docs.columns)
        ).selectExpr(
            "doc_key.doc_id",
            "n_shingles",
            "first_key.doc_id AS component_id",
            "doc_key.doc_id <=> first_key.doc_id AS kept",
            "doc_key",
            "first_key",
        )

    return settled(docs.sparkSession, "near-duplicates", build_clusters)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one unchanged row per cluster: one with the minimum id, even if several rows share that id."""
    representatives = (
        cluster_near_duplicates(docs, minhash)
        .where("doc_key = first_key")
        .select("doc_key")
    )
    keyed = docs.select(doc_key(), struct("*").alias("doc"))
    row_number = F.row_number().over(Window.partitionBy("doc_key").orderBy("doc_key"))
    return (
        keyed.withColumn("turn", row_number)
        .where("turn = 1")
        .join(representatives, "doc_key", "semi")
        .select("doc.*")
    )


def _build_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each document's shingle set digest (`node`) and the prefix `tokens` it shares with other documents."""

    def summarize(texts: pa.Array, _: pa.StructArray) -> BlockSummary:
        return BlockSummary(minhash.sketches(texts), len(texts) * minhash.coordinates)

    def get_posting_keys(block: Block) -> tuple[np.ndarray, None]:
        return mix64(minhash.tokens(block.arrays[2]).ravel()), None

    def with_prefixes(
        block: Block, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        sizes, digests, signatures = block.arrays
        tokens = minhash.tokens(signatures)
        list_lengths = lookup_counts(get_posting_keys(block)[0]).reshape(tokens.shape)
        prefixes = minhash.prefixes(list_lengths)
        shared = (np.take_along_axis(list_lengths, prefixes, 1) > 1) & (
            sizes[:, None] > 0
        )
        shared_tokens = np.take_along_axis(tokens, prefixes, 1)[shared].view(np.int64)
        has_shared = shared.any(axis=1)
        signatures = signatures.view(np.uint8).reshape(len(sizes), -1)
        signatures = buffers_to_strings(
            signatures[has_shared].ravel(),
            lengths_to_offsets(has_shared * signatures.shape[1]),
        )
        return block.result(
            n_shingles=sizes,
            node=buffers_to_strings(
                digests, np.arange(len(sizes) + 1) * DIGEST_BYTES
            ).cast(pa.binary()),
            signature=signatures.cast(pa.binary()),
            tokens=pa.ListArray.from_arrays(
                lengths_to_offsets(shared.sum(axis=1)).astype(np.int32), shared_tokens
            ),
        )

    blocks = Blocks.of(docs, doc_key(), summarize)
    sketches = blocks.join_counts(
        get_posting_keys, with_prefixes, blocks.schema_with(_SKETCH), _SPARE_KEY_BITS
    )
    return sketches.selectExpr("given AS doc_key", "added.*")


def _find_components(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    candidates = sketches.where("size(tokens) > 0").dropDuplicates(["node"])
    with_groups = candidates.select("doc_key", "node", "signature").join(
        _assign_candidate_groups(candidates), "node"
    )
    with_texts = (
        docs.select(doc_key(), "text").join(with_groups, "doc_key").drop("doc_key")
    )
    nodes = materialize(with_texts.dropDuplicates(["node"]), "nodes")
    members = nodes.select("node", "load", explode("bundles").alias("bundle"))
    members = members.join(
        aggregate_for_skew_join(
            members, "bundle", _parts(F.sum("load")).alias("parts")
        ),
        "bundle",
    )

    roots = connected_components(
        _find_similar_pairs(_build_overlapping_tiles(members), nodes, minhash)
    )
    unresolved = materialize(
        _build_unresolved_tiles(
            _with_component_labels(members.where("parts > 1"), roots)
        ),
        "tiles",
    )
    return (
        roots
        if unresolved.isEmpty()
        else connected_components(
            roots.union(_find_similar_pairs(unresolved, nodes, minhash))
        )
    )


def _assign_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Assign groups (`bundles`) to nodes that share a posting list. A group's id is its minimum node hash."""
    load = least(
        greatest(col("n_shingles"), lit(PART_SHINGLES // PART_NODES)),
        lit(PART_SHINGLES // 2),
    )
    postings = nodes.select(
        "node", load.alias("load"), explode("tokens").alias("token")
    )
    token_stats = aggregate_for_skew_join(
        postings,
        "token",
        count("*").alias("nodes"),
        F.min(xxhash64("node")).alias("bundle"),
    )
    shared_postings = postings.join(token_stats.where("nodes > 1"), "token")
    return shared_postings.groupBy("node", "load").agg(
        collect_set("bundle").alias("bundles")
    )


def _build_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Hash each node of a large group to up to two tiles. A small group forms a single tile."""
    tile_ids = array(
        *[pmod(xxhash64("node", "bundle", lit(salt)), "parts") for salt in range(2)]
    )
    tiled = members.withColumn("tile", explode(array_distinct(tile_ids)))
    return tiled.selectExpr("bundle", "tile", "0 AS side", "node", "node AS label")


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair every node outside a group's largest component with every other node in the group."""
    components = members.groupBy("bundle", "label").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "label")).getField("label").alias("largest")
    part_counts = _parts(F.sum("load") - F.max("load")).alias("outer"), _parts(
        F.max("load")
    ).alias("inner")
    unresolved = members.join(
        aggregate_for_skew_join(components, "bundle", largest, *part_counts).where(
            "outer > 0"
        ),
        "bundle",
    )

    in_largest = col("label") == col("largest")
    outer = col("outer")
    part = col("part")
    other = col("other")
    own_part = when(in_largest, outer + pmod(xxhash64("node"), "inner")).otherwise(
        pmod(xxhash64("node"), outer)
    )
    paired_parts = sequence(
        lit(0), outer + when(in_largest, 0).otherwise(col("inner")) - 1
    )
    tile = shiftleft(least(part, other), 32) + greatest(part, other)
    paired = unresolved.withColumn("part", own_part).withColumn(
        "other", explode(paired_parts)
    )
    return paired.select(
        "bundle",
        tile.alias("tile"),
        signum(part - other).cast("int").alias("side"),
        "node",
        "label",
    )


def _find_similar_pairs(
    tiles: DataFrame, nodes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges spanning similar pairs, joining text only for nodes with enough signature collisions."""
    earlier_groups = F.filter("bundles", lambda group_id: group_id < col("bundle"))
    with_signatures = (
        tiles.join(nodes.drop("text", "load"), "node")
        .withColumn("earlier", earlier_groups)
        .drop("bundles")
    )
    schema = with_signatures.schema.toNullable()
    candidates = with_signatures.groupBy("bundle", "tile").applyInArrow(
        lambda tile: minhash.shortlist(tile), schema
    )
    with_texts = candidates.join(nodes.select("node", "text"), "node").groupBy(
        "bundle", "tile"
    )
    edges = with_texts.applyInArrow(
        lambda tile: minhash.confirm(tile), "label binary, other binary"
    )
    return materialize(edges, "links")


def _with_component_labels(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("label", coalesce("root", "node"))
        .drop("root")
    )


def _parts(load: Column) -> Column:
    return ceil(load / PART_SHINGLES)
