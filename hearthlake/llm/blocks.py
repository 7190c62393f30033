"""Block storage for documents, and corpus-wide counts of the keys in those blocks.

Some operators produce a key for nearly every word. With one Spark row per key, the shuffle would be many
times the size of the corpus, so each row here packs thousands of keys into compressed arrays.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, lit, posexplode
from pyspark.sql.types import ArrayType, StructType

from hearthlake.llm.arrays import (
    run_start_mask,
    strings_to_buffers,
    lengths_to_offsets,
    iter_chunks,
    run_offsets,
    sum_per_list,
)
from hearthlake.llm.workers import mark_worker_active, ship_library_to_executors
from hearthlake.runtime.scratch import materialize

BLOCK_BYTES = 8 << 20
KEYS_PER_PARTITION = 1 << 21
FAN_OUT = 1024

# Rows are megabytes in size and already compressed, so flush each Parquet row group after very few rows.
_BLOCK_FILES = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_KEY_ROWS = "receiver long, sender long, payload binary"
_COUNT_ROWS = "receiver long, first_key long, payload binary"


def compress_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Compress integer arrays by byte plane: the first bytes of all values together, then the second, and so on."""
    buffer = io.BytesIO()
    for array in arrays:
        buffer.write(array.dtype.char.encode() + len(array).to_bytes(4))
        for plane in (
            np.ascontiguousarray(array)
            .view(np.uint8)
            .reshape(len(array), array.itemsize)
            .T
        ):
            compressed = pa.compress(plane.tobytes(), "zstd") if plane.any() else b""
            buffer.write(len(compressed).to_bytes(4))
            buffer.write(compressed)
    return buffer.getvalue()


def unpacked(payload: bytes) -> list[np.ndarray]:
    buffer, arrays = io.BytesIO(payload), []
    while dtype_code := buffer.read(1):
        array = np.zeros(int.from_bytes(buffer.read(4)), dtype_code.decode())
        for plane in array.view(np.uint8).reshape(len(array), array.itemsize).T:
            if compressed := buffer.read(int.from_bytes(buffer.read(4))):
                plane[:] = np.frombuffer(
                    pa.decompress(compressed, len(array), "zstd"), np.uint8
                )
        arrays.append(array)
    return arrays


class BlockSummary(NamedTuple):
    """An operator's encoding of a block's texts, its estimated key count, and a weight to sum across blocks."""

    arrays: Sequence[np.ndarray]
    n_keys: int
    weight: int = 0


class Block(NamedTuple):
    """A batch of documents: their input structs (`given`), summary `arrays`, and boolean `marked` mask."""

    number: int
    given: pa.StructArray
    arrays: list[np.ndarray]
    marked: np.ndarray

    @classmethod
    def of(cls, row: pa.Table) -> "Block":
        mark_worker_active()
        given = row["given"][0].values
        marks = row["marks"][0].as_py() if "marks" in row.column_names else None
        marked = np.isin(np.arange(len(given)), marks or [])
        return cls(
            row["block"][0].as_py(), given, unpacked(row["arrays"][0].as_py()), marked
        )

    def result(self, **added) -> pa.Table:
        """Return one row per document, matching the schema from `Blocks.schema_with`."""
        return pa.table(
            {"given": self.given, "added": pa.record_batch(added).to_struct_array()}
        )


@dataclass(frozen=True)
class Blocks:
    """A materialized table of blocks. Each holds consecutive whole documents, so key skew cannot affect its size."""

    rows: DataFrame
    n_blocks: int
    n_keys: int
    weight: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        given: Column,
        summarize: Callable[[pa.Array, pa.StructArray], BlockSummary],
    ) -> "Blocks":
        """Split documents into blocks and materialize them.

        `summarize` receives a block's texts as bytes (empty for null texts) and their `given` structs.
        """
        ship_library_to_executors(docs.sparkSession)
        docs = docs.select(
            given.alias("given"), coalesce("text", lit("")).cast("binary").alias("text")
        )
        block_bytes = BLOCK_BYTES

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Use a prime stride between partitions so block IDs are evenly distributed under any modulus.
            block_ids = count(TaskContext.get().partitionId() * ((1 << 31) - 1))
            for batch in batches:
                for chunk in iter_chunks(
                    strings_to_buffers(batch["text"])[1], block_bytes
                ):
                    structs = batch["given"][chunk]
                    arrays, n_keys, weight = summarize(batch["text"][chunk], structs)
                    row = {
                        "block": [next(block_ids)],
                        "arrays": [compress_arrays(arrays)],
                        "n_keys": [n_keys],
                        "weight": [weight],
                    }
                    yield pa.record_batch(
                        row
                        | {
                            "given": pa.ListArray.from_arrays(
                                [0, len(structs)], structs
                            )
                        }
                    )

        schema = StructType.fromDDL(
            "block long, arrays binary, n_keys long, weight long"
        )
        schema = schema.add(
            "given", ArrayType(docs.schema["given"].dataType.toNullable())
        )
        blocks_df = materialize(
            docs.mapInArrow(split_into_blocks, schema), "blocks", _BLOCK_FILES
        )
        n_blocks, n_keys, weight = blocks_df.agg(
            F.count("*"), F.sum("n_keys"), F.sum("weight")
        ).first()
        return cls(
            blocks_df.select("block", "given", "arrays"),
            n_blocks,
            n_keys or 0,
            weight or 0,
        )

    def marking(self, select_docs: Callable[[DataFrame], DataFrame]) -> "Blocks":
        """Mark the documents that `select_docs` returns from rows of `block`, `position` and the `given` fields."""
        docs = self.rows.select("block", posexplode("given").alias("position", "given"))
        selected_docs = select_docs(docs.select("block", "position", "given.*"))
        marks = materialize(
            selected_docs.groupBy("block").agg(collect_list("position").alias("marks")),
            "marks",
        )
        return replace(self, rows=self.rows.join(marks, "block", "left"))

    def schema_with(self, added: str) -> StructType:
        """Return the per-document result schema, made up of the `given` and `added` structs."""
        given_type = self.rows.schema["given"].dataType.elementType
        return (
            StructType()
            .add("given", given_type)
            .add("added", StructType.fromDDL(added))
        )

    def join_counts(
        self,
        extract_keys: Callable[[Block], tuple[np.ndarray, np.ndarray | None]],
        build_result: Callable[[Block, Callable[[np.ndarray], np.ndarray]], pa.Table],
        schema: StructType | str,
        spare_bits: int,
    ) -> DataFrame:
        """Count keys across the corpus and join the counts back to each block.

        `extract_keys` returns a block's 64-bit hashes and a mask of those to count (None counts all).
        `build_result` produces a block's output rows, given a function that maps those same keys to their counts.

        Keys are pre-aggregated within each block, so hot keys do not skew the shuffle. They are truncated to
        `spare_bits` more bits than needed to enumerate them, for a collision rate of one in `2 ** spare_bits`.
        """
        partitioning = _Partitioning.of(self.n_keys, spare_bits)

        def emit_partial_counts(row: pa.Table) -> pa.Table:
            block = Block.of(row)
            keys, counted = extract_keys(block)
            return partitioning.deal(
                *_sum_counts_by_key(partitioning.shortened(keys), counted),
                block.number,
                level=1,
            )

        def join_block_counts(row: pa.Table, replies: pa.Table) -> pa.Table:
            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                return _decode_reply_counts(replies)[
                    _factorize_keys(partitioning.shortened(keys))[1]
                ]

            return build_result(Block.of(row), lookup_counts)

        by_block = self.rows.groupBy("block")
        replies = _count_keys_globally(
            by_block.applyInArrow(emit_partial_counts, _KEY_ROWS), partitioning, level=1
        )
        return by_block.cogroup(replies.groupBy("receiver")).applyInArrow(
            join_block_counts, schema
        )


@dataclass(frozen=True)
class _Partitioning:
    """Partitioning of the count table into `fan_out ** levels` hash ranges.

    Each sender routes its keys to at most `fan_out` receivers, which keeps rows large at any scale. If there are
    more partitions than that, receivers sum their counts and forward them, as in a tree aggregation.
    """

    key_bits: int
    levels: int
    fan_out: int

    @classmethod
    def of(cls, n_keys: int, spare_bits: int) -> "_Partitioning":
        n_partitions = n_keys // KEYS_PER_PARTITION + 1
        levels = next(levels for levels in count(1) if FAN_OUT**levels >= n_partitions)
        key_bits = min(max(n_keys.bit_length(), 28) + spare_bits, 62)
        return cls(key_bits, levels, math.ceil(n_partitions ** (1 / levels)))

    def shortened(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.key_bits)).view(np.int64)

    def deal(
        self, keys: np.ndarray, counts: np.ndarray, sender: int, level: int
    ) -> pa.Table:
        """Partition sorted distinct keys and their counts into one row per receiver at `level`."""
        receivers_per_range = self.fan_out ** (self.levels - level)
        range_width = (
            (1 << self.key_bits) // self.fan_out**self.levels + 1
        ) * receivers_per_range
        offsets = run_offsets(run_start_mask(keys // range_width))
        range_ids = keys[offsets[:-1]] // range_width
        payloads = [
            compress_arrays([np.diff(keys[start:end], prepend=0), counts[start:end]])
            for start, end in pairwise(offsets)
        ]
        addresses = {
            "receiver": range_ids * receivers_per_range + sender % receivers_per_range,
            "sender": np.full(len(range_ids), sender),
        }
        return pa.table(addresses | {"payload": pa.array(payloads, pa.binary())})


def _count_keys_globally(
    key_rows: DataFrame, partitioning: _Partitioning, level: int
) -> DataFrame:
    """Return one reply per row of keys, addressed to its sender, with the corpus-wide count of each key."""

    def count_and_reply(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return table.replies(table.counts)

    def forward_partial_counts(rows: pa.Table) -> pa.Table:
        table = _CountTable(rows)
        return partitioning.deal(
            table.keys, table.counts, rows["receiver"][0].as_py(), level + 1
        )

    def relay_global_counts(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _CountTable(rows).replies(_decode_reply_counts(replies))

    by_receiver = key_rows.groupBy("receiver")
    if level == partitioning.levels:
        return by_receiver.applyInArrow(count_and_reply, _COUNT_ROWS)
    replies = _count_keys_globally(
        by_receiver.applyInArrow(forward_partial_counts, _KEY_ROWS),
        partitioning,
        level + 1,
    )
    return by_receiver.cogroup(replies.groupBy("receiver")).applyInArrow(
        relay_global_counts, _COUNT_ROWS
    )


class _CountTable:
    """One receiver's distinct `keys` and summed `counts`, with an index back to its input rows."""

    def __init__(self, rows: pa.Table):
        key_deltas, counts = zip(*map(unpacked, rows["payload"].to_pylist()))
        self._addresses = {
            "receiver": rows["sender"],
            "first_key": [row[0] for row in key_deltas],
        }
        self._edges = lengths_to_offsets([len(row) for row in key_deltas])[1:-1]
        self.keys, self._entries = _factorize_keys(
            np.concatenate([row.cumsum() for row in key_deltas])
        )
        self.counts = np.bincount(self._entries, np.concatenate(counts)).astype(
            np.int64
        )

    def replies(self, counts: np.ndarray) -> pa.Table:
        payloads = [
            compress_arrays([counts[indices]])
            for indices in np.split(self._entries, self._edges)
        ]
        return pa.table(self._addresses | {"payload": payloads})


def _sum_counts_by_key(
    keys: np.ndarray, counted: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if counted is None or counted.all():
        return np.unique(keys, return_counts=True)
    sort_order = np.argsort(keys)
    is_first = run_start_mask(keys[sort_order])
    return keys[sort_order[is_first]], sum_per_list(
        counted[sort_order], run_offsets(is_first)
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each input key's index into them."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    is_first = run_start_mask(keys)
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[sort_order] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse_indices


def _decode_reply_counts(replies: pa.Table) -> np.ndarray:
    payloads = replies.sort_by("first_key")["payload"].to_pylist()
    return np.concatenate(
        [np.empty(0, np.int64), *(unpacked(payload)[0] for payload in payloads)]
    )
