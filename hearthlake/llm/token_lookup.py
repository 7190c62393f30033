"""Partition-local tokenization using a two-tier lookup.

Tier one is a compact broadcast hash table of frequent pre-tokens. Misses fall through to tier two, a
cache in each Python worker, and only cache misses are encoded. Pre-tokens are never shuffled, and the
tiers affect only performance: the ids match those of the tokenizer library.
"""

import struct
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hearthlake.llm.arrays import (
    strings_to_buffers,
    hash_spans,
    dictionary_encode,
    lengths_to_offsets,
    iter_chunks,
    concat_ranges,
    sum_per_list,
)
from hearthlake.llm.documents import sanitize_text
from hearthlake.llm.vocabularies import VocabularyFile, load_vocabulary
from hearthlake.llm.workers import (
    mark_worker_active,
    ship_library_to_executors,
    worker_cache,
)

ID_TYPE = np.dtype("<u4")

# Longer pre-tokens are not stored in either tier. With the entry limits below, this bounds the size of both.
MAX_ENTRY_BYTES = 32
TABLE_ENTRIES = 1 << 18
CACHE_ENTRIES = 1 << 19

# Sample size for finding frequent pre-tokens: text chunks per partition, and number of partitions.
SAMPLED_CHUNKS = 8
SAMPLED_PARTITIONS = 4


class PreTokenTable:
    """An open-addressing hash table mapping pre-tokens to token counts and ids, backed by flat arrays."""

    def __init__(self, encoded: dict[bytes, bytes]):
        self.keys = pa.array(list(encoded), pa.large_binary())
        self.ids, self.lengths = _unpack_ids(list(encoded.values()))
        self.starts = lengths_to_offsets(self.lengths)
        self.slots = np.full(4 << len(encoded).bit_length(), -1, np.int32)
        pending = np.arange(len(encoded))
        slot = self._home(self.keys)
        while len(pending):
            is_free = self.slots[slot] < 0
            self.slots[slot[is_free]] = pending[is_free]
            collided = self.slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(self.slots)

    def find(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's entry index, or -1 if absent. Full keys are compared, not just hashes."""
        entry_indices = np.full(len(pre_tokens), -1)
        pending = np.arange(len(pre_tokens))
        slot = self._home(pre_tokens)
        while len(pending):
            is_occupied = self.slots[slot] >= 0
            pending = pending[is_occupied]
            slot = slot[is_occupied]
            is_match = pc.equal(
                self.keys.take(self.slots[slot]), pre_tokens.take(pending)
            ).to_numpy(zero_copy_only=False)
            entry_indices[pending[is_match]] = self.slots[slot[is_match]]
            pending = pending[~is_match]
            slot = (slot[~is_match] + 1) % len(self.slots)
        return entry_indices

    def _home(self, pre_tokens: pa.Array) -> np.ndarray:
        data, offsets = strings_to_buffers(pre_tokens)
        return hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64) & (
            len(self.slots) - 1
        )


class TwoTierEncoder:
    """A per-worker text encoder backed by the broadcast table and a local cache."""

    def __init__(
        self,
        file: VocabularyFile,
        table: PreTokenTable,
        cache_entries: int = CACHE_ENTRIES,
    ):
        self.vocabulary = load_vocabulary(file)
        self._table = table
        # Generational cache: old entries are evicted unless they are accessed before the young generation fills.
        self._young: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        self._generation = cache_entries // 2

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pre_tokens, offsets = self.vocabulary.cut(texts)
        indices, unique_pre_tokens = dictionary_encode(pre_tokens)
        _, _, lengths = self._look_up(unique_pre_tokens)
        return sum_per_list(lengths[indices], offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and their per-text offsets."""
        pre_tokens, offsets = self.vocabulary.cut(texts)
        indices, unique_pre_tokens = dictionary_encode(pre_tokens)
        miss_ids, starts, lengths = self._look_up(unique_pre_tokens)
        lengths = lengths[indices]
        ids = np.concatenate([self._table.ids, miss_ids])
        return ids[concat_ranges(starts[indices], lengths)], lengths_to_offsets(
            sum_per_list(lengths, offsets)
        )

    def _look_up(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ids for table misses, and each pre-token's start and length in concat(table ids, miss ids)."""
        mark_worker_active()
        entries = self._table.find(pre_tokens)
        is_miss = entries < 0
        miss_ids, miss_lengths = _unpack_ids(
            self._through_cache(pre_tokens.filter(is_miss).to_pandas().tolist())
        )
        starts, lengths = np.empty((2, len(entries)), np.int64)
        starts[~is_miss], lengths[~is_miss] = (
            self._table.starts[entries[~is_miss]],
            self._table.lengths[entries[~is_miss]],
        )
        starts[is_miss], lengths[is_miss] = (
            len(self._table.ids) + lengths_to_offsets(miss_lengths)[:-1],
            miss_lengths,
        )
        return miss_ids, starts, lengths

    def _through_cache(self, pre_tokens: list[bytes]) -> list[bytes]:
        encoded = list(map(self._young.get, pre_tokens))
        for index, pre_token in enumerate(pre_tokens):
            if encoded[index] is None:
                encoded[index] = self._old.get(pre_token) or _pack_ids(
                    self.vocabulary.encode(pre_token)
                )
                if len(self._young) >= self._generation:
                    self._young, self._old = {}, self._young
                if len(pre_token) <= MAX_ENTRY_BYTES:
                    self._young[pre_token] = encoded[index]
        return encoded


# Each worker retains the encoders of its most recent jobs so that their caches are reused across tasks.
_MAX_CACHED_ENCODERS = 2


@dataclass(frozen=True)
class SharedEncoder:
    """A broadcast tokenizer and lookup table. Tasks call `local` to get their worker's encoder."""

    name: str
    broadcast: Broadcast

    @classmethod
    def for_corpus(
        cls, docs: DataFrame, tokenizer: str, table_entries: int = TABLE_ENTRIES
    ) -> "SharedEncoder":
        """Build and broadcast a table of up to `table_entries` frequent pre-tokens from a bounded sample of texts."""
        ship_library_to_executors(docs.sparkSession)
        file = VocabularyFile.read(tokenizer)
        samples_df = docs.select(sanitize_text()).mapInArrow(
            lambda batches: _sample_frequent_pre_tokens(batches, file, table_entries),
            "entries binary",
        )
        counts, encoded = Counter(), {}
        for row in samples_df.take(SAMPLED_PARTITIONS):
            pre_tokens, frequencies, ids = (
                pa.ipc.open_stream(row.entries).read_all().to_pydict().values()
            )
            counts.update(dict(zip(pre_tokens, frequencies)))
            encoded.update(zip(pre_tokens, ids))
        table = PreTokenTable(
            {
                pre_token: encoded[pre_token]
                for pre_token, _ in counts.most_common(table_entries)
            }
        )
        return cls(
            uuid.uuid4().hex, docs.sparkSession.sparkContext.broadcast((file, table))
        )

    def local(self) -> TwoTierEncoder:
        mark_worker_active()
        encoder = worker_cache.get(self.name) or TwoTierEncoder(*self.broadcast.value)
        worker_cache[self.name] = encoder
        for name in list(worker_cache)[:-_MAX_CACHED_ENCODERS]:
            worker_cache.pop(name, None)
        return encoder


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch into chunks without splitting any individual text."""
    return (texts[chunk] for chunk in iter_chunks(strings_to_buffers(texts)[1]))


def _sample_frequent_pre_tokens(
    batches: Iterator[pa.RecordBatch], file: VocabularyFile, max_entries: int
):
    """Yield one row holding the most frequent pre-tokens in a partition's first chunks, with their counts and ids."""
    vocabulary = load_vocabulary(file)
    chunks = chain.from_iterable(iter_text_chunks(batch.column(0)) for batch in batches)
    chunk_counts = [
        vocabulary.cut(chunk)[0].value_counts()
        for chunk in islice(chunks, SAMPLED_CHUNKS)
    ]
    if not chunk_counts:
        return
    entries = pa.Table.from_struct_array(pa.concat_arrays(chunk_counts))
    entries = entries.group_by("values", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    is_eligible = (pc.field("counts_sum") > 1) & (
        pc.binary_length(pc.field("values")) <= MAX_ENTRY_BYTES
    )
    entries = entries.filter(is_eligible).sort_by([("counts_sum", "descending")])[
        :max_entries
    ]
    ids = [
        _pack_ids(vocabulary.encode(pre_token))
        for pre_token in entries["values"].to_pylist()
    ]
    entries = entries.select(["values", "counts_sum"]).append_column(
        "ids", pa.array(ids, pa.binary())
    )
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, entries.schema) as writer:
        writer.write_table(entries)
    yield pa.record_batch({"entries": [stream.getvalue().to_pybytes()]})


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
    return np.frombuffer(b"".join(encoded), ID_TYPE), sizes // ID_TYPE.itemsize
