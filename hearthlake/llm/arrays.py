"""NumPy helpers for processing batches of text within a Spark task.

Nested lists use Arrow's flat layout: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Text is processed in chunks of about this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def sum_per_list(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def min_per_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the minimum value for each group ID."""
    minimums = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the offsets of the lists that begin wherever `is_run_start` is true."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def iter_chunks(offsets: np.ndarray, chunk_size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole lists with at most `chunk_size` values in total. A longer list gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def strings_to_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap data and offset buffers in an Arrow array. This is the zero-copy inverse of `strings_to_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte spans as strings. The spans must be sorted and non-overlapping."""
    boundaries = np.zeros(2 * len(starts) + 1, np.int64)
    boundaries[1::2], boundaries[2::2] = starts, ends
    return buffers_to_strings(data, boundaries).take(np.arange(1, len(boundaries), 2))


def dictionary_encode(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each string's dictionary index and the dictionary of distinct strings."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def sliding_64bit_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a sliding view of the eight bytes at each position as one 64-bit value, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1, dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one more element."""
    return mix64(hashes * GOLDEN_RATIO_64 + next_values)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a deterministic, platform-independent 64-bit hash of each byte span."""
    blocks = sliding_64bit_view(data)
    lengths = ends - starts
    masks = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[positions] & masks[np.minimum(remaining_bytes, 8)])
            + remaining_bytes.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_span_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_span_indices] - 1) >> 3
    byte_offsets = (
        concat_ranges(np.ones(len(long_span_indices), np.int64), tail_block_counts) << 3
    )
    tail_hashes = hash_blocks(
        np.repeat(starts[long_span_indices], tail_block_counts) + byte_offsets,
        np.repeat(lengths[long_span_indices], tail_block_counts) - byte_offsets,
    )
    hashes[long_span_indices] += sum_per_list(
        tail_hashes, lengths_to_offsets(tail_block_counts), np.uint64
    )
    return hashes


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space and the control characters from tab to carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


class Spans(NamedTuple):
    """Spans in a flat byte buffer, with offsets that group them by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values within each list."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )
