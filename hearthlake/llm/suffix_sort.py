"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for one partition of a suffix array.

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort to a shallow depth. Groups
that are still tied share long prefixes, which blind tries skip to avoid repeated comparisons.
Each step is vectorized across all unresolved groups.
"""

from typing import NamedTuple

import numpy as np

from hearthlake.llm.arrays import (
    sliding_64bit_view,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    sum_per_list,
)

SHALLOW_DEPTH = 16

# Suffixes are compared eight bytes at a time.
_WORD_BYTES = 8
_BYTE_PLACE_VALUES = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


class _Groups(NamedTuple):
    """Ranges of the suffix array whose suffixes are known to share their first `depth` bytes."""

    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def where(self, condition: np.ndarray) -> "_Groups":
        return _Groups(*(values[condition] for values in self))

    @classmethod
    def joined(cls, parts: list["_Groups"]) -> "_Groups":
        return cls(*map(np.concatenate, zip(*parts)))


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. Each must be at least `depth` bytes long.

    Returns the sorted start offsets and a mask of the suffixes whose first `depth` bytes equal the previous one's.
    """
    words = sliding_64bit_view(data, ">u8").astype(np.uint64)
    prefix_bytes = min(depth, 2)
    bucket_keys = (words[starts] >> np.uint64(64 - 8 * prefix_bytes)).astype(np.uint16)
    order = np.argsort(bucket_keys, kind="stable")
    suffixes = starts[order]
    bucket_bounds = run_offsets(run_start_mask(bucket_keys[order]))
    buckets = _Groups(
        bucket_bounds[:-1],
        np.diff(bucket_bounds),
        np.full(len(bucket_bounds) - 1, prefix_bytes),
    )
    deep_groups = _multikey_quicksort(
        words, suffixes, buckets, min(SHALLOW_DEPTH, depth - _WORD_BYTES + 1)
    )
    equal_groups = _blind_trie_sort(words, suffixes, deep_groups, depth)
    equals_previous = np.zeros(len(suffixes), bool)
    equals_previous[concat_ranges(equal_groups.first + 1, equal_groups.size - 1)] = True
    return suffixes, equals_previous


def _multikey_quicksort(
    words: np.ndarray, suffixes: np.ndarray, groups: _Groups, shallow_depth: int
) -> _Groups:
    """Three-way partition each group around a pivot, advancing the equal partition to its next word."""
    rng, deep_groups = np.random.default_rng(0), []
    while True:
        groups = groups.where(groups.size > 1)
        deep_groups.append(groups.where(groups.depth >= shallow_depth))
        first, size, depth = groups.where(groups.depth < shallow_depth)
        if not len(first):
            return _Groups.joined(deep_groups)
        members = suffixes[concat_ranges(first, size)]
        offsets = lengths_to_offsets(size)
        keys = words[members + np.repeat(depth, size)]
        a, b, c = keys[offsets[:-1] + (rng.random((3, 1)) * size).astype(np.int64)]
        pivot = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), size
        )
        parts = []
        for mask, depth_increment in (
            (keys < pivot, 0),
            (keys == pivot, _WORD_BYTES),
            (keys > pivot, 0),
        ):
            parts.append(
                _Groups(first, sum_per_list(mask, offsets), depth + depth_increment)
            )
            suffixes[concat_ranges(first, parts[-1].size)] = members.compress(mask)
            first = first + parts[-1].size
        groups = _Groups.joined(parts)


def _blind_trie_sort(
    words: np.ndarray, suffixes: np.ndarray, nodes: _Groups, max_depth: int
) -> _Groups:
    """Build a blind trie for each group, level by level, and sort the suffixes in place into leaf order.

    A node stores no text, only the position at which its suffixes first differ, and has a child for each byte
    found there. Returns the leaves whose suffixes are equal up to `max_depth`.
    """
    equal_groups = []
    while True:
        nodes = nodes.where(nodes.size > 1)
        equal_groups.append(nodes.where(nodes.depth >= max_depth))
        first, size, depth = nodes.where(nodes.depth < max_depth)
        if not len(first):
            return _Groups.joined(equal_groups)
        positions = concat_ranges(first, size)
        offsets = lengths_to_offsets(size)
        members = suffixes[positions]
        node_ids = parent_indices(offsets)
        keys = words[members + depth[node_ids]]
        diff_bits = np.bitwise_or.reduceat(
            keys ^ keys[offsets[:-1]][node_ids], offsets[:-1]
        )
        common_bytes = _WORD_BYTES - np.searchsorted(
            _BYTE_PLACE_VALUES, diff_bits, "right"
        )
        is_branching = (common_bytes < _WORD_BYTES) & (depth + common_bytes < max_depth)
        shift = (8 * np.maximum(_WORD_BYTES - 1 - common_bytes, 0)).astype(np.uint64)
        child_keys = (
            node_ids << 8
            | (keys >> shift[node_ids]).astype(np.uint8) * is_branching[node_ids]
        )
        order = np.argsort(child_keys, kind="stable")
        suffixes[positions] = members[order]
        child_bounds = run_offsets(run_start_mask(child_keys[order]))
        nodes = _Groups(
            positions[child_bounds[:-1]],
            np.diff(child_bounds),
            (depth + common_bytes + is_branching)[node_ids[child_bounds[:-1]]],
        )
