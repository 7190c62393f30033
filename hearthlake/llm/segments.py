"""Split a block's suffixes into segments to be shuffled to the suffix array partitions.

A *window* is the first `length` bytes of a suffix. Its *anchor* (minimizer) is its lowest-hashing substring, so equal
windows have equal anchors, and adjacent windows usually share one. A run of windows sharing an anchor is a *segment*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hearthlake.llm.arrays import (
    GOLDEN_RATIO_64,
    buffers_to_strings,
    sliding_64bit_view,
    run_start_mask,
    hash_spans,
    min_per_group,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# A segment's windows must fit in a 32-bit mask, one bit per window.
MAX_WINDOWS = 32

_WINDOWS_PER_STEP = 1 << 15
_SEGMENTS_PER_STEP = 1 << 18


class Segments(NamedTuple):
    """Parallel arrays of each segment's start offset in the block, window count and partitioning hash."""

    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray

    @classmethod
    def joined(cls, parts: list["Segments"]) -> "Segments":
        empty = cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def at(self, indexer) -> "Segments":
        return Segments(*(values[indexer] for values in self))


class SegmentContents(NamedTuple):
    """The distinct `texts` of a batch of segments, and the `earliest` document ID containing each.

    `first` holds the segments in those documents, and `numbers` their indices into `texts`.
    `later` holds the duplicates in later documents.
    """

    texts: pa.Array
    earliest: np.ndarray
    first: Segments
    numbers: np.ndarray
    later: Segments


@dataclass(frozen=True)
class Windows:
    length: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length: long enough to make chance matches rare, short enough for many windows to share an anchor."""
        return max(
            2 * self.length // 5, self.length - MAX_WINDOWS + 1, min(self.length, 8)
        )

    @property
    def per_anchor(self) -> int:
        return self.length - self.anchor_bytes + 1

    def segments(
        self, data: np.ndarray, offsets: np.ndarray, skip_mask: np.ndarray
    ) -> Segments:
        """Return segments that cover every window exactly once, excluding texts flagged in `skip_mask`."""
        # A window is valid only if it does not cross a text boundary.
        is_valid_start = np.repeat(~skip_mask, np.diff(offsets))
        tail_lengths = np.minimum(np.diff(offsets), self.length - 1)
        is_valid_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
        parts = []
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_STEP):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_STEP + self.length - 1
            ]
            anchors = self._anchors(chunk)
            anchors[~is_valid_start[chunk_start : chunk_start + len(anchors)]] = -1
            run_bounds = run_offsets(run_start_mask(anchors))
            is_valid_run = anchors[run_bounds[:-1]] >= 0
            anchors = anchors[run_bounds[:-1][is_valid_run]]
            keys = hash_spans(chunk, anchors, anchors + self.anchor_bytes)
            parts.append(
                Segments(
                    chunk_start + run_bounds[:-1][is_valid_run],
                    np.diff(run_bounds)[is_valid_run],
                    keys,
                )
            )
        return Segments.joined(parts)

    def one_by_one(self, data: np.ndarray, segments: Segments) -> Segments:
        """Split segments into single-window segments, each keyed by a hash of the full window."""
        starts = concat_ranges(segments.start, segments.windows)
        return Segments(
            starts, np.ones_like(starts), hash_spans(data, starts, starts + self.length)
        )

    def contents(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        segments: Segments,
    ) -> Iterator[SegmentContents]:
        """Deduplicate segments by their bytes within bounded batches. `doc_ids` holds one ID per text."""
        width = self.length + MAX_WINDOWS
        padded = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, width)), width
        )
        for batch_start in range(0, len(segments.start), _SEGMENTS_PER_STEP):
            batch = segments.at(slice(batch_start, batch_start + _SEGMENTS_PER_STEP))
            sizes = batch.windows + self.length - 1
            segment_bytes = padded[batch.start][np.arange(width) < sizes[:, None]]
            codes, texts = dictionary_encode(
                buffers_to_strings(segment_bytes, lengths_to_offsets(sizes))
            )
            segment_doc_ids = doc_ids[
                np.searchsorted(offsets, batch.start, "right") - 1
            ]
            min_doc_ids = min_per_group(codes, segment_doc_ids, len(texts))
            is_duplicate = segment_doc_ids > min_doc_ids[codes]
            yield SegmentContents(
                texts,
                min_doc_ids,
                batch.at(~is_duplicate),
                codes[~is_duplicate],
                batch.at(is_duplicate),
            )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's leftmost position with the lowest 8-byte hash, using a sliding minimum by doubling."""
        n_positions = len(data) - self.anchor_bytes + 1
        position_mask = np.uint64((1 << 32) - 1)
        minima = (
            sliding_64bit_view(data)[:n_positions] * GOLDEN_RATIO_64 & ~position_mask
        ) | np.arange(n_positions, dtype=np.uint64)
        covered = 1
        while step := min(covered, self.per_anchor - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return (minima & position_mask).view(np.int64)
