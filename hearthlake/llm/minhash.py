"""Shingling, MinHash signatures, and per-task pair matching within a tile of merged posting lists."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa

from hearthlake.llm.arrays import (
    GOLDEN_RATIO_64,
    ascii_lower,
    extend_hashes,
    run_start_mask,
    strings_to_buffers,
    hash_spans,
    is_ascii_whitespace,
    mix64,
    dictionary_encode,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    runs,
    sum_per_list,
)

DIGEST_BYTES = 16
_SHINGLES_PER_STEP = 2048
_COORDINATES_PER_STEP = 64


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    `miss_chance` bounds the false negative probability for a pair exactly at that threshold.
    The probability is far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 256
        ):
            raise ValueError(
                "shingles need a word, the percentage lies in 1 to 100, and coordinates in 1 to 256"
            )
        if self.needed < 1:
            raise ValueError(
                "too few coordinates to find such dissimilar pairs that surely"
            )

    @cached_property
    def needed(self) -> int:
        """The match threshold: the minimum number of signature coordinates on which a pair must collide."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        for chunk in iter_chunks(strings_to_buffers(texts)[1]):
            data, offsets = strings_to_buffers(texts[chunk])
            words = runs(~is_ascii_whitespace(data), offsets)
            ngram_hashes = [hash_spans(ascii_lower(data), words.starts, words.ends)]
            for length in range(1, self.shingle_words):
                ngram_hashes.append(
                    extend_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][length:])
                )
            for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
                extra_words = min(max(end - start, 1), self.shingle_words) - 1
                shingles = np.sort(ngram_hashes[extra_words][start : end - extra_words])
                yield shingles[run_start_mask(shingles)]

    def sketches(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the size, digest and signature of each text's shingle set, as flat arrays.

        Each coordinate ranks shingles by their high bits times an odd multiplier, and stores the minimum's low bits.
        """
        multipliers = (
            mix64(
                np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_RATIO_64
            ).astype(np.uint32)[:, None]
            | 1
        )

        def find_minima(shingles: np.ndarray) -> np.ndarray:
            if len(shingles) > _SHINGLES_PER_STEP:
                starts = range(0, len(shingles), _SHINGLES_PER_STEP)
                return find_minima(
                    np.unique(
                        [
                            find_minima(shingles[i : i + _SHINGLES_PER_STEP])
                            for i in starts
                        ]
                    )
                )
            return shingles[
                (
                    multipliers * ((shingles >> np.uint64(32)).astype(np.uint32) | 1)
                ).argmin(axis=1)
            ]

        sizes = np.zeros(len(texts), np.int64)
        digests = bytearray()
        signatures = np.zeros((len(texts), self.coordinates), np.uint32)
        for row, shingles in enumerate(self.shingle_sets(texts)):
            digests += hashlib.sha256(shingles).digest()[:DIGEST_BYTES]
            if len(shingles):
                sizes[row], signatures[row] = len(shingles), find_minima(shingles)
        return [sizes, np.frombuffer(digests, np.uint8), signatures.ravel()]

    def tokens(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each (coordinate, value) pair into a 64-bit token, returning one row per signature."""
        return np.arange(self.coordinates, dtype=np.uint64) << np.uint64(
            32
        ) | signatures.reshape(-1, self.coordinates)

    def prefixes(self, list_lengths: np.ndarray) -> np.ndarray:
        """Return each signature's coordinates with the shortest posting lists. Any match must collide on one."""
        return np.argsort(list_lengths, axis=1, kind="stable")[
            :, : self.coordinates - self.needed + 1
        ]

    def shortlist(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that reach the match threshold with another row."""
        is_candidate = np.zeros(len(tile), bool)
        for row, candidates in self._candidates(
            tile, dictionary_encode(tile["label"].combine_chunks())[0]
        ):
            is_candidate[row] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def confirm(self, tile: pa.Table) -> pa.Table:
        """Return edges between labels that span a tile's similar pairs. Connected rows are not compared again."""
        labels, label_values = dictionary_encode(tile["label"].combine_chunks())
        roots = labels.copy()
        sets = list(self.shingle_sets(tile["text"].combine_chunks()))
        sizes = np.array([len(shingles) for shingles in sets])
        for row, candidates in self._candidates(tile, roots):
            other_shingles = np.concatenate(
                [sets[candidate] for candidate in candidates]
            )
            is_shared = (
                sets[row].take(np.searchsorted(sets[row], other_shingles), mode="clip")
                == other_shingles
            )
            overlap = sum_per_list(is_shared, lengths_to_offsets(sizes[candidates]))
            is_similar = 100 * overlap >= self.percent * (
                sizes[row] + sizes[candidates] - overlap
            )
            roots[np.isin(roots, roots[candidates[is_similar]])] = roots[row]
        is_merged = roots != labels
        return pa.table(
            {
                "label": label_values.take(labels[is_merged]),
                "other": label_values.take(roots[is_merged]),
            }
        )

    def _candidates(
        self, tile: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row with the later rows that have a different label and reach the match threshold.

        A pair is compared only in the first group containing both. Rows that cannot reach the threshold exit early.
        """
        signatures = (
            strings_to_buffers(tile["signature"])[0]
            .view(np.uint32)
            .reshape(len(tile), -1)
        )
        sides = tile["side"].to_numpy()
        earlier_groups = tile["earlier"].combine_chunks()
        group_codes, distinct_groups = dictionary_encode(earlier_groups.flatten())
        offsets = lengths_to_offsets(earlier_groups.value_lengths().to_numpy())
        membership = np.zeros((len(distinct_groups), len(tile)), bool)
        membership[group_codes, parent_indices(offsets)] = True
        for row in range(len(tile) - 1):
            shares_earlier_group = membership[
                group_codes[offsets[row] : offsets[row + 1]]
            ].any(axis=0)
            candidates = np.flatnonzero(
                (labels != labels[row]) & (sides == -sides[row]) & ~shares_earlier_group
            )
            if not len(candidates := candidates[candidates > row]):
                continue
            mismatches = np.zeros(len(candidates), np.int64)
            for start in range(0, self.coordinates, _COORDINATES_PER_STEP):
                chunk = slice(start, start + _COORDINATES_PER_STEP)
                mismatches += (
                    signatures[candidates, chunk] != signatures[row, chunk]
                ).sum(axis=1)
                can_match = mismatches <= self.coordinates - self.needed
                candidates = candidates[can_match]
                mismatches = mismatches[can_match]
            if len(candidates):
                yield row, candidates
