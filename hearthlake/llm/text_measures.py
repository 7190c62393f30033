"""Text metrics for the quality rules. Each function takes a chunk of texts and returns one value per text."""

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from hearthlake.llm.arrays import (
    Spans,
    strings_to_buffers,
    is_ascii_whitespace,
    dictionary_encode,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
    extract_substrings,
    sum_per_list,
)
from hearthlake.llm.token_lookup import TwoTierEncoder
from hearthlake.llm.vocabularies import find_non_ascii_characters

SYMBOLS = b"#*$%&|<>"
_IS_SYMBOL = bytes(byte in SYMBOLS for byte in range(256))

# Supported Unicode scripts. Letters in any other script are classified as OTHER_SCRIPT.
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Hiragana",
    "Katakana",
    "Han",
)
OTHER_SCRIPT = "Other"
_LETTER = regex.compile(
    r"(?=\p{L})(?:" + "".join(rf"(\p{{Script={name}}})|" for name in SCRIPTS) + "(.))"
)

# Window size in tokens. Entropy is computed per window so that it does not grow with text length.
ENTROPY_WINDOW = 128


def compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = strings_to_buffers(texts)
    in_word = ~is_ascii_whitespace(data)
    words = runs(in_word, offsets)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_list(words.ends - words.starts, words.offsets)
        - _count_nonzero_per_text(data >> 6 == 0b10, offsets),
        "n_symbols": _count_nonzero_per_text(
            np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool), offsets
        ),
        "n_dup_lines": _count_duplicate_lines(data, offsets, words),
        "n_repeat_words": _count_repeated_words(data, words),
    }


def compute_fertility_metrics(
    texts: pa.Array, main: TwoTierEncoder, fallback: TwoTierEncoder
) -> dict[str, np.ndarray]:
    """Compute characters per token and token entropy with `main`, and the byte-fallback share with `fallback`.

    Byte tokens for line breaks and tabs carry no quality signal, so they are not counted as fallbacks.
    """
    data, offsets = strings_to_buffers(texts)
    char_counts = np.diff(offsets) - _count_nonzero_per_text(data >> 6 == 0b10, offsets)
    ids, id_offsets = main.encode(texts)
    piece_ids, piece_offsets = fallback.encode(texts)
    fallback_bytes = fallback.vocabulary.fallback_bytes
    is_fallback = (fallback_bytes >= 0) & ~is_ascii_whitespace(
        fallback_bytes.astype(np.uint8)
    )
    return {
        "script": detect_dominant_scripts(data, offsets),
        "chars_per_token": char_counts / np.maximum(np.diff(id_offsets), 1),
        "byte_fallback_share": _count_nonzero_per_text(
            is_fallback[piece_ids], piece_offsets
        )
        / np.maximum(np.diff(piece_offsets), 1),
        "token_entropy": token_entropy(ids, id_offsets),
    }


def token_entropy(
    ids: np.ndarray, offsets: np.ndarray, window: int = ENTROPY_WINDOW
) -> np.ndarray:
    """Return each text's mean Shannon entropy per window, scaled from 0 (one repeated token) to 1 (all distinct).

    Windows are consecutive, and the last is aligned to the end of the text. A short text forms a single window.
    """
    lengths = np.diff(offsets)
    window_counts = -(-lengths // window)
    text_indices = parent_indices(lengths_to_offsets(window_counts))
    sizes = np.minimum(lengths, window)[text_indices]
    starts = np.minimum(
        offsets[text_indices]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * window,
        offsets[text_indices + 1] - sizes,
    )
    padding = np.iinfo(ids.dtype).max - np.arange(window, dtype=ids.dtype)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([ids, padding]), window
    )[starts]
    is_partial = sizes < window
    windows[is_partial] = np.where(
        np.arange(window) < sizes[is_partial, None], windows[is_partial], padding
    )
    windows.sort(axis=1)

    repeats = runs(
        (windows[:, 1:] == windows[:, :-1]).ravel(),
        np.arange(len(windows) + 1) * (window - 1),
    )
    frequency = repeats.ends - repeats.starts + 1
    redundancy = sum_per_list(
        frequency * np.log2(frequency), repeats.offsets, np.float64
    ) / (sizes * np.log2(np.maximum(sizes, 2)))
    return sum_per_list(
        1 - redundancy, lengths_to_offsets(window_counts), np.float64
    ) / np.maximum(window_counts, 1)


def detect_dominant_scripts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's most common script. Ties, including texts without letters, go to the first one listed."""
    names = np.array([*SCRIPTS, OTHER_SCRIPT])
    positions, _, code_points = find_non_ascii_characters(data)
    codes, unique_code_points = pd.factorize(code_points)
    matches = [
        _LETTER.match(chr(code_point)) for code_point in unique_code_points.tolist()
    ]
    script_ids = np.array(
        [match.lastindex - 1 if match else -1 for match in matches], np.int64
    )[codes]
    flat_indices = (
        parent_indices(np.searchsorted(positions, offsets)) * len(names) + script_ids
    )[script_ids >= 0]
    script_counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * len(names)
    ).reshape(-1, len(names))
    script_counts[:, 0] += sum_per_list(
        (data | 0x20) - np.uint8(ord("a")) < 26, offsets
    )
    return names[script_counts.argmax(axis=1)]


def _count_nonzero_per_text(sparse_mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(sparse_mask), offsets))


def _count_duplicate_lines(
    data: np.ndarray, offsets: np.ndarray, words: Spans
) -> np.ndarray:
    lines = runs(data != ord("\n"), offsets)
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    line_ids, unique_lines = dictionary_encode(
        extract_substrings(data, lines.starts, lines.ends)
    )
    is_duplicate = pd.Index(
        parent_indices(lines.offsets) * len(unique_lines) + line_ids
    ).duplicated()
    return sum_per_list(is_duplicate & has_word, lines.offsets)


def _count_repeated_words(data: np.ndarray, words: Spans) -> np.ndarray:
    """Count the words covered by a trigram that occurs more than once in the same text."""
    word_ids, unique_words = dictionary_encode(
        extract_substrings(data, words.starts, words.ends)
    )
    text_indices = parent_indices(words.offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids, unique_bigrams = pd.factorize(
        word_ids[starts] * len(unique_words) + word_ids[starts + 1]
    )
    trigram_keys = (text_indices[starts] * len(unique_bigrams) + bigram_ids) * len(
        unique_words
    ) + word_ids[starts + 2]
    repeat_starts = starts[pd.Series(trigram_keys).duplicated(keep=False).to_numpy()]
    covered = np.zeros(len(word_ids), bool)
    covered[repeat_starts] = covered[repeat_starts + 1] = covered[repeat_starts + 2] = (
        True
    )
    return _count_nonzero_per_text(covered, words.offsets)
