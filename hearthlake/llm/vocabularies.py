"""Adapters for public tokenizers that separate pre-tokenization from the encoding of individual pre-tokens.

Tokens never cross a pre-token boundary, so a text's ids are the concatenated ids of its pre-tokens,
which can be looked up. Encoding itself is always delegated to the tokenizer library.
"""

import json
import os
import re
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthlake.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    concat_ranges,
    run_offsets,
)

BYTE_LEVEL_BPE = "byte_bpe_50k.json"
BYTE_FALLBACK_BPE = "piece_bpe_32k.model"

# Character classes that byte-level BPE splits between, and contractions that it treats as separate pre-tokens.
LETTER, DIGIT, SYMBOL, SPACE, UNKNOWN = range(5)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class VocabularyFile(NamedTuple):
    """The contents of a tokenizer file, shipped with the job so that executors need no local copy."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "VocabularyFile":
        """Read a tokenizer file. A bare file name is resolved against the TOKENIZER_DIR environment variable."""
        file = (
            Path(path)
            if os.path.dirname(path)
            else Path(os.environ.get("TOKENIZER_DIR", "."), path)
        )
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
            )
        return cls(file.suffix, file.read_bytes())


class JsonVocabulary:
    """A generic adapter for the `tokenizers` library. Split rules are unknown, so each text is one pre-token."""

    def __init__(self, content: bytes):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened pre-tokens and their per-text offsets."""
        return buffers_to_strings(*strings_to_buffers(texts)), np.arange(len(texts) + 1)

    def encode(self, pre_token: bytes) -> list[int]:
        return self.tokenizer.encode(pre_token.decode(), add_special_tokens=False).ids


class ByteLevelVocabulary(JsonVocabulary):
    """Byte-level BPE. A pre-token is a run of letters, digits or symbols with its leading space."""

    def __init__(self, content: bytes):
        super().__init__(content)
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self._special_ids = {
            token.content.encode(): token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() * 2
        # Byte-to-Unicode mapping: visible bytes map to themselves, and the rest to code points starting at 256.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        self._spelling = [
            chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
            for byte in range(256)
        ]
        self._tokenize = self.tokenizer.model.tokenize

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config.get("pre_tokenizer") or {}
        has_boundary_flags = any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        is_standard = (
            pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
        )
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and is_standard
            and not has_boundary_flags
        )

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = strings_to_buffers(texts)
        raw = bytearray(data)
        # Pre-tokens never cross a hard boundary: the start or end of a text, or of a special token within one.
        is_boundary = np.zeros(len(data) + 3, bool)
        is_boundary[offsets] = True
        matches = self._special.finditer(raw) if self._special else ()
        special_spans = [
            match.span()
            for match in matches
            if not is_boundary[match.start() + 1 : match.end()].any()
        ]
        is_boundary[np.array(special_spans, np.int64).ravel()] = True

        char_classes = np.frombuffer(raw.translate(self._ascii_kinds), np.uint8)
        char_starts, byte_lengths, code_points = find_non_ascii_characters(data)
        char_classes[concat_ranges(char_starts, byte_lengths)] = np.repeat(
            self._kinds_of(code_points), byte_lengths
        )
        is_start = is_boundary.copy()
        is_start[1 : len(data)] |= char_classes[1:] != char_classes[:-1]

        # Split the last character off each whitespace run. If it is a plain space, attach it to the next pre-token.
        is_space = char_classes == SPACE
        is_last_space = (is_space[:-1] > is_space[1:]) > is_boundary[1 : len(data)]
        is_start[: len(is_last_space)] |= is_last_space & (data[:-1] < 128)
        is_start[
            char_starts[
                np.searchsorted(
                    char_starts, np.flatnonzero(is_last_space & (data[:-1] >= 128))
                )
                - 1
            ]
        ] = True
        is_start[1 : len(data)] &= ~(is_last_space & (data[:-1] == ord(" ")))

        self._split_off_contractions(data, is_start, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        pre_token_offsets = run_offsets(is_start[: len(data)])
        return buffers_to_strings(data, pre_token_offsets), np.searchsorted(
            pre_token_offsets, offsets
        )

    def encode(self, pre_token: bytes) -> list[int]:
        if pre_token in self._special_ids:
            return [self._special_ids[pre_token]]
        return [
            token.id
            for token in self._tokenize(
                pre_token.decode("latin-1").translate(self._spelling)
            )
        ]

    @staticmethod
    def _split_off_contractions(
        data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        apostrophes = np.flatnonzero((data == ord("'")) & is_start[: len(data)])
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset in range(1, len(contraction)):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == contraction[offset]]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the library for new ones since its Unicode tables may differ from Python's."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[self._kinds[code_points] == UNKNOWN]
        ).tolist():
            examples = {LETTER: "a", DIGIT: "1", SYMBOL: "!", SPACE: "\t"}.items()
            self._kinds[code_point] = next(
                char_class
                for char_class, example in examples
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
        return self._kinds[code_points]


class SentencePieceVocabulary:
    """A SentencePiece model. A pre-token is a word with its leading spaces, provided no piece spans two words."""

    SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        ids = range(self._model.get_piece_size())
        encode = self._model.encode
        pieces = [self._model.id_to_piece(token_id) for token_id in ids]
        # The byte value of each byte-fallback id (used for out-of-vocabulary characters); -1 for other ids.
        self.fallback_bytes = np.array(
            [int(pieces[i][1:-1], 16) if self._model.is_byte(i) else -1 for i in ids]
        )
        spans_words = any(
            self.SPACE_MARK in piece.lstrip(self.SPACE_MARK) for piece in pieces
        )
        self._cuts = not spans_words and encode("a b") == encode("a") + encode("b")
        self._final_space = encode("a ")[len(encode("a")) :]

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens and their per-text offsets. Non-empty texts get the model's dummy prefix space."""
        texts = texts.cast(pa.large_string())
        data, offsets = strings_to_buffers(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_start = np.zeros(len(data) + 1, bool)
        if self._cuts:
            # A literal SPACE_MARK in the text counts as a space, and is detected by its last byte.
            after_space = (data[:-1] == ord(" ")) | (
                data[:-1] == self.SPACE_MARK.encode()[-1]
            )
            is_start[1 : len(data)] = (data[1:] == ord(" ")) > after_space
        is_start[offsets] = True
        pre_token_offsets = np.flatnonzero(is_start)
        return buffers_to_strings(data, pre_token_offsets), np.searchsorted(
            pre_token_offsets, offsets
        )

    def encode(self, pre_token: bytes) -> list[int]:
        return (
            self._final_space
            if pre_token == b" "
            else self._model.encode(pre_token[1:].decode())
        )


Vocabulary = JsonVocabulary | SentencePieceVocabulary


@lru_cache(maxsize=4)
def load_vocabulary(file: VocabularyFile) -> Vocabulary:
    if file.suffix == ".model":
        return SentencePieceVocabulary(file.content)
    vocabulary_cls = (
        ByteLevelVocabulary
        if ByteLevelVocabulary.suits(json.loads(file.content))
        else JsonVocabulary
    )
    return vocabulary_cls(file.content)


def find_non_ascii_characters(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, byte length and code point of each non-ASCII character in valid UTF-8."""
    positions = np.flatnonzero(data >= 0x80)
    non_ascii_bytes = data[positions]
    char_offsets = run_offsets(non_ascii_bytes >= 0xC0)
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return positions[char_offsets[:-1]], np.diff(char_offsets), code_points
