import os
import struct
import zlib
from collections import defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hearthlake.llm import queries, workers
from hearthlake.llm.packing import pack_documents, build_sequences
from hearthlake.llm.token_counts import count_tokens
from hearthlake.llm.token_lookup import PreTokenTable, TwoTierEncoder
from hearthlake.llm.vocabularies import (
    BYTE_FALLBACK_BPE,
    BYTE_LEVEL_BPE,
    VocabularyFile,
)
from tests.llm.corpus import EDGE_CASE_ROWS, SMALL_EDGE_CASE_ROWS
from tests.support import to_multiset, physical_plan

TOKENIZERS = [BYTE_LEVEL_BPE, BYTE_FALLBACK_BPE, "word_bpe_49k.json"]
EDGE_CASE_STRINGS = [
    "a",
    "é",
    "1",
    "²",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x85",
    "\x1c",
    "'",
    "'s",
    "'re",
    "'ll",
    "l",
    "!",
]
EDGE_CASE_STRINGS += [
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "<s>",
    "▁",
    "ā",
    "字",
    "😀",
    "\0",
]


@cache
def library(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


@cache
def forgetful_encoder(name: str) -> TwoTierEncoder:
    return TwoTierEncoder(VocabularyFile.read(name), PreTokenTable({}), cache_entries=8)


def pack_token_ids(token_ids) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8"),
            max_size=12,
        ).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    token_ids, offsets = forgetful_encoder(name).encode(pa.array(texts))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library(name), texts))


def test_special_tokens_do_not_span_text_boundaries():
    texts = ["<|endof", "text|>", "it'", "s"]
    assert forgetful_encoder(BYTE_LEVEL_BPE).count(pa.array(texts)).tolist() == [
        len(library(BYTE_LEVEL_BPE)(t)) for t in texts
    ]


def test_pre_token_table_finds_only_stored_keys():
    keys = [f"key{i}".encode() for i in range(6000)]
    table = PreTokenTable({key: pack_token_ids([1]) for key in keys[:4000]})
    assert table.find(pa.array(keys, pa.large_binary())).tolist() == [
        *range(4000),
        *[-1] * 2000,
    ]


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(ValueError, match="neither"):
        VocabularyFile.read("ranks.tiktoken")


def test_corpus_token_counts_match_reference_without_shuffle(spark, corpus_dir, table):
    counts_df = queries.token_counts(spark, corpus_dir)
    expected_counts = [
        (doc_id, len(text.encode()), len(library(BYTE_LEVEL_BPE)(text)))
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 1024) for row in expected_counts
    )
    assert "Exchange" not in physical_plan(counts_df)


@pytest.mark.parametrize("name", TOKENIZERS)
def test_edge_case_token_counts_match_reference(documents, with_clashes, name):
    counts_df = count_tokens(
        with_clashes(documents(EDGE_CASE_ROWS)), name, limit=1
    ).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    expected_counts = [
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(counts_df) == to_multiset(
        (*row, row[2] > 1) for row in expected_counts
    )


def test_empty_input_returns_no_counts_or_sequences(documents):
    assert (
        count_tokens(documents([])).collect()
        == build_sequences(pack_documents(documents([]))).collect()
        == []
    )


def unpack_documents(pieces, window: int) -> list[tuple]:
    """Reassemble documents from packed pieces, asserting that the token stream is contiguous from position 0."""
    position, docs = 0, []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, window
        ) and 0 < piece.length <= window - piece.offset
        prefix_bytes = docs.pop()[2] if piece.start else b""
        assert (
            len(prefix_bytes) == 4 * piece.start and len(piece.ids) == 4 * piece.length
        )
        docs.append((piece.doc_id, piece.doc_tokens, prefix_bytes + piece.ids))
        position += piece.length
    return docs


@pytest.mark.parametrize(
    ("rows", "window"), [(EDGE_CASE_ROWS, 1024), (SMALL_EDGE_CASE_ROWS, 7)]
)
def test_packing_round_trips_edge_case_documents(documents, with_clashes, rows, window):
    pieces = pack_documents(with_clashes(documents(rows)), window=window).collect()
    expected = [(doc_id, [*library(BYTE_LEVEL_BPE)(text), 0]) for doc_id, text in rows]
    assert to_multiset(unpack_documents(pieces, window)) == to_multiset(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )


def test_packing_covers_each_token_once_and_fills_sequences(spark, corpus_dir, table):
    ids_by_doc = {
        doc_id: [*library(BYTE_LEVEL_BPE)(text), 0]
        for doc_id, text in table("documents", "doc_id", "text")
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(
                ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
            )
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert set(list(sequence_lengths.values())[:-1]) == {1024}


@pytest.mark.parametrize(("tokens", "padding"), [(3, 5), (4, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    documents, tokens, padding
):
    pieces_df = pack_documents(
        documents([(doc_id, "") for doc_id in range(8 + tokens)]), window=8, end_id=7
    )
    full, last = (
        build_sequences(pieces_df, window=8, pad_id=300)
        .orderBy("sequence_id")
        .collect()
    )
    assert (full.ids, last.ids) == (
        pack_token_ids([7] * 8),
        pack_token_ids([7] * tokens + [300] * padding),
    )
    assert last.n_tokens == tokens and [
        boundary.offset for boundary in last.boundaries
    ] == list(range(tokens))


def test_worker_cache_is_cleared_after_idle_timeout(monkeypatch):
    monkeypatch.setattr(workers, "IDLE_SECONDS", 0)
    workers.worker_cache["encoder"] = object()
    workers.mark_worker_active()
    workers._expiry.join()
    assert not workers.worker_cache
