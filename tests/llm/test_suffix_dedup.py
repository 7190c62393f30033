import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm import queries, suffix_dedup
from hearthlake.llm.suffix_dedup import drop_duplicate_passages, remove_duplicate_spans
from hearthlake.llm.suffix_sort import sort_suffixes
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, edited, generate_text
from tests.support import to_multiset

RESULT_COLUMNS = ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
BYTE_FRAGMENTS = [b"\0", b"\xff", b"a", b"b", b"a" * 19, b"abab" * 9, bytes(range(45))]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=25).map(b"".join),
    st.integers(1, 70),
)
def test_deep_shallow_sort_matches_builtin_sort(text, depth):
    starts = np.arange(max(len(text) - depth + 1, 0))
    suffixes, tied = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == starts.tolist() and prefixes == sorted(prefixes)
    assert tied.tolist() == [
        current == previous for current, previous in zip(prefixes, [None, *prefixes])
    ]


def test_corpus_duplicate_passages_match_brute_force(spark, corpus_dir, table):
    expected = [
        (*stats, len(spans), hashlib.sha256(deduped_bytes).hexdigest())
        for *stats, spans, deduped_bytes in brute_force.repeats(
            table("documents", "doc_id", "text")
        )
    ]
    assert to_multiset(queries.duplicate_passages(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_edge_cases_match_brute_force(documents, with_clashes):
    rows = [
        *EDGE_CASE_ROWS,
        (14, edited(EDGE_CASE_ROWS[-1][1], 1, 500)),
        (15, "a" * 50),
        (16, "a" * 49),
        (0, "x" * 30),
        (0, "x" * 30),
    ]
    assert to_multiset(
        remove_duplicate_spans(with_clashes(documents(rows))).select(RESULT_COLUMNS)
    ) == to_multiset(brute_force.repeats(rows))


@pytest.mark.parametrize(
    ("length", "hot_anchor", "lane"),
    [(50, 3, 5), (50, 10_000, 99), (5, 20, 99), (120, 8, 5)],
)
def test_small_blocks_and_hot_anchors_do_not_affect_results(
    documents, tiny_blocks, monkeypatch, length, hot_anchor, lane
):
    monkeypatch.setattr(suffix_dedup, "BLOCKS_PER_LANE", lane)
    monkeypatch.setattr(suffix_dedup, "HOT_ANCHOR", hot_anchor)
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_PER_PARTITION", 500)
    rng = random.Random(length)
    passages = [
        generate_text(i, size) for i, size in enumerate([1, 2, 4, 6, 7, 8, 12, 30])
    ]
    rows = [
        (rng.randrange(90), " ".join(rng.choices(passages, k=rng.randrange(9))))
        for _ in range(120)
    ]
    assert to_multiset(
        remove_duplicate_spans(documents(rows), length).select(RESULT_COLUMNS)
    ) == to_multiset(brute_force.repeats(rows, length))


def test_drop_duplicate_passages_preserves_valid_utf8_and_schema(
    documents, with_clashes
):
    passage = "0123456789" * 5
    # The two-byte characters around the passage differ in only one byte, so the duplicate span splits them.
    docs_df = with_clashes(
        documents(
            [
                (1, f"é{passage}é"),
                (2, f"kept ĩ{passage}è too"),
                (3, f" {passage}\n"),
                (4, None),
                (5, ""),
            ]
        )
    )
    deduped_df = drop_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and deduped_df.first().kept == {
        "kept": 1
    }
    assert to_multiset(deduped_df.select("doc_id", "text", "n_chars")) == to_multiset(
        [(1, f"é{passage}é", 52), (2, "kept  too", 9), (4, None, None), (5, "", 0)]
    )


def test_empty_input_returns_no_rows_and_zero_length_raises(documents):
    assert remove_duplicate_spans(documents([])).collect() == []
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_spans(documents([]), 0)
