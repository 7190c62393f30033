import hashlib
import random

import pytest

from hearthlake.llm import queries
from hearthlake.llm.decontamination import (
    find_benchmark_matches,
    contamination,
    drop_contaminated,
)
from hearthlake.llm.positional_index import Phrases, PositionalIndex
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, words
from tests.support import to_multiset, physical_plan

ITEM_SCHEMA = "item_id long, text string"
REPORT_COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def test_corpus_contamination_matches_brute_force(spark, corpus_dir, table):
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in brute_force.contamination(
            table("documents", "doc_id", "text"), table("benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, corpus_dir)
    ) == to_multiset(expected)


def test_handles_edge_case_documents_and_items(
    documents, with_clashes, frame, either_size
):
    items = [
        (1, " ".join(words("twice", 80)[10:30]).replace("k", "K").replace(" ", ", ")),
        (1, generate_text("twice", 15)),
        (10, generate_text("twice", 15)),
        (2, "ONE!"),
        (3, "été İ"),
        (4, "été été"),
        (5, "a " * 20),
        (6, generate_text("same id", 12) + " unseen"),
        (7, " ".join(words("long", 160_000)[-13:])),
        (None, generate_text("shared", 13)),
        (8, None),
        (9, " ... "),
    ]
    report_df = contamination(
        with_clashes(documents(EDGE_CASE_ROWS)), with_clashes(frame(items, ITEM_SCHEMA))
    )
    assert to_multiset(report_df.select(REPORT_COLUMNS)) == to_multiset(
        brute_force.contamination(EDGE_CASE_ROWS, items)
    )


def test_handles_small_vocabulary(documents, frame):
    rng = random.Random(3)
    rows, items = (
        [(n, " ".join(rng.choices("abc", k=rng.randrange(size)))) for n in range(40)]
        for size in (60, 14)
    )
    report_df = contamination(documents(rows), frame(items, ITEM_SCHEMA), window=5)
    assert to_multiset(report_df.select(REPORT_COLUMNS)) == to_multiset(
        brute_force.contamination(rows, items, 5)
    )


def test_drops_documents_with_at_least_five_percent_overlap(
    documents, with_clashes, frame
):
    item = generate_text("item", 13)
    rows = [
        (1, f"{generate_text(1, 247)} {item}"),
        (1, f"{generate_text(2, 248)} {item}"),
        (None, item),
        (None, None),
    ]
    docs = with_clashes(documents(rows))
    clean_df = drop_contaminated(docs, frame([(1, item)], ITEM_SCHEMA))
    assert clean_df.dtypes == docs.dtypes and to_multiset(
        clean_df.select("doc_id", "text")
    ) == to_multiset([rows[1], rows[3]])


def test_proximity_search_matches_insertions_and_transpositions(documents, frame):
    texts = [
        "so red fox ran far off",
        "red fox then ran far off",
        "fox red ran far off",
        "red fox 1 2 3 4 5 ran far off",
        "red fox ran",
    ]
    matches_df = find_benchmark_matches(
        documents(enumerate(texts)),
        frame([(7, "Red fox ran far off")], ITEM_SCHEMA),
        slop=1,
    )
    assert to_multiset(
        matches_df.select("doc_id", "start", "end", "item_id", "distance")
    ) == to_multiset([(0, 1, 6, 7, 0), (1, 0, 6, 7, 1), (2, 0, 5, 7, 1)])
    assert not any(
        node in physical_plan(matches_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_prebuilt_index_supports_phrase_search(documents, frame):
    index = PositionalIndex.build(documents([(1, "To be, or not to be"), (2, None)]))
    assert to_multiset(
        index.postings.where("term = 'to'").select("position")
    ) == to_multiset([(0,), (4,)])
    phrases = Phrases.of(frame([(1, "to be")], ITEM_SCHEMA))
    assert to_multiset(index.search(phrases).select("start", "end")) == to_multiset(
        [(0, 2), (4, 6)]
    )
    with pytest.raises(ValueError, match="window"):
        index.search(phrases, window=0)


def test_handles_empty_input(documents, frame):
    assert (
        contamination(documents([]), frame([(1, "a b")], ITEM_SCHEMA)).collect() == []
    )
    assert to_multiset(
        contamination(documents([(1, "a b")]), frame([], ITEM_SCHEMA)).select(
            REPORT_COLUMNS
        )
    ) == to_multiset([(1, 2, 0, [], False)])
