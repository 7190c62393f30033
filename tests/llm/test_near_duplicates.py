import random

import numpy as np
import pyarrow as pa
import pytest

from hearthlake.llm import near_duplicates, queries
from hearthlake.llm.components import connected_components
from hearthlake.llm.minhash import MinHash
from hearthlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, edited, generate_text
from tests.support import to_multiset

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def make_numbered_words(prefix, start: int, end: int) -> str:
    return " ".join(f"{prefix}w{number}" for number in range(start, end))


def test_corpus_clusters_match_brute_force(spark, corpus_dir, table):
    expected = brute_force.near_duplicate_classes(
        table("documents", "doc_id", "text"), 4
    )
    assert to_multiset(queries.near_duplicates(spark, corpus_dir)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(documents, with_clashes):
    rows = [
        *EDGE_CASE_ROWS,
        (14, edited(EDGE_CASE_ROWS[-1][1], 1, 500)),
        (15, "a a a a a"),
        (16, "a a a a"),
        (17, "É"),
        (18, "é"),
    ]
    clusters_df = cluster_near_duplicates(with_clashes(documents(rows)))
    assert to_multiset(clusters_df.select(RESULT_COLUMNS)) == to_multiset(
        brute_force.near_duplicate_classes(rows, 5)
    )


def test_clusters_pairs_at_similarity_threshold_but_not_below(documents):
    # The second text in each pair contains either 40 or 39 of the first text's 50 shingles.
    rows = [
        (2 * pair + side, make_numbered_words(pair, 0, 54 - side * (10 + pair % 2)))
        for pair in range(200)
        for side in (0, 1)
    ]
    clusters_df = cluster_near_duplicates(documents(rows))
    assert to_multiset(
        clusters_df.where("NOT kept").select("doc_id", "component_id")
    ) == to_multiset((n + 1, n) for n in range(0, 400, 4))


def test_tiling_long_posting_lists_preserves_all_edges(
    documents, tiny_blocks, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "PART_NODES", 4)
    rng = random.Random(4)
    vocabulary = make_numbered_words("base", 0, 20).split()
    # Random subsets of a small vocabulary share all their posting lists, but only some meet the similarity threshold.
    texts = [" ".join(rng.sample(vocabulary, 14)) for _ in range(60)]
    texts += [edited(generate_text("group", 100), seed, 2) for seed in range(30)] + [
        generate_text("copies", 30)
    ] * 30
    texts += [
        make_numbered_words("chain", 4 * step, 4 * step + 40) for step in range(20)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(documents(rows), MinHash(shingle_words=1))
    assert to_multiset(clusters_df.select(RESULT_COLUMNS)) == to_multiset(
        brute_force.near_duplicate_classes(rows, 1)
    )


def test_minhash_collisions_match_binomial_assumption_of_threshold():
    minhash = MinHash(shingle_words=1)
    texts = [
        make_numbered_words(pair, 10 * side, 90 + 10 * side)
        for pair in range(2000)
        for side in (0, 1)
    ]
    signatures = minhash.sketches(pa.array(texts))[2].reshape(-1, 2, 128)
    collisions = (signatures[:, 0] == signatures[:, 1]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.8, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), abs=0.3)
    assert collisions.min() >= minhash.needed == 79


def test_keeps_exactly_one_row_per_cluster(documents, with_clashes):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (5, edited(text, 1, 1)),
        (6, text),
        (None, text),
        (None, other_text),
        (None, other_text),
        (1, None),
        (2, None),
    ]
    docs = with_clashes(documents(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and to_multiset(
        deduplicated_df.select("doc_id")
    ) == to_multiset([(5,), (None,), (1,), (2,)])


def test_connected_components_on_path_and_star_graphs(frame):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((1000, neighbor) for neighbor in range(900, 1100)),
        (7000, 7000),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 900) for node in range(901, 1100)),
    ]
    assert to_multiset(
        connected_components(frame(edges, "a long, b long"))
    ) == to_multiset(expected)


def test_handles_empty_input_and_rejects_too_few_coordinates(documents):
    assert cluster_near_duplicates(documents([])).collect() == []
    with pytest.raises(ValueError, match="too few coordinates"):
        MinHash(percent=10, coordinates=16)
