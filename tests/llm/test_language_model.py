import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from hearthlake.llm import queries
from hearthlake.llm.blocks import compress_arrays, unpacked
from hearthlake.llm.language_model import score_documents
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, SMALL_EDGE_CASE_ROWS, generate_text
from tests.support import nulls_first


def assert_scores(scores_df, expected):
    actual = sorted(scores_df.collect(), key=lambda row: nulls_first(row[:4]))
    expected = sorted(expected, key=nulls_first)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.log10_score for row in actual] == pytest.approx(
        [row[3] for row in expected]
    )
    assert [row.perplexity for row in actual] == pytest.approx(
        [10 ** (-row[3] / row[1]) if row[1] else None for row in expected]
    )


def test_score_matches_manual_calculation(documents):
    result = (
        score_documents(documents([(1, "a b c"), (2, "A b, d b c"), (3, "a b c b z")]))
        .where("doc_id = 3")
        .first()
    )
    # The other two documents total 8 words. Factors: a, b | a, c | a b, b (unigram backoff), z (out of vocabulary).
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 3 / 8, 0.4**3 / 8]
    assert (result.n_words, result.n_unknown, result.log10_score) == (
        5,
        1,
        pytest.approx(math.log10(math.prod(factors))),
    )


def test_corpus_scores_match_brute_force(spark, corpus_dir, table):
    assert_scores(
        queries.backoff_scores(spark, corpus_dir),
        brute_force.compute_backoff_scores(table("documents", "doc_id", "text")),
    )


def test_handles_edge_case_rows(documents, with_clashes):
    assert_scores(
        score_documents(with_clashes(documents(EDGE_CASE_ROWS))),
        brute_force.compute_backoff_scores(EDGE_CASE_ROWS),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_multilevel_counting_with_training_filter(documents, tiny_blocks, order):
    rng = random.Random(order)
    rows = [
        *SMALL_EDGE_CASE_ROWS,
        *(
            (
                n,
                " ".join(rng.choices("abcdefg", k=40))
                + " "
                + generate_text(n % 30, 20),
            )
            for n in range(20, 90)
        ),
    ]
    expected = brute_force.compute_backoff_scores(
        rows, order, 0.5, trains=lambda doc_id: doc_id is not None and doc_id < 60
    )
    assert_scores(
        score_documents(documents(rows), order, 0.5, training=col("doc_id") < 60),
        expected,
    )


def test_handles_empty_input_and_rejects_invalid_order(documents):
    assert score_documents(documents([])).collect() == []
    assert score_documents(documents([(1, None)])).collect() == [(1, 0, 0, 0.0, None)]
    with pytest.raises(ValueError, match="order"):
        score_documents(documents([]), order=0)


def test_array_compression_round_trip():
    arrays = [
        np.array([-1, 0, 2**40]),
        np.array([], np.uint64),
        np.zeros(9, np.int32),
        np.arange(200, dtype=np.uint8)[::2],
    ]
    assert [
        (array.dtype, array.tolist()) for array in unpacked(compress_arrays(arrays))
    ] == [(array.dtype, array.tolist()) for array in arrays]
