import base64
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from hearthlake.llm import queries
from hearthlake.llm.arrays import lengths_to_offsets
from hearthlake.llm.documents import read_table
from hearthlake.llm.quality import (
    drop_low_quality,
    apply_quality_rules,
    compute_quality_metrics,
)
from hearthlake.llm.text_measures import token_entropy
from hearthlake.llm.vocabularies import BYTE_FALLBACK_BPE, BYTE_LEVEL_BPE
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, SMALL_EDGE_CASE_ROWS, generate_text, words
from tests.llm.test_tokens import library
from tests.support import to_multiset

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def verdicts(spark, corpus_dir):
    return queries.quality_verdicts(spark, corpus_dir)


def test_corpus_base_metrics_match_brute_force(verdicts, table):
    expected = [
        (doc_id, *brute_force.compute_word_metrics(text))
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert to_multiset(verdicts.select(BASE_COLUMNS)) == to_multiset(expected)
    assert verdicts.where("base_failed AND kept").isEmpty()


def test_quality_results_agree_with_held_out_labels(verdicts, table):
    kept_by_id = dict(
        verdicts.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    confusion_matrix = Counter(
        (label, kept_by_id[doc_id])
        for doc_id, label in table("labels", "doc_id", "quality")
        if doc_id in kept_by_id
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_quality_results_agree_with_labels_per_language(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    labels_df = read_table(spark, dataset_dir, "labels").join(
        read_table(spark, dataset_dir, "documents"), "doc_id"
    )
    quality_df = (
        queries.quality_verdicts(spark, dataset_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        map(tuple, quality_df.select("lang", "quality", "kept").collect())
    )
    for lang, max_false_positive_rate in {
        "en": 0.01,
        "de": 0.25,
        "fr": 0.45,
        "es": 0.65,
    }.items():
        assert confusion_matrix[lang, 1, False] == 0 < confusion_matrix[lang, 1, True]
        assert confusion_matrix[lang, 0, True] <= max_false_positive_rate * (
            confusion_matrix[lang, 0, True] + confusion_matrix[lang, 0, False]
        )


def test_metrics_and_rules_handle_edge_case_rows(documents, with_clashes):
    quality_df = apply_quality_rules(
        compute_quality_metrics(
            with_clashes(documents(EDGE_CASE_ROWS)).withColumn(
                "lang", lit(None).cast("string")
            )
        )
    )
    assert to_multiset(quality_df.select(BASE_COLUMNS)) == to_multiset(
        (doc_id, *brute_force.compute_word_metrics(text))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert quality_df.where("kept = base_failed OR kept IS NULL").isEmpty()
    assert quality_df.first()["a.b"] == {"a.b": 1}


def test_fertility_matches_reference_tokenizers(documents):
    texts = [
        "Plain words\nin two lines",
        "Привет, мир",
        "ሰላም ልዑል 😀 ꙮ",
        "東京都の天気 ok",
        "12 34",
    ]
    rows = (
        compute_quality_metrics(documents(enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.script for row in rows] == [
        "Latin",
        "Cyrillic",
        "Ethiopic",
        "Han",
        "Latin",
    ]
    for text, row in zip(texts, rows):
        token_ids = library(BYTE_FALLBACK_BPE)(text)
        assert row.chars_per_token == pytest.approx(
            len(text) / len(library(BYTE_LEVEL_BPE)(text))
        )
        assert row.byte_fallback_share == pytest.approx(
            sum(3 + 128 <= token_id < 3 + 256 for token_id in token_ids)
            / len(token_ids)
        )
    assert rows[0].byte_fallback_share == 0 < rows[2].byte_fallback_share


def test_token_entropy_is_averaged_over_windows():
    rng = random.Random(1)
    sequences = [
        [rng.randrange(6) for _ in range(length)] for length in (2, 7, 8, 9, 16, 50)
    ] + [[5] * 20, list(range(20))]

    def entropy(ids):
        return -sum(
            count / len(ids) * math.log(count / len(ids), len(ids))
            for count in Counter(ids).values()
        )

    expected = [
        np.mean([entropy(ids[: start + 8][-8:]) for start in range(0, len(ids), 8)])
        for ids in sequences
    ]
    flat_ids = np.array(sum(sequences, []), np.uint32)
    assert token_entropy(
        flat_ids, lengths_to_offsets([0, *map(len, sequences)]), window=8
    ) == pytest.approx([0, *expected])


def test_computes_thresholds_per_language(frame):
    rng = random.Random(2)

    def generate_noise() -> str:
        # Synthetic random bytes that simulate an encoded attachment.
        return " ".join(base64.b85encode(rng.randbytes(8)).decode() for _ in range(90))

    rows = [(doc_id, "aa", generate_text(doc_id, 120)) for doc_id in range(40)] + [
        (doc_id, "bb", generate_noise()) for doc_id in range(40, 80)
    ]
    rows += [
        (100, "aa", generate_noise()),
        (101, "aa", " | ".join(words(1, 90))),
        (102, "aa", " ꙮꙮ".join(words(2, 90))),
    ]
    quality_df = apply_quality_rules(
        compute_quality_metrics(frame(rows, "doc_id long, lang string, text string"))
    )
    reasons = dict(quality_df.where("NOT kept").select("doc_id", "reasons").collect())
    assert reasons.keys() == {100, 101, 102}
    assert "chars_per_token" in reasons[100] and "token_entropy" in reasons[101]
    assert "byte_fallback_share" in reasons[102]


@pytest.mark.parametrize("copied", [0, 100], ids=["clean", "junk"])
def test_heavy_duplication_does_not_change_quality_results(documents, copied):
    # The last three texts are synthetic navigation menus.
    texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(57)}
    texts |= {doc_id: " | ".join(words(doc_id, 90)) for doc_id in (100, 101, 102)}

    def get_rejection_reasons(n_copies: int) -> dict:
        rows = [*texts.items(), *((1000 + i, texts[copied]) for i in range(n_copies))]
        return dict(
            apply_quality_rules(compute_quality_metrics(documents(rows)).drop("text"))
            .select("doc_id", "reasons")
            .collect()
        )

    baseline = get_rejection_reasons(0)
    assert {doc_id for doc_id in baseline if baseline[doc_id]} == {100, 101, 102}
    for n_copies in (30, 300):
        assert get_rejection_reasons(n_copies) == baseline | {
            1000 + i: baseline[copied] for i in range(n_copies)
        }


def test_filters_rows_with_duplicate_ids_independently(documents, with_clashes):
    rows = [*SMALL_EDGE_CASE_ROWS, (7, "too short")]
    docs = with_clashes(documents(rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row for row in rows if not brute_force.compute_word_metrics(row[1])[-1]
    )


def test_handles_empty_input(documents):
    assert apply_quality_rules(compute_quality_metrics(documents([]))).collect() == []
