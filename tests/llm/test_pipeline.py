import pytest

import corpus_pipeline
from hearthlake.llm.vocabularies import BYTE_LEVEL_BPE
from tests.llm.corpus import EDGE_CASE_ROWS, edited, generate_text
from tests.llm.test_tokens import pack_token_ids, library, unpack_documents
from tests.support import to_multiset

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.fixture
def folder(frame, tmp_path) -> str:
    frame([(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_applies_all_stages_and_preserves_clean_documents(spark, documents, folder):
    passage = generate_text("passage", 60)
    clean_rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(40)] + [
        (40, f"{generate_text(40, 100)} <{passage}> end")
    ]
    dirty_rows = [
        (50, "too short"),
        (51, clean_rows[3][1]),
        (52, edited(clean_rows[4][1], 1, 2)),
        (53, f"{generate_text(53, 100)} [{passage}]"),
        (54, f"{generate_text(54, 100)} {BENCHMARK_ITEM}"),
    ]
    documents(clean_rows + dirty_rows).write.parquet(f"{folder}/documents.parquet")
    expected = [
        (doc_id, [*library(BYTE_LEVEL_BPE)(text), 0])
        for doc_id, text in [*clean_rows, (53, f"{generate_text(53, 100)} []")]
    ]
    actual = unpack_documents(corpus_pipeline.run(spark, folder).collect(), 1024)
    assert to_multiset(actual) == to_multiset(
        (doc_id, len(ids), pack_token_ids(ids)) for doc_id, ids in expected
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", [1, 2, 3, 4, 5, None, -8, 9, 10, 11, 12]),
        ("near_dedup", [5, None, 6]),
        ("suffix_dedup", [None]),
        ("decontamination", []),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, documents, with_clashes, folder, name, dropped
):
    docs = with_clashes(documents(EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result_df.dtypes == docs.dtypes
    assert to_multiset(result_df.select("doc_id")) + to_multiset(
        zip(dropped)
    ) == to_multiset(docs.select("doc_id"))


def test_packing_includes_all_edge_case_rows(spark, documents, with_clashes, folder):
    packed_df = corpus_pipeline.packing(
        spark, with_clashes(documents(EDGE_CASE_ROWS)), folder
    )
    assert to_multiset(packed_df.where("start = 0").select("doc_id")) == to_multiset(
        row[:1] for row in EDGE_CASE_ROWS
    )


def test_handles_empty_input(spark, documents, folder):
    documents([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
