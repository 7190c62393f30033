import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, format_string

from hearthlake.llm import queries
from hearthlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS
from tests.support import to_multiset, physical_plan


def get_shard_sizes(rows) -> list[int]:
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def test_splits_corpus_into_balanced_shards_without_python_udfs(
    spark, corpus_dir, table
):
    assignments_df = queries.shard_assignments(spark, corpus_dir)
    rows = assignments_df.collect()
    encoded_docs = [
        (doc_id, text.encode()) for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert to_multiset(row[:4] + row[6:] for row in rows) == to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    )
    sizes = get_shard_sizes(rows)
    assert len(sizes) == 24
    assert max(abs(size - sum(sizes) / 24) for size in sizes) <= max(
        row["size"] for row in rows
    )
    assert "Python" not in physical_plan(
        assignments_df
    ) and "Arrow" not in physical_plan(assignments_df)


def test_shards_by_metadata_and_colocates_duplicate_texts(frame):
    rows = [
        (n, f"{n // 2:05}", ["de", None][n // 2 % 2], ["web", "books"][n // 4 % 2], 5)
        for n in range(800)
    ]
    assignments = assign_shards(frame(rows, DOCUMENT_SCHEMA), shards=8).collect()
    assert get_shard_sizes(assignments) == [1300] * 8
    assert len({(row.shard, row.lang, row.source) for row in assignments}) == 8
    assert len({(row.shard, row.text) for row in assignments}) == 400


def test_splits_identical_rows_by_target_bytes(documents):
    assert (
        get_shard_sizes(
            assign_shards(documents([(1, "ab")] * 500), target_bytes=1000).collect()
        )
        == [1000] * 5
    )


def test_range_partitions_numeric_dimension(spark):
    score = expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id * 1.5 END")
    docs = spark.range(300).select(
        col("id").alias("doc_id"),
        format_string("%03d", "id").alias("text"),
        score.alias("score"),
    )
    assert all(
        row.shard == row.doc_id // 100
        for row in assign_shards(docs, 3, dimensions=["score"]).collect()
    )


def test_edge_case_rows_round_trip_through_parquet(
    spark, documents, with_clashes, tmp_path
):
    write_shards(
        with_clashes(documents(EDGE_CASE_ROWS)), str(tmp_path / "shards"), shards=3
    )
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(shards_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    )
    assert sum(get_shard_sizes(shards_df.collect())) == sum(
        len((text or "").encode()) + 8 for _, text in EDGE_CASE_ROWS
    )


def test_handles_empty_input_and_rejects_zero_shards(documents):
    assert assign_shards(documents([]), 4).collect() == []
    with pytest.raises(ValueError, match="positive"):
        assign_shards(documents([]), 0)
