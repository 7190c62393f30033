"""Entry points that run each corpus operator on a directory of Parquet tables: `query(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from hearthlake.llm import quality
from hearthlake.llm.decontamination import contamination
from hearthlake.llm.documents import read_table
from hearthlake.llm.html_extraction import extract_main_text
from hearthlake.llm.language_model import score_documents
from hearthlake.llm.licenses import scan_licenses
from hearthlake.llm.minhash import MinHash
from hearthlake.llm.near_duplicates import cluster_near_duplicates
from hearthlake.llm.packing import pack_documents
from hearthlake.llm.sharding import assign_shards
from hearthlake.llm.suffix_dedup import remove_duplicate_spans
from hearthlake.llm.token_counts import count_tokens

CONTEXT_TOKENS = 1024
SHARDS = 24


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, the licenses it matches or declares, and the strictest category."""
    licenses_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select(
        "doc_id",
        "digest",
        "license_id",
        array_join("licenses", ",").alias("licenses"),
        "category",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), limit=CONTEXT_TOKENS
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token IDs."""
    chunks_df = pack_documents(
        read_table(spark, data_dir, "documents"), window=CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it passes the base rules and fertility bands."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    base_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    results_df = quality.apply_quality_rules(
        quality.compute_quality_metrics(docs).drop("text")
    )
    return results_df.select(
        "doc_id", *base_cols, "kept", "reasons", "script", *quality.BANDS
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    sharded_df = assign_shards(
        read_table(spark, data_dir, "documents"), SHARDS, keep=("doc_id", checksum)
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte windows found in earlier documents, and return removal counts and a digest of the rest."""
    deduped_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), length=50
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents (leave-one-out)."""
    return score_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking those whose four-word shingle sets are at least 80% similar."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4, percent=80)
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's n-gram overlap with benchmark items, with a count and digest of the matched items."""
    report_df = contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
