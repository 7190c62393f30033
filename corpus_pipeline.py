"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output of the previous one.
All stages except the last preserve their input columns, regardless of name. Empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hearthlake.llm.decontamination import drop_contaminated
from hearthlake.llm.documents import read_table, settled
from hearthlake.llm.near_duplicates import drop_near_duplicates
from hearthlake.llm.packing import pack_documents, build_sequences
from hearthlake.llm.quality import drop_low_quality
from hearthlake.llm.suffix_dedup import drop_duplicate_passages
from hearthlake.runtime.scratch import scratch_space
from hearthlake.runtime.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's token fertility range.

    Null and empty texts count as too short. Duplicate rows are kept or dropped together. A null id or language is
    allowed.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster (five-word shingle similarity of at least 80%).

    Duplicate rows collapse to one. Null ids sort last, and null or blank texts never match another text.
    """
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in a document with a lower id, and drop emptied documents.

    Null, empty and short texts are unchanged. Rows that share an id are not deduplicated against each other, and
    null ids sort last.
    """
    return drop_duplicate_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from benchmark items.

    Null and empty texts are kept. Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, returning one row per chunk with its token ids and their checksum.

    Every row is packed regardless of its id. A null or empty text produces only the end-of-document token.
    """
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("suffix_dedup", suffix_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_space(spark):
        build_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
