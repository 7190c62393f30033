"""Detect and remove training documents that contain benchmark items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from hearthlake.llm.documents import settled, without
from hearthlake.llm.positional_index import Phrases, PositionalIndex


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, slop: int = 0
) -> DataFrame:
    """Return exact matches from `PositionalIndex.search` by `doc_id`, plus proximity matches if `slop` is set."""
    index, matches = _search_benchmark(docs, benchmark, window, slop)
    return (
        index.documents()
        .select("doc", "doc_key.doc_id")
        .join(matches, "doc")
        .drop("doc")
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Report each document's word count (`n_words`), matched word count (`n_hit`) and matching `item_ids`.

    A document is `contaminated` if it has a match and at least `percent` percent of its words are matched. Null
    or empty text has no words, so such documents are clean and such benchmark items match nothing. Duplicate
    documents and null IDs each get their own row. Item IDs are deduplicated, and items with a null ID count
    toward `n_hit` without being listed. Other columns are ignored.
    """

    def build_report() -> DataFrame:
        index, matches = _search_benchmark(docs, benchmark, window, slop)
        preceding_window = (
            Window.partitionBy("doc")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_hit = greatest(
            col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
        )
        hits = (
            matches.withColumn("newly_hit", newly_hit)
            .groupBy("doc")
            .agg(
                F.sum("newly_hit").alias("n_hit"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        n_hit = coalesce("n_hit", lit(0))
        return (
            index.documents()
            .join(hits, "doc", "left")
            .select(
                "doc_key.doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                    "contaminated"
                ),
                "doc_key",
            )
        )

    return settled(docs.sparkSession, "contamination", build_report)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Filter out contaminated documents, leaving the rest unchanged."""
    return without(
        docs, contamination(docs, benchmark, **options).where("contaminated")
    )


def _search_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> tuple[PositionalIndex, DataFrame]:
    phrases = Phrases.of(benchmark)
    index = PositionalIndex.build(docs, only_for=phrases)
    return index, index.search(phrases, window, slop)
