"""A distributed positional inverted index with phrase and proximity search, implemented in pure Spark SQL.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from hearthlake.llm.documents import doc_key
from hearthlake.operators.joins import even_join
from hearthlake.runtime.scratch import materialize
from hearthlake.runtime.sizes import BYTES_PER_TASK, source_bytes, estimate_task_count

WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class Phrases:
    """Tokenized query phrases: one row per word, with `phrase`, `item_id`, `n_words`, `position` and `term`."""

    words: DataFrame
    files: int

    @classmethod
    def of(cls, items: DataFrame) -> "Phrases":
        """Build phrases from rows of `item_id` and `text`, dropping items without words."""
        num_files = min(
            1 + source_bytes(items) // BYTES_PER_TASK, estimate_task_count(items)
        )
        words = _explode_words(
            items, monotonically_increasing_id().alias("phrase"), col("item_id")
        )
        return cls(
            materialize(words.where("term IS NOT NULL").coalesce(num_files), "phrases"),
            num_files,
        )


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized postings of `term`, `doc` and `position`, partitioned by document and sorted by term per file.

    Partitioning by document avoids a shuffle at build time and spreads a very common term's postings evenly.
    A document's first posting has a `header` with its `doc_key` and `n_words`; its term is null if there are no words.
    """

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, only_for: Phrases | None = None
    ) -> "PositionalIndex":
        """Index every word in the documents, or only those needed to search for the `only_for` phrases."""
        words = _explode_words(
            docs, monotonically_increasing_id().alias("doc"), doc_key()
        )
        is_first = coalesce(col("position"), lit(0)) == 0
        if only_for is not None:
            terms = only_for.words.select("term", lit(True).alias("wanted")).distinct()
            terms = materialize(terms.coalesce(only_for.files), "terms")
            words = even_join(words, terms, ["term"]).where(col("wanted") | is_first)
        header = when(is_first, struct("doc_key", "n_words")).alias("header")
        return cls(
            materialize(
                words.select("term", "doc", "position", header).sortWithinPartitions(
                    "term"
                ),
                "postings",
            )
        )

    def documents(self) -> DataFrame:
        return self.postings.where("header.n_words IS NOT NULL").select(
            "doc", "header.*"
        )

    def search(self, phrases: Phrases, window: int = 13, slop: int = 0) -> DataFrame:
        """Find matches of at least `window` consecutive words of a phrase, or of the whole phrase if it is shorter.

        A match covers positions `start` (inclusive) to `end` (exclusive) of `doc`, and `length` words from
        `item_start` of `item_id`. Each word may be up to `slop` positions from its expected position relative to
        the window's rarest term; `distance` is the largest such displacement, or 0 for an exact match. A window
        that repeats within a phrase is reported at its first occurrence in the phrase.

        Candidate alignments come from the posting list of each window's rarest term. They are intersected with the
        list of the second rarest, and only the remaining candidates are joined to the long lists of common terms.
        """
        if window < 1 or slop < 0:
            raise ValueError("the window must be positive, and the slop not negative")
        postings = self.postings.select("term", "doc", "position")
        plans = materialize(
            self._plans(phrases, window).coalesce(phrases.files), "search-plans"
        )
        displacement = explode(sequence(lit(-slop), lit(slop)))

        def build_probes(alignments: DataFrame) -> DataFrame:
            join_keys = {
                "position": expr("shift + word.position + displacement"),
                "term": col("word.term"),
            }
            return alignments.withColumn("displacement", displacement).withColumns(
                join_keys
            )

        rarest = plans.selectExpr(
            "plan", "rarest.term", "rarest.position AS offset", "second AS word"
        )
        anchors = even_join(postings, rarest, ["term"], "inner")
        anchors = anchors.selectExpr(
            "doc", "plan", "position - offset AS shift", "word"
        )
        second_postings = even_join(
            postings, plans.select("second.term"), ["term"], "semi"
        )
        candidates = build_probes(anchors).join(
            second_postings, ["doc", "position", "term"], "semi"
        )
        candidates = materialize(
            candidates.select("doc", "plan", "shift"), "alignments"
        )

        probes = even_join(
            candidates, plans.drop("rarest", "second"), ["plan"], "inner"
        )
        probes = build_probes(
            probes.withColumn("word", explode("words")).drop("words", "plan")
        )
        candidate_postings = even_join(
            postings, candidates.select("doc"), ["doc"], "semi"
        )
        return _find_maximal_runs(
            probes.join(candidate_postings, ["doc", "position", "term"], "semi")
        )

    def _plans(self, phrases: Phrases, window: int) -> DataFrame:
        """Group each phrase's windows by `rarest` and `second` rarest word, collecting each group's `words`."""
        frequencies = self.postings.groupBy("term").agg(count("*").alias("frequency"))
        sliding_window = (
            Window.partitionBy("phrase").orderBy("position").rowsBetween(0, window - 1)
        )
        windows = (
            phrases.words.join(frequencies, "term", "left")
            .withColumn(
                "words",
                collect_list(struct("frequency", "position", "term")).over(
                    sliding_window
                ),
            )
            .withColumn("needed", least("n_words", lit(window)))
            .where("size(words) = needed")
            .withColumn(
                "repeat",
                row_number().over(
                    Window.partitionBy("phrase", "words.term").orderBy("position")
                ),
            )
            .where("repeat = 1")
        )
        by_rarity = sort_array("words")
        rarest = by_rarity[0].alias("rarest")
        second = coalesce(get(by_rarity, 1), by_rarity[0]).alias("second")
        return (
            windows.groupBy("phrase", "item_id", "needed", rarest, second)
            .agg(array_distinct(flatten(collect_list("words"))).alias("words"))
            .where("rarest.frequency IS NOT NULL")
            .withColumn("plan", monotonically_increasing_id())
        )


def _explode_words(df: DataFrame, *id_cols: Column) -> DataFrame:
    """Explode text into one row per word with its `position` and `term`, or one row of nulls if it has no words."""
    tokenized = df.select(
        *id_cols,
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0).alias(
            "words"
        )
    )
    with_counts = tokenized.withColumn("n_words", size("words").cast("long"))
    words = with_counts.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).drop("words")
    # `F.lower` is much faster than `F.translate`, but would also lowercase non-ASCII letters.
    is_ascii = length("word") == octet_length("word")
    term = when(is_ascii, lower("word")).otherwise(
        translate("word", ascii_uppercase, ascii_lowercase)
    )
    return words.withColumn("term", term).drop("word")


def _find_maximal_runs(hits: DataFrame) -> DataFrame:
    alignment = ["doc", "phrase", "item_id", "needed", "shift"]
    nearest = F.min(struct(F.abs("displacement").alias("distance"), "position")).alias(
        "nearest"
    )
    words = (
        hits.repartition("doc", "phrase")
        .groupBy(*alignment, col("word.position").alias("offset"))
        .agg(nearest)
    )
    return (
        words.withColumn(
            "run",
            col("offset")
            - row_number().over(Window.partitionBy(*alignment).orderBy("offset")),
        )
        .groupBy(*alignment, "run")
        .agg(
            F.min("nearest.position").alias("start"),
            (F.max("nearest.position") + 1).alias("end"),
            F.min("offset").alias("item_start"),
            count("*").alias("length"),
            F.max("nearest.distance").alias("distance"),
        )
        .where("length >= needed")
        .select("doc", "start", "end", "item_id", "item_start", "length", "distance")
    )
