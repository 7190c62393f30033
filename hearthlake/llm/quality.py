"""Quality filtering based on tokenizer fertility.

A public tokenizer vocabulary is a cheap model of normal text. Noise needs many tokens per character, broken
encodings trigger byte fallback, and menus and symbol runs repeat a few tokens. Normal values depend on the
language, so the accepted ranges (bands) are fitted per language and script on the corpus itself.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    percentile,
    struct,
    xxhash64,
)

from hearthlake.functions.columns import concat_matching_names
from hearthlake.llm.documents import (
    doc_key,
    flatten_structs,
    sanitize_text,
    with_struct_fields,
    without,
)
from hearthlake.llm.text_measures import compute_fertility_metrics, compute_word_metrics
from hearthlake.llm.token_lookup import SharedEncoder, iter_text_chunks
from hearthlake.llm.vocabularies import BYTE_FALLBACK_BPE, BYTE_LEVEL_BPE
from hearthlake.operators.joins import lookup_join
from hearthlake.runtime.scratch import materialize

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, chars_per_token double, byte_fallback_share double, token_entropy double
"""


class OutlierBand(NamedTuple):
    """Parameters for deriving a metric's accepted range from its quartiles within a group.

    The range extends `IQR_MULTIPLIER` interquartile ranges beyond the quartiles and covers at least
    `median - below` to `median + above`. `default` is used when there are too few documents to fit it.
    """

    below: float
    above: float
    default: tuple[float, float]


IQR_MULTIPLIER = 3
BANDS = {
    "chars_per_token": OutlierBand(below=0.6, above=1.0, default=(0.2, 10.0)),
    "byte_fallback_share": OutlierBand(below=1.0, above=0.15, default=(0.0, 1.0)),
    "token_entropy": OutlierBand(below=0.05, above=0.13, default=(0.5, 1.0)),
}


def compute_quality_metrics(
    docs: DataFrame,
    tokenizer: str = BYTE_LEVEL_BPE,
    fallback_tokenizer: str = BYTE_FALLBACK_BPE,
) -> DataFrame:
    """Add the `METRICS_SCHEMA` columns, computed over each full text. `fallback_tokenizer` is a SentencePiece model.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` the non-blank lines
    that duplicate an earlier line, and `n_repeat_words` the words covered by a repeated trigram. All metrics
    are 0 for null or empty text. Also adds `text_hash`, which `apply_quality_rules` uses to identify duplicates
    after the text is dropped. Existing columns with the same names are overwritten.
    """
    main_encoder, fallback_encoder = (
        SharedEncoder.for_corpus(docs, file) for file in (tokenizer, fallback_tokenizer)
    )

    @arrow_udf(METRICS_SCHEMA)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoders = main_encoder.local(), fallback_encoder.local()
        for texts in batches:
            chunk_metrics = [
                compute_word_metrics(chunk)
                | compute_fertility_metrics(chunk, *encoders)
                for chunk in iter_text_chunks(texts)
            ]
            yield pa.concat_arrays(
                [
                    pa.record_batch(metrics).to_struct_array()
                    for metrics in chunk_metrics
                ]
            )

    return with_struct_fields(docs, compute_metrics(sanitize_text())).withColumn(
        "text_hash", xxhash64(sanitize_text())
    )


def apply_quality_rules(
    metrics_df: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_group_size: int = 30,
) -> DataFrame:
    """Add `base_failed`, the rejection `reasons` and `kept` to the output of `compute_quality_metrics`.

    The base rules reject short and repetitive texts, including null and empty ones. Bands are fitted on all
    distinct texts that pass those rules, per `lang` and script. They fall back to script alone when the language
    is null, missing or has fewer than `min_group_size` such texts. Every row is evaluated. Bounds are inclusive.

    Rows are materialized between fitting and evaluation, so drop the text column first unless it is needed.
    """
    too_short = col("given.n_words") < min_words
    repetitive = 100 * col("given.n_repeat_words") > max_repeat_percent * col(
        "given.n_words"
    )
    lang = col("lang") if "lang" in metrics_df.columns else lit(None)
    df = materialize(
        metrics_df.select(
            struct("*").alias("given"), "script", lang.cast("string").alias("lang")
        ),
        "measures",
    )
    bands_df = materialize(
        fit_bands(df.where(~too_short & ~repetitive), min_group_size), "bands"
    )

    language_bands_df = bands_df.where("lang IS NOT NULL").select(
        "script", "lang", col("bands").alias("of_language")
    )
    script_bands_df = bands_df.where("lang IS NULL").select(
        "script", col("bands").alias("of_script")
    )
    df = lookup_join(
        lookup_join(df, language_bands_df, ["script", "lang"]),
        script_bands_df,
        ["script"],
    )

    failures = {"too_short": too_short, "repetitive": repetitive}
    for name, band in BANDS.items():
        bounds = coalesce(
            f"of_language.{name}", f"of_script.{name}", lit(list(band.default))
        )
        failures[name] = ~col(f"given.{name}").between(bounds[0], bounds[1])
    reasons = concat_matching_names(failures)
    rule_results = struct(
        (too_short | repetitive).alias("base_failed"),
        reasons.alias("reasons"),
        (reasons == "").alias("kept"),
    )
    return flatten_structs(df.select("given", rule_results.alias("added")))


def fit_bands(df: DataFrame, min_group_size: int) -> DataFrame:
    """Fit `bands` per script and language. Rows with a null language hold the script-wide bands.

    Texts are deduplicated within each group so that a heavily duplicated text cannot dominate the quartiles.
    Each task deduplicates locally first, and metrics are rounded so that tasks shuffle a histogram per group
    instead of raw values.
    """
    rounded_metrics = [F.round(f"given.{name}", 3).alias(name) for name in BANDS]
    lang_with_rollup = explode(array("lang", lit(None))).alias("lang")
    distinct_df = df.select(
        "script", lang_with_rollup, "given.text_hash", *rounded_metrics
    ).distinct()
    quartiles = [percentile(name, [0.25, 0.5, 0.75]).alias(name) for name in BANDS]
    group_stats_df = distinct_df.groupBy("script", "lang").agg(
        count("*").alias("size"), *quartiles
    )
    eligible_df = group_stats_df.where(col("size") >= min_group_size)
    return eligible_df.select(
        "script",
        "lang",
        struct(*[_edges(name, band) for name, band in BANDS.items()]).alias("bands"),
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the documents that pass the quality rules, unchanged."""
    content_cols = [name for name in ("text", "lang") if name in docs.columns]
    results_df = apply_quality_rules(
        compute_quality_metrics(docs.select(doc_key(content_cols), *content_cols)).drop(
            "text"
        )
    )
    return without(docs, results_df.where("NOT kept"), content_cols)


def _edges(name: str, band: OutlierBand) -> Column:
    q1, median, q3 = (col(name)[quartile] for quartile in range(3))
    margin = IQR_MULTIPLIER * (q3 - q1)
    low = least(q1 - margin, median - band.below)
    high = greatest(q3 + margin, median + band.above)
    return array(low, high).alias(name)
