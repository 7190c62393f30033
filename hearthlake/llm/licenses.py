"""Detect licenses by matching digests of canonicalized text.

Case, punctuation, whitespace, list numbers, copyright lines and spelling variants are normalized away. The
digest of each full text is then joined to the digests of known licenses. Paragraphs and lines are matched the
same way, since most documents declare a license rather than consist of one. There is no fuzzy matching: a
license with one changed word is treated as a different license.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    replace,
    sha1,
    sort_array,
    spark_partition_id,
    split,
    unhex,
    when,
)

from hearthlake.llm.documents import doc_key, sanitize_text
from hearthlake.llm.license_catalog import CATEGORIES, build_license_catalog
from hearthlake.operators.joins import lookup_join
from hearthlake.runtime.scratch import materialize

# Maps spelling variants to their canonical form. Stems also cover their inflections.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Match a copyright statement or list item number at the start of a line, after any comment markers.
_COPYRIGHT = r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*\d{4})"
_UNTIL_TERMS = r"[^\n]*?(?=licen[cs]ed under|released under|all rights reserved|\n|\z)"
_LIST_NUMBER = r"(?!v\.)(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\h"
_LINE_PREFIX = rf"\n[^\p{{L}}\p{{N}}\n]*?(?:{_COPYRIGHT}{_UNTIL_TERMS}|{_LIST_NUMBER})"


def canonicalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase letters and digits, normalizing spelling and removing copyright statements."""
    lines = concat(lit("\n"), replace(lower(text), lit("&"), lit("and")))
    lines = replace(regexp_replace(lines, _LINE_PREFIX, "\n"), lit(" "))
    lines = regexp_replace(lines, r"[^a-z\n\p{L}\p{N}]+", "")
    for variant, canonical in SPELLING_VARIANTS.items():
        lines = replace(lines, lit(variant), lit(canonical))
    return lines


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return the `digest` and license of each catalog text, excluding texts shared by multiple licenses."""
    digests = catalog.select(
        _digest(canonicalize_lines(sanitize_text())).alias("digest"),
        "license_id",
        "category",
    )
    return (
        digests.where(col("digest") != _digest(lit("")))
        .groupBy("digest")
        .agg(
            F.min("license_id").alias("license_id"),
            F.max("license_id").alias("other"),
            F.max("category").alias("category"),
        )
        .where("license_id = other")
        .drop("other")
    )


def scan_licenses(docs: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return each document's canonical `digest` and the licenses detected in it.

    `license_id` is the license matching the full text, `licenses` lists those matching the full text, a paragraph
    or a line, and `category` is their most restrictive category, or 'unknown'. `catalog` must have the columns
    returned by `build_license_catalog`. Null and empty texts get the digest of the empty string and no license.
    Duplicate rows and null IDs each get their own row, and other columns are ignored. Only IDs and results are
    shuffled, plus digests if the catalog is too large to broadcast; digests of very common lines are then salted.
    """
    catalog_digests = license_digests(
        build_license_catalog(docs.sparkSession) if catalog is None else catalog
    )
    catalog_digests = materialize(
        catalog_digests.coalesce(1), "license-digests", {"compression": "zstd"}
    )

    lines = col("lines")
    # In a full license text, "All rights reserved" is just the end of the copyright statement.
    full_text = replace(lines, lit("\nallrightsreserved\n"), lit("\n"))
    paragraphs = when(lines.contains("\n\n"), split(lines, "\n\n")).otherwise(array())
    # Group duplicate rows only within their input partition, no matter how many copies there are.
    segments = (
        docs.select(
            doc_key(),
            spark_partition_id().alias("part"),
            canonicalize_lines(sanitize_text()).alias("lines"),
        )
        .select(
            "doc_key",
            "part",
            posexplode(concat(array(full_text), paragraphs, split(lines, "\n"))),
        )
        .select(
            "doc_key",
            "part",
            (col("pos") == 0).alias("entire"),
            _digest(col("col")).alias("digest"),
        )
    )
    category_rank = array_position(lit(list(CATEGORIES)), col("category"))
    doc_licenses = (
        lookup_join(segments, catalog_digests, ["digest"])
        .where("entire OR license_id IS NOT NULL")
        .groupBy("doc_key", "part")
        .agg(
            count_if("entire").cast("int").alias("copies"),
            lower(F.hex(F.max(when(col("entire"), col("digest"))))).alias("digest"),
            F.max(when(col("entire"), col("license_id"))).alias("license_id"),
            sort_array(collect_set("license_id")).alias("licenses"),
            coalesce(max_by("category", category_rank), lit("unknown")).alias(
                "category"
            ),
        )
    )
    exploded_doc_id = explode(array_repeat("doc_key.doc_id", col("copies"))).alias(
        "doc_id"
    )
    return doc_licenses.select(
        exploded_doc_id, "digest", "license_id", "licenses", "category", "doc_key"
    )


def _digest(lines: Column) -> Column:
    return unhex(sha1(replace(lines, lit("\n"))))
