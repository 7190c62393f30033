import textwrap
from importlib.resources import files

from pyspark.sql.functions import lit, spark_partition_id

from hearthlake.llm import queries
from hearthlake.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, settings

LICENSE_TEXTS = {
    resource.name.removesuffix(".txt"): resource.read_text()
    for resource in (files("hearthlake.llm") / "license_texts").iterdir()
}
LICENSE_STATEMENTS = {
    "This work is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0",
        "copyleft",
    ),
    "All rights reserved.": ("LicenseRef-All-Rights-Reserved", "proprietary"),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Released under the MIT License.": ("MIT", "permissive"),
    "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
}


def scan_texts(documents, texts, **options) -> list:
    return (
        scan_licenses(documents(enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def test_detects_license_statements_in_corpus(spark, corpus_dir, table):
    expected = [
        (
            doc_id,
            *next(
                (
                    LICENSE_STATEMENTS[line]
                    for line in text.split("\n")
                    if line in LICENSE_STATEMENTS
                ),
                ("", "unknown"),
            ),
        )
        for doc_id, text in table("documents", "doc_id", "text")
    ]
    assert to_multiset(
        queries.license_scan(spark, corpus_dir).select("doc_id", "licenses", "category")
    ) == to_multiset(expected)


def test_full_text_match_normalizes_formatting_and_spelling(documents):
    # The copyright holders are fictional.
    transforms = [
        str,
        str.upper,
        lambda text: f"Copyright (c) 2019-2024 Example, Inc.\nAll rights reserved.\n\n{text}".replace(
            "\n", "\r\n"
        ),
        lambda text: "/*\n * © Example Org\n" + textwrap.indent(text, " * ") + " */",
        lambda text: text.replace("icense", "icence").replace('"', "”"),
        lambda text: text.replace(" and ", " & ").replace("https", "http"),
        lambda text: text.replace("\n1. ", "\n(a) ")
        .replace("\n2. ", "\n- ")
        .replace("copyright holder", "copyright owner"),
        lambda text: text.replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER").replace(
            ", ", ",\n"
        ),
    ]
    results = scan_texts(
        documents,
        [
            transform(text)
            for text in LICENSE_TEXTS.values()
            for transform in transforms
        ],
    )
    assert [row.license_id for row in results] == [
        name for name in LICENSE_TEXTS for _ in transforms
    ]
    assert len({row.digest for row in results}) == len(LICENSE_TEXTS)


def test_identifies_long_licenses_by_full_text(documents):
    categories = {"Apache-2.0": "permissive", "CC0-1.0": "public_domain"}
    categories |= dict.fromkeys(
        ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"], "copyleft"
    )
    texts = [
        (files("hearthlake.llm") / "long_license_texts" / f"{name}.txt").read_text(
            "utf-8"
        )
        for name in categories
    ]
    transforms = [
        str,
        lambda text: text.upper().replace("\n", "\r\n"),
        lambda text: text.split("END OF TERMS")[0],
    ]
    results = scan_texts(
        documents, [transform(text) for text in texts for transform in transforms]
    )
    assert [(row.license_id, row.category) for row in results] == [
        entry for entry in categories.items() for _ in transforms
    ]
    altered_results = scan_texts(
        documents, [text.replace(" any ", " no ", 1) for text in texts]
    )
    assert {row.license_id for row in altered_results} == {None}


def test_matches_text_segments_without_fuzzy_matching(documents):
    results = scan_texts(
        documents,
        [
            "The MIT License (MIT)\n\nCopyright <year> <name>\n\n"
            + LICENSE_TEXTS["MIT"],
            LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
            f"{generate_text(1, 40)}\n\n{LICENSE_TEXTS['GPL-3.0']}\n{generate_text(2, 40)}\n// SPDX-License-Identifier: MIT",
            "Copyright 2020 Example Org. Licensed under the MIT licence.",
            "This is not released under the MIT License.",
        ],
    )
    assert [(row.license_id, row.licenses, row.category) for row in results] == [
        ("MIT", ["MIT"], "permissive"),
        (None, [], "unknown"),
        (None, ["GPL-3.0", "MIT"], "copyleft"),
        ("MIT", ["MIT"], "permissive"),
        (None, [], "unknown"),
    ]


def test_supports_custom_catalog_without_broadcast(documents, frame, no_broadcast):
    entries = [
        ("House", "restricted", "For staff only."),
        ("A", "permissive", "Shared"),
        ("B", "permissive", "shared!"),
        ("C", None, None),
    ]
    catalog_df = frame(entries, "license_id string, category string, text string")
    results = scan_texts(
        documents,
        ["FOR STAFF ONLY", "Shared", "", LICENSE_TEXTS["MIT"]],
        catalog=catalog_df,
    )
    assert [row.licenses for row in results] == [["House"], [], [], []]


def test_returns_one_result_per_edge_case_row(documents, with_clashes):
    licenses_df = scan_licenses(with_clashes(documents(EDGE_CASE_ROWS))).where(
        "digest IS NOT NULL"
    )
    assert to_multiset(licenses_df.select("doc_id", "category")) == to_multiset(
        (doc_id, "unknown") for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_texts(documents, []) == []


def test_duplicate_rows_do_not_cause_partition_skew(spark, either_size):
    text = lit("Read me.\n\nReleased under the MIT License.").alias("text")
    docs = spark.range(0, 32_000, numPartitions=32).select(
        lit(None).cast("long").alias("doc_id"), text
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            scan_licenses(docs)
            .groupBy(spark_partition_id(), "licenses")
            .count()
            .collect()
        )
    assert all(row.licenses == ["MIT"] for row in partition_counts)
    assert (
        sum(row["count"] for row in partition_counts)
        == 32_000
        > 2 * max(row["count"] for row in partition_counts)
    )
