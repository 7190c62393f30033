"""The default catalog for license scans.

`license_texts` holds the full text of short licenses and the standard file header of long ones, whose full texts
are in `long_license_texts`. AGPL-3.0, the Unlicense and the CC-BY family are detected only by a header or notice.
"""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from hearthlake.runtime.frames import local_frame

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# Maps each license ID to its category, followed by the aliases used in notices.
LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "0BSD": ("permissive", "Zero-Clause BSD", "BSD Zero Clause"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "Zlib": ("permissive",),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License, version 3",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
}

# Fragments that precede the license name in a one-sentence notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
NOTICE_ARTICLES = ("", "the", "a")

RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved.",
)

# Text after this marker only explains how to apply the license, and many copies omit it.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog, with one (`license_id`, `category`, `text`) row per license text variant."""
    rows = [
        (license_id, category, text)
        for license_id, (category, *aliases) in LICENSES.items()
        for text in _iter_text_variants(license_id, aliases)
    ]
    return local_frame(
        spark,
        [*rows, RIGHTS_RESERVED],
        "license_id string, category string, text string",
    )


def _iter_text_variants(license_id: str, aliases: list[str]) -> Iterator[str]:
    titles = [
        " ".join(parts)
        for parts in product(NOTICE_ARTICLES, (license_id, *aliases), ("", "License"))
    ]
    yield f"SPDX-License-Identifier: {license_id}"
    yield from map(" ".join, product(NOTICE_SUBJECTS, NOTICE_VERBS, titles))
    text_path = files(__package__) / "license_texts" / f"{license_id}.txt"
    if text_path.is_file():
        body = text_path.read_text("utf-8")
        yield from (f"{title}\n\n{body}" for title in ("", *titles))
        # Include the opening grant paragraph on its own to detect licenses quoted within a longer text.
        yield body.split("\n\n")[0]
    full_text_path = files(__package__) / "long_license_texts" / f"{license_id}.txt"
    if full_text_path.is_file():
        terms, end_marker, appendix = full_text_path.read_text("utf-8").partition(
            END_OF_TERMS
        )
        yield from dict.fromkeys(
            (terms, terms + end_marker, terms + end_marker + appendix)
        )
