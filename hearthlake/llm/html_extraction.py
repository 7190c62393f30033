"""Extract the main text of web pages using a wrapper (page template) inferred for each host.

Inference uses every page. Each task generalizes partial wrappers from the pages it reads, and only those
wrappers are shuffled, so even a host with a third of the pages causes no skew. All pages are then matched
against their wrappers, and an aggregation over text hashes counts the pages that contain each text.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    collect_list,
    collect_set,
    count_distinct,
    every,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    struct,
    trim,
    xxhash64,
)

from hearthlake.llm.documents import flatten_structs, sanitize_text
from hearthlake.llm.main_text import (
    FIXED_PAGES,
    FIXED_PROSE_SHARE,
    FIXED_SHARE,
    Repeats,
    extract_article_text,
    placed_texts,
)
from hearthlake.llm.page_tokens import read_page
from hearthlake.llm.workers import ship_library_to_executors
from hearthlake.llm.wrappers import Term, generalize, prune
from hearthlake.operators.joins import even_join, lookup_join
from hearthlake.runtime.scratch import materialize
from hearthlake.runtime.sizes import estimate_task_count

# A task flushes its wrappers at HOSTS_PER_TASK hosts. A host's partial wrappers are first merged per salt bucket.
HOSTS_PER_TASK = 1000
SALT_BUCKETS = 16
_MERGES_PER_PRUNING = 64
_WRAPPER_SCHEMA = "host string, wrapper string"
_TEXT_KEY = ["host", "position", "text"]
_PAGE_TEXTS_SCHEMA = "identity long, texts array<struct<position int, text long>>"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each `host`'s JSON `wrapper`, with its source page count (`n_pages`) and a readable `pattern`.

    `shares` and `repeats` hold the host's `Repeats`, and are null if it has none.
    """
    ship_library_to_executors(pages.sparkSession)

    @arrow_udf("string")
    def format_patterns(host_wrappers: pa.Array, host_shares: pa.Array) -> pa.Array:
        fixed_positions = (
            {
                position
                for position, share in shares.as_py() or ()
                if share > FIXED_PROSE_SHARE
            }
            for shares in host_shares
        )
        rows = zip(host_wrappers, fixed_positions)
        return pa.array(
            (
                _parsed(wrapper.as_py()).pattern(positions)
                for wrapper, positions in rows
            ),
            pa.string(),
        )

    structures = _infer_host_structures(pages)
    wrappers, repeats = _count_repeated_texts(
        structures, _extract_text_hashes(pages, structures)
    )
    wrappers = even_join(wrappers, _collect_repeats(repeats, "host"), ["host"])
    pattern_col = format_patterns("wrapper", "shares").alias("pattern")
    return wrappers.select(
        "host", "wrapper", "n_pages", pattern_col, "shares", "repeats"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add the article `text` and its length `n_chars` to pages with `url` and `html` columns.

    Text blocks appear in page order, one per line, with character references decoded and whitespace collapsed.
    `wrappers` accepts saved output of `infer_wrappers`; by default, wrappers are inferred from `pages`.

    Null or empty HTML yields empty text. If a page's URL is null or has no host, or its host has no wrapper,
    extraction falls back to the page's own structure. Every input row produces an output row, and duplicate pages
    do not cause their text to be treated as boilerplate. Existing `text` and `n_chars` columns are replaced.
    """
    ship_library_to_executors(pages.sparkSession)
    structures = _infer_host_structures(pages) if wrappers is None else wrappers
    text_hashes = _extract_text_hashes(pages, structures)
    if wrappers is None:
        wrappers, repeats = _count_repeated_texts(structures, text_hashes)
    else:
        repeats = wrappers.select("host", inline("repeats"))
    # The number of repeated texts per host is unbounded, so join each page only to the counts of its own texts.
    page_repeats = materialize(
        _collect_repeats(
            lookup_join(text_hashes, repeats, _TEXT_KEY, "inner"), "page_key"
        ),
        "page-repeats",
    )

    @arrow_udf("string")
    def extract_articles(
        pages_html: pa.Array,
        host_wrappers: pa.Array,
        host_shares: pa.Array,
        repeat_counts: pa.Array,
    ) -> pa.Array:
        rows = zip(pages_html, host_wrappers, host_shares, repeat_counts)
        return pa.array(
            (_extract_article(*(value.as_py() for value in row)) for row in rows),
            pa.string(),
        )

    df = pages.select(
        struct("*").alias("given"),
        _extract_host(),
        _page_key(),
        sanitize_text("html").alias("html"),
    )
    df = lookup_join(df, page_repeats, ["page_key"])
    df = lookup_join(df, wrappers.select("host", "wrapper", "shares"), ["host"])
    articles = df.select(
        "given", extract_articles("html", "wrapper", "shares", "repeats").alias("text")
    )
    return flatten_structs(
        articles.select(
            "given",
            struct("text", length("text").cast("long").alias("n_chars")).alias("added"),
        )
    )


def _infer_host_structures(pages: DataFrame) -> DataFrame:
    """Infer each `host`'s `wrapper`, without text values, along with its `n_pages`."""

    def infer_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _to_record_batch,
            _merge_wrappers_by_host(
                (host, _parse_page_structure(html))
                for host, html in _iter_host_pairs(batches)
            ),
        )

    def merge_partial_wrappers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _to_record_batch, _merge_wrappers_by_host(_parse_partial_wrappers(batches))
        )

    def finalize_wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for wrappers in _merge_wrappers_by_host(_parse_partial_wrappers(batches)):
            (wrapper,) = wrappers.values()
            yield _to_record_batch(wrappers).append_column("n_pages", [wrapper.seen])

    partial_wrappers = pages.select(_extract_host(), sanitize_text("html")).mapInArrow(
        infer_partial_wrappers, _WRAPPER_SCHEMA
    )
    by_salted_host = partial_wrappers.withColumn(
        "lane", pmod(F.hash("wrapper"), lit(SALT_BUCKETS))
    ).groupBy("host", "lane")
    by_host = by_salted_host.applyInArrow(
        merge_partial_wrappers, _WRAPPER_SCHEMA
    ).groupBy("host")
    merged_wrappers = by_host.applyInArrow(
        finalize_wrapper, f"{_WRAPPER_SCHEMA}, n_pages long"
    )
    return materialize(
        merged_wrappers.coalesce(estimate_task_count(pages)), "structures"
    )


def _extract_text_hashes(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return each text's `position` and hash (`text`), with its page's `host`, `page_key` and `identity`."""

    @arrow_udf(_PAGE_TEXTS_SCHEMA)
    def hash_page_texts(pages_html: pa.Array, host_wrappers: pa.Array) -> pa.Array:
        text_type = pa.struct({"position": pa.int32(), "text": pa.int64()})
        page_wrapper_pairs = zip(
            (read_page(html.as_py()) for html in pages_html), host_wrappers
        )
        page_texts = (
            (page.identity, placed_texts(page, _parsed(wrapper.as_py())))
            for page, wrapper in page_wrapper_pairs
        )
        return pa.array(
            page_texts,
            pa.struct({"identity": pa.int64(), "texts": pa.list_(text_type)}),
        )

    df = pages.select(_extract_host(), _page_key(), sanitize_text("html").alias("html"))
    df = lookup_join(df, wrappers.select("host", "wrapper"), ["host"], "inner")
    df = materialize(
        df.select("host", "page_key", hash_page_texts("html", "wrapper").alias("page")),
        "placed-texts",
    )
    return df.select("host", "page_key", "page.identity", inline("page.texts"))


def _count_repeated_texts(
    structures: DataFrame, text_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the wrappers with their `shares`, and the repeated texts at fixed positions with their `pages` counts."""
    counts = text_hashes.groupBy(_TEXT_KEY).agg(
        count_distinct("identity").alias("pages")
    )
    counts = materialize(counts.where(col("pages") >= FIXED_PAGES), "text-counts")
    shares = (
        lookup_join(text_hashes, counts, _TEXT_KEY)
        .groupBy("host", "position", "identity")
        .agg(every(isnotnull("pages")).cast("int").alias("repeated"))
        .groupBy("host", "position")
        .agg(avg("repeated").alias("share"))
    )
    shares = materialize(shares.where("share > 0"), "repeated-shares")
    shares_by_host = shares.groupBy("host").agg(
        map_from_entries(collect_list(struct("position", "share"))).alias("shares")
    )
    repeats = lookup_join(
        counts, shares.where(col("share") > FIXED_SHARE), ["host", "position"], "semi"
    )
    return (
        materialize(even_join(structures, shares_by_host, ["host"]), "wrappers"),
        repeats,
    )


def _collect_repeats(repeats: DataFrame, key: str) -> DataFrame:
    return repeats.groupBy(key).agg(
        collect_set(struct("position", "text", "pages")).alias("repeats")
    )


def _parse_page_structure(html: str) -> Term:
    """Parse a page's wrapper and clear its values, which would make the host's wrapper grow with every page."""
    wrapper = read_page(html).wrapper
    for term in wrapper.walk():
        term.values.clear()
    return wrapper


def _extract_article(
    html: str,
    wrapper: str | None,
    shares: list[tuple] | None,
    repeats: list[dict] | None,
) -> str:
    page_counts = {
        (repeat["position"], repeat["text"]): repeat["pages"]
        for repeat in repeats or ()
    }
    return extract_article_text(
        read_page(html), _parsed(wrapper), Repeats(dict(shares or ()), page_counts)
    )


def _page_key() -> Column:
    return xxhash64(_extract_host(), sanitize_text("html")).alias("page_key")


def _extract_host() -> Column:
    host = regexp_extract(
        lower(trim("url")), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return nullif(host, lit("")).alias("host")


def _iter_host_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    """Yield (host, value) pairs from the first two columns, skipping null hosts."""
    return (
        (host.as_py(), value.as_py())
        for batch in batches
        for host, value in zip(batch[0], batch[1])
        if host.is_valid
    )


def _parse_partial_wrappers(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Term]]:
    return (
        (host, Term.from_json(wrapper)) for host, wrapper in _iter_host_pairs(batches)
    )


def _merge_wrappers_by_host(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[dict[str, Term]]:
    by_host: dict[str, Term] = {}
    merge_counts = Counter()
    for host, wrapper in wrappers:
        if by_host.setdefault(host, wrapper) is not wrapper:
            generalize(by_host[host], wrapper)
        if merge_counts[host] % _MERGES_PER_PRUNING == 0:
            prune(by_host[host])
        merge_counts[host] += 1
        if len(by_host) >= HOSTS_PER_TASK:
            yield by_host
            by_host, merge_counts = {}, Counter()
    if by_host:
        yield by_host


def _to_record_batch(wrappers: dict[str, Term]) -> pa.RecordBatch:
    for wrapper in wrappers.values():
        prune(wrapper)
    return pa.record_batch(
        {
            "host": list(wrappers),
            "wrapper": [wrapper.to_json() for wrapper in wrappers.values()],
        }
    )


@lru_cache(maxsize=256)
def _parsed(wrapper: str | None) -> Term | None:
    return wrapper and Term.from_json(wrapper)
