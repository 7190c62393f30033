"""Tests for HTML text extraction. The sites and their reader comments are synthetic."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthlake.llm import queries
from hearthlake.llm.html_extraction import extract_main_text, infer_wrappers
from hearthlake.llm.main_text import extract_article_text
from hearthlake.llm.page_tokens import read_page
from hearthlake.llm.wrappers import MOST_TERMS, Term, generalize, prune
from tests.llm.corpus import generate_text
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header><div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{title}</h1><p>By {name}</p></header>{first}<aside>{advert}</aside>{rest}
        <footer>{menu}</footer><section id="comments">{comments}</section></article></main><footer>Imprint</footer>""",
    "named": """<form><div class="page has-sidebar"><div id="topMenu">{menu}</div><div class="post-{number} post">
        <h1>{title}</h1><div class="entry">{first}<div class="ad-slot">{advert}</div>{rest}</div></div>
        <div class="comment-list">{comments}</div><div class="sidebar"><p>{advert}</p></div></div></form>""",
    "obscure": """<div class="k1">{menu}</div><div class="k2"><p>{terms}</p></div><div class="k3"><div class="k4">
        <h1>{title}</h1>{first}<div class="k5">Tell a friend about this story</div>{rest}
        <div class="k6">{menu}</div></div><div class="k7">{comments}</div></div><div class="k8">{advert}</div>""",
    "misleading": """<div class="z1"><h1>The Site</h1></div><div class="z2"><h2>{title}</h2>{first}{rest}</div>
        <div class="z3"><article><p>{advert}</p></article><article><p>{name}</p></article></div>""",
    "apart": """<div class="y1"><h1>{title}</h1></div><article>{first}{rest}</article><div>{advert}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div><p>{terms}</p></div>""",
    "table": """<table><tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<tr><td>{terms}</table>""",
    "interrupted": """<div class="q1"><h1>{title}</h1></div><div class="q2">{first}</div><div class="q3">{advert}</div>
        <div class="q2">{rest}</div><div class="q4"><p>{terms}</p></div>""",
}


def make_site_page(layout: str, page_id: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    rng = random.Random(page_id)

    def random_text(min_words: int, max_words: int) -> str:
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    title, first, *rest = [
        random_text(3, 6),
        *(random_text(15, 60) for _ in range(rng.randint(1, 7))),
    ]
    tags = rng.choices(
        ["<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>"], k=len(rest)
    )
    page = LAYOUTS[layout].format(
        number=page_id,
        title=title,
        name=random_text(2, 2),
        first="<p>{} <a href='/x'>{}</a>\n {}</p>".format(*first.split(" ", 2)),
        rest="".join(tag.format(block) for tag, block in zip(tags, rest)),
        menu="<ul>"
        + "".join(
            f"<li><a href='/'>{random_text(1, 5)}</a>" for _ in range(rng.randint(2, 6))
        )
        + "</ul>",
        advert=random_text(5, 12),
        terms=generate_text("terms", 400),
        comments="".join(
            f"<div class='r'><b>{random_text(1, 1)}</b><p>{random_text(10, 70)}</p></div>"
            for _ in range(rng.randrange(9))
        ),
    )
    page = f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{page}</body></html>"
    return page, "\n".join([title, first, *rest])


def build_wrapper(pages) -> Term:
    wrapper, *others = (read_page(page).wrapper for page in pages)
    for other in others:
        generalize(wrapper, other)
    return Term.from_json(wrapper.to_json())


def test_generalizes_mismatches_to_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><div>Ann</div><dl><dt>A<dd>1</dl>",
        "<h1>Books</h1><p>New!</p><div>Bob</div><dl><dt>B<dd>2<dt>C<dd>3</dl>",
    ]
    expected = "<html><h1>#FIXED</h1>(<p>#SLOT</p>)?<div>#SLOT</div><dl>(<dt>#SLOT</dt><dd>#SLOT</dd>)+</dl></html>"
    assert (
        build_wrapper(pages).pattern()
        == build_wrapper(reversed(pages)).pattern()
        == expected
    )


@pytest.mark.parametrize("size", [4, 40])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_articles_from_training_and_unseen_pages(layout, size):
    pages = [make_site_page(layout, page_id) for page_id in range(size + 20)]
    wrapper = build_wrapper(page for page, _ in pages[:size])
    assert [extract_article_text(read_page(page), wrapper) for page, _ in pages] == [
        article for _, article in pages
    ]


def test_removing_unlabeled_boilerplate_requires_wrapper():
    page, article = make_site_page("obscure", 1)
    assert extract_article_text(read_page(page), None) != article


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            "<P TITLE='a > b'>caf&eacute;&nbsp;&#233;&#x41;\n<B>bo</B>ld &amp;lt;<!-- <p>no --><BR>next",
            "café éA bold &lt;\nnext",
        ),
        (
            "<p>a<script>'</p><p>no'</script>b<style>p{}</style>"
            "<button>No</button><span hidden><span>x</span>y</span>c",
            "abc",
        ),
        ("<p>same<p>same</i></div><p>cut off <a href='", "same\nsame\ncut off"),
        ("<article></article><div>not the article</div>", ""),
        ("<nav>menu</nav><script>never closed <p>no", ""),
        ("<div>" * 3000 + "deep", "deep"),
        (
            "<div><section><h2>A</h2><p>one</p></section><section><h2>B</h2><p>two</p></section></div>",
            "A\none\nB\ntwo",
        ),
    ],
)
def test_handles_edge_case_markup(page, text):
    assert extract_article_text(read_page(page), build_wrapper([page])) == text


@pytest.mark.parametrize("depth", [98, 110, 150, 3000])
@pytest.mark.parametrize(
    "page",
    [
        "<div><article>{opened}<p>one</p>{closed}<p>two</p></article></div><p>outside</p>",
        "<article>{opened}<p>one<nav>menu</nav><div class=ad><p>advert</div><p>two</article>",
        "<article><p>one</p>{opened}<aside>{opened}aside{closed}more</aside>{closed}<p>two</p></article>",
        "{opened}<div>outside</div><form><article><h1>one</h1>{opened}two</article></form><footer>imprint</footer>",
        "<article>{opened}one{menus}{closed}two</article>",
    ],
)
def test_deep_nesting_preserves_element_classification_and_end_tags(page, depth):
    page = page.format(
        opened="<div>" * depth,
        menus="<div class=menu>menu" * depth,
        closed="</div>" * depth,
    )
    assert (
        extract_article_text(read_page(page), build_wrapper([page, page])) == "one\ntwo"
    )


MARKUP_FRAGMENTS = "<div> </div> <p> </p> <h1> <h2> <li> <td> <article> </article> <main> <header> <form> <br> x y".split()
TAG_SOUP = st.lists(
    st.sampled_from(
        [
            *MARKUP_FRAGMENTS,
            "<div class=a>",
            "<div class=ad>",
            "<a href>",
            "<!--",
            "<",
            ">",
        ]
    ),
    max_size=40,
).map("".join)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TAG_SOUP, min_size=2, max_size=5))
def test_tag_soup_output_is_subsequence_of_page_blocks(pages):
    wrapper = build_wrapper(pages[1:])
    for page in map(read_page, pages):
        blocks = iter(page.blocks)
        assert all(
            line in blocks for line in extract_article_text(page, wrapper).splitlines()
        )


def test_host_without_template_has_bounded_wrapper_and_preserves_text():
    def make_page(page_id: int) -> str:
        parts = (
            f"<div class=a{part}x><p class=b{page_id}x>text {page_id} {part}</p></div>"
            for part in range(120)
        )
        return f"<article>{''.join(parts)}</article>"

    wrapper = build_wrapper(map(make_page, range(30)))
    prune(wrapper)
    assert len(list(wrapper.walk())) <= MOST_TERMS
    assert extract_article_text(read_page(make_page(29)), wrapper).splitlines() == [
        f"text 29 {part}" for part in range(120)
    ]


def test_extracts_articles_from_corpus_pages(spark, corpus_dir, table):
    def parse_article(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in table("pages", "page_id", "url", "html")
    ]
    assert to_multiset(queries.page_texts(spark, corpus_dir)) == to_multiset(expected)


def test_handles_hosts_across_partitions_and_edge_case_rows(
    frame, with_clashes, either_size
):
    rows = [
        (n, f"HTTP://me@{layout}.example:80/{n}", *make_site_page(layout, n))
        for layout in LAYOUTS
        for n in range(12)
    ]
    rows += [(1, "https://copies.example/", *make_site_page("named", 1))] * 30
    paragraphs = [generate_text(seed, 20) for seed in range(8000)]
    rows += [
        (None, None, "<p>no url", "no url"),
        (2, "::", "<p>😀", "😀"),
        (3, "http://bare.example", None, ""),
        (3, "", "", ""),
    ]
    rows += [
        (
            4,
            "http://long.example",
            "<p>" + "<p>".join(paragraphs),
            "\n".join(paragraphs),
        )
    ]
    pages_df = with_clashes(frame(rows, f"{PAGE_SCHEMA}, text string")).repartition(5)
    extracted_df = extract_main_text(pages_df).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(extracted_df) == to_multiset(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def test_drops_boilerplate_by_per_text_frequency_across_all_pages(frame, either_size):
    def make_row(
        host: str, page_id: int, markup: str, line: str, retained: bool
    ) -> tuple:
        title, first, last = (
            generate_text(f"{page_id} {size}", size) for size in (4, 30, 40)
        )
        page = f"<article><h1>{title}</h1><p>{first}</p>{markup.format(line)}<p>{last}</p></article>"
        return (
            page_id,
            f"http://{host}.example",
            page,
            "\n".join([title, first, *[line] * retained, last]),
        )

    rows = []
    div_template = "<div class='k5'>{}</div>"
    for n in range(200):
        rows += [
            make_row(
                "rotating", n, div_template, generate_text(n % 20, 6), retained=False
            ),
            make_row(
                "worded",
                n,
                "<blockquote>{}</blockquote>",
                generate_text(n % 3, 6),
                retained=False,
            ),
            make_row(
                "often",
                n,
                div_template,
                generate_text(n if n % 10 < 4 else "shared", 6),
                retained=n % 10 < 4,
            ),
            make_row(
                "mostly",
                n,
                div_template,
                generate_text(n if n % 10 < 1 else "shared", 6),
                retained=n % 10 < 1,
            ),
            make_row(
                "quoting",
                n,
                "<p>{}</p>",
                generate_text(n if n % 3 else "shared", 6),
                retained=True,
            ),
        ]
    extracted_df = extract_main_text(
        frame(rows, f"{PAGE_SCHEMA}, expected string").repartition(5)
    )
    assert extracted_df.where("text = expected").count() == len(rows)


def test_near_duplicate_pages_retain_shared_headline_and_paragraph(frame):
    seeds = ["copied" if n % 3 else n for n in range(60)]
    articles = [
        (
            generate_text(seed, 4),
            generate_text(f"{seed} a", 30),
            generate_text(f"{n} b", 40),
        )
        for n, seed in enumerate(seeds)
    ]
    template = "<article><h1>{}</h1><p>{}</p><p>{}</p></article>"
    rows = [
        (n, "http://a.example", template.format(*article))
        for n, article in enumerate(articles)
    ]
    assert to_multiset(
        extract_main_text(frame(rows, PAGE_SCHEMA)).select("text")
    ) == to_multiset(("\n".join(article),) for article in articles)


def test_reuses_inferred_wrappers_for_new_pages(frame):
    training_rows, new_rows = (
        [(n, "http://a.example/", make_site_page("obscure", n)[0]) for n in page_ids]
        for page_ids in (range(9), [50])
    )
    wrappers_df = infer_wrappers(frame(training_rows, PAGE_SCHEMA).repartition(3))
    assert wrappers_df.select("host", "n_pages").collect() == [("a.example", 9)]
    assert (
        extract_main_text(frame(new_rows, PAGE_SCHEMA), wrappers_df).first().text
        == make_site_page("obscure", 50)[1]
    )


def test_handles_empty_input(frame):
    assert extract_main_text(frame([], PAGE_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("digits", "character"),
    [("9" * 5000, "\ufffd"), ("0" * 5000, "\ufffd"), ("0" * 5000 + "233", "é")],
    ids=["too large", "zero", "padded"],
)
def test_decodes_numeric_character_references_of_any_length(digits, character):
    assert read_page(f"<p>a&#{digits};b</p>").blocks == [f"a{character}b"]
