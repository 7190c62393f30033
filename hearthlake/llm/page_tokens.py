"""Parse possibly malformed HTML into text blocks and a single-page wrapper."""

import heapq
import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

from hearthlake.llm.wrappers import TEXT, Term, collapse_repeats

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Prose elements, boilerplate elements, and the other elements that end a text block.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr th td figure figcaption".split()
)
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | BOILERPLATE_TAGS
    | frozenset("main article section div center address details summary".split())
)
_BREAK_TAGS = frozenset("br hr body".split())

# Words in a class, id or role attribute that mark adverts and other boilerplate.
ADVERT_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search header masthead banner footer
    contentinfo sidebar complementary widget related recommended share sharing social tags cookie cookies consent notice
    alert popup modal dialog newsletter subscribe signup login comment comments reply replies discussion""".split()
)
# A class that starts with one of these, such as "has-sidebar", is a modifier and does not identify the element.
_MODIFIER_WORDS = frozenset("has with without no is tag category".split())

# Open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Wrappers are traversed recursively, so nesting is capped: from depth `_DEEPEST`, an element whose subtree height
# reaches `_TALLEST` is flattened into its parent on close. Boilerplate and articles may have twice that height.
_DEEPEST, _TALLEST = 100, 20

_TOKEN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|svg|iframe|select)(?=[\s>])[^>]*+(?<!/).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Python rejects integers with thousands of digits. Truncating to eight is safe, as that exceeds every code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    wrapper: Term
    blocks: list[str]
    hashes: list[int]
    identity: int


def read_page(html: str) -> Page:
    """Parse HTML, flattening inline markup and dropping comments, scripts, styles, controls and hidden text."""
    parser = _PageParser()
    tokens = _TOKEN.split(html)
    parser.text(tokens[0])
    for closing, tag, attributes, text in zip(
        tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    return parser.page()


class _PageParser:
    def __init__(self):
        self._open = [Term("html", "html")]
        self._open_tags = Counter()
        # Subtree height of each element nested deeper than `_DEEPEST`.
        self._heights: Counter[Term] = Counter()
        self._blocks: list[str] = []
        self._headlines: list[str] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        # Open inline tags whose text is suppressed, including nested tags of the same name.
        self._muted: list[str] = []

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            label, words, hidden = _describe_element(tag, attributes)
            element = Term(
                tag,
                label,
                hidden
                or tag in BOILERPLATE_TAGS
                or not words.isdisjoint(BOILERPLATE_WORDS),
            )
            self._open[-1].children.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif (
            tag in self._muted
            or tag == "button"
            or tag in ("span", "ins")
            and _is_hidden_or_advert(attributes)
        ):
            self._muted.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self._open_tags[tag]:
                while self._close().tag != tag:
                    pass
        elif tag == "a":
            self._in_link = False
        elif tag in self._muted:
            self._muted.remove(tag)

    def text(self, text: str) -> None:
        if not self._muted:
            self._parts.append(unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)))
            if self._in_link:
                self._link_chars += len(text.strip())

    def page(self) -> Page:
        self._end_block()
        while self._open:
            root = self._close()
        # Fingerprint the headline and longest blocks, so that duplicates of an article count as one page.
        fingerprint = _hash(
            "\n".join([*self._headlines, *heapq.nlargest(2, self._blocks, key=len)])
        )
        hashes = list(map(_hash, self._blocks))
        for term in root.walk():
            if term.blocks:
                term.values[fingerprint] = [hashes[block] for block in term.blocks]
        return Page(root, self._blocks, hashes, fingerprint)

    def _close(self) -> Term:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if len(self._open) >= _DEEPEST and self._dissolve_if_tall(element):
            return element
        if len(element.children) > 1:
            element.children = collapse_repeats(element.children)
        elif (
            not element.children
            and self._open
            and element.tag not in ("article", "main")
        ):
            self._open[-1].children.pop()
        return element

    def _dissolve_if_tall(self, element: Term) -> bool:
        """Replace an element at the height limit with its children, propagating its boilerplate flag to them."""
        parent = self._open[-1]
        height = self._heights.pop(element, 0)
        has_higher_limit = element.furniture or element.tag in ("article", "main")
        should_flatten = height >= _TALLEST * (2 if has_higher_limit else 1)
        if element.children:
            self._heights[parent] = max(
                self._heights[parent], height if should_flatten else height + 1
            )
        if should_flatten:
            for child in element.children if element.furniture else ():
                if not child.furniture:
                    child.furniture, child.label = True, f"{child.label}.furniture"
            parent.children[-1:] = element.children
        return should_flatten

    def _end_block(self) -> None:
        if self._parts and (block := " ".join("".join(self._parts).split())):
            text = Term(
                TEXT,
                TEXT,
                chars=len(block),
                link_chars=min(self._link_chars, len(block)),
                blocks=[len(self._blocks)],
            )
            self._open[-1].children.append(text)
            self._blocks.append(block)
            if self._open[-1].tag == "h1":
                self._headlines.append(block)
        self._parts, self._link_chars, self._muted = [], 0, []


@lru_cache(maxsize=4096)
def _describe_element(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's label without page-specific numbers, its identifying words, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "")
        for name in ("class", "role") + ("id",) * (tag not in HEADINGS)
    ).split()
    parts = [
        re.findall("[a-z0-9]+", re.sub("(?<=[a-z])(?=[A-Z])", "-", name).lower())
        for name in names
    ]
    words = frozenset(
        word
        for part in parts
        if part and part[0] not in _MODIFIER_WORDS
        for word in part
    )
    hidden = (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    )
    label = ".".join(
        [
            tag,
            *sorted({re.sub(r"[-_]\d+|\d{3,}$", "", name)[:40] for name in names})[:4],
            *["hidden"] * hidden,
        ]
    )
    return label, words, hidden


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _is_hidden_or_advert(attributes: str) -> bool:
    _, words, hidden = _describe_element("span", attributes)
    return hidden or not words.isdisjoint(ADVERT_WORDS)
