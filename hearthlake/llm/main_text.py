"""Extract a page's article text by aligning the page with its host's wrapper (the induced template).

The wrapper provides information that a single page cannot: which texts belong to the template, which elements
are link lists, and which element holds the long, variable text on this host, even if a given article is short.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from hearthlake.llm.page_tokens import HEADINGS, PROSE_TAGS, Page
from hearthlake.llm.wrappers import GROUP, TEXT, Term, align_terms, apply_model_groups

# Minimum pages with the same text at a position for it to be template text. Plain prose needs more evidence.
FIXED_PAGES, FIXED_PROSE_PAGES = 3, 12
# Articles share lines too, so more than this fraction of the pages with a position must have only repeated text there.
FIXED_SHARE = 0.5
FIXED_PROSE_SHARE = 1 - 1 / FIXED_PROSE_PAGES
MAX_LINK_DENSITY = 0.7
# Weights of template text and of text under the headline when scoring candidate article bodies.
FIXED_WEIGHT, HEADLINE_WEIGHT = 0.02, 4


class Repeats(NamedTuple):
    """Text repetition statistics for a host, computed over all its distinct pages."""

    # Position -> fraction of its pages on which every text there occurs on at least `FIXED_PAGES` pages.
    shares: dict[int, float]
    # (position, text hash) -> page count. Covers at least the texts that could belong to the template.
    pages: dict[tuple[int, int], int]

    @classmethod
    def within(cls, wrapper: Term | None) -> "Repeats":
        """Compute statistics from a wrapper that was generalized in memory, and so holds all its pages' values."""
        texts = (
            {
                term.position: term.values.values()
                for term in wrapper.walk()
                if term.values
            }
            if wrapper
            else {}
        )
        page_counts = Counter(
            (pos, text)
            for pos, pages in texts.items()
            for hashes in pages
            for text in set(hashes)
        )
        shares = {
            pos: sum(
                all(page_counts[pos, text] >= FIXED_PAGES for text in hashes)
                for hashes in pages
            )
            / len(pages)
            for pos, pages in texts.items()
            if pos is not None
        }
        return cls(shares, page_counts)


def extract_article_text(
    page: Page, wrapper: Term | None, repeats: Repeats | None = None
) -> str:
    """Return the page's article text, one block per line. `wrapper` must come from `Term.from_json`."""
    match = _WrapperMatch(page, wrapper, repeats or Repeats.within(wrapper))
    return "\n".join(page.blocks[block] for block in sorted(set(match.article())))


def placed_texts(page: Page, wrapper: Term) -> list[tuple[int, int]]:
    """Return the wrapper position and hash of each text on the page, excluding elements marked as boilerplate."""
    return sorted(set(_WrapperMatch(page, wrapper, Repeats({}, {})).placed_texts()))


class _WrapperMatch:
    """Maps each term of a page to its matching wrapper term. An unmatched term maps to itself."""

    def __init__(self, page: Page, wrapper: Term | None, repeats: Repeats):
        self._root = page.wrapper
        self._hashes = page.hashes
        self._repeats = repeats
        self._page_chars = sum(map(len, page.blocks))
        self._known: dict[Term, Term] = {}
        self._parent: dict[Term, Term] = {}
        self._headlines: list[Term] = []
        self._visit(page.wrapper, wrapper)

    def placed_texts(self) -> Iterator[tuple[int, int]]:
        for term, wrapper_term in self._known.items():
            if wrapper_term.position is not None:
                yield from (
                    (wrapper_term.position, self._hashes[block])
                    for block in term.blocks
                )

    def article(self) -> Iterator[int]:
        body = self._marked_article() or self._likeliest_body()
        # An article interrupted by an advert continues in a sibling element with the same label.
        is_named = "." in body.label and body.tag != "article"
        parts = (
            [term for term in self._parent[body].children if term.label == body.label]
            if is_named
            else [body]
        )
        headlines = [] if self._has_headline(body) else self._headlines[-1:]
        return (block for part in [*headlines, *parts] for block in self._blocks(part))

    def _marked_article(self) -> Term | None:
        """Find the main `<article>`. Teasers and comments also use the tag, but they repeat and lack the headline."""
        articles = [term for term in self._known if term.tag == "article"]
        untitled = (
            []
            if self._headlines
            else [term for term in articles if not self._known[term].repeated]
        )
        titled = list(filter(self._has_headline, articles))
        return max(
            titled or untitled,
            key=lambda term: self._mean(term, term.walk()),
            default=None,
        )

    def _likeliest_body(self) -> Term:
        scope = next((term for term in self._known if term.tag == "main"), self._root)
        containers = [
            term
            for term in scope.walk()
            if term is scope or term.tag == "td" or not self._is_prose(term)
        ]
        body = max(containers, key=self._body_score)
        # If the best container is one of several sections, use their parent as the article body.
        while body is not scope and (
            self._known[body].repeated or GROUP in (body.tag, self._parent[body].tag)
        ):
            body = self._parent[body]
        return body

    def _visit(
        self, term: Term, wrapper_term: Term | None, in_content: bool = False
    ) -> None:
        """Recursively align a term's children with the wrapper, pruning those marked as boilerplate."""
        self._known[term] = wrapper_term or term
        # A heading that is identical across the host is the site name, not a headline.
        if term.tag == "h1" and not any(
            self._is_fixed_position(node, plain=True)
            for node in self._known[term].walk()
        ):
            self._headlines.append(term)
        in_content |= term.tag in ("article", "main")
        model = wrapper_term.children if wrapper_term else []
        pairs, term.children = (
            align_terms(model, apply_model_groups(model, term.children)),
            [],
        )
        for wrapper_child, child in pairs:
            if child and child.furniture and not self._wraps_content(child):
                child = self._title_in(child) if in_content else None
                wrapper_child = None
            if child:
                term.children.append(child)
                self._parent[child] = term
                self._visit(child, wrapper_child, in_content)

    def _wraps_content(self, term: Term) -> bool:
        """Return whether an element marked as boilerplate contains the main content, e.g. a page-wide form."""
        if term.tag not in ("div", "section", "form", "article", "main"):
            return False
        tags = {node.tag for node in term.walk()}
        is_likely_body = (
            term.tag == "article"
            or 2 * sum(node.chars for node in term.walk()) > self._page_chars
        )
        return "main" in tags or "h1" in tags and (is_likely_body or "article" in tags)

    def _blocks(self, region: Term) -> Iterator[int]:
        has_variable_text = any(
            self._own_blocks(term, plain=False) for term in region.walk()
        )
        stack = [(child, True) for child in region.children]
        while stack:
            term, plain = stack.pop()
            if term.tag == TEXT:
                yield from (
                    self._own_blocks(term, plain) if has_variable_text else term.blocks
                )
            elif not self._is_link_list(term) and (
                term.tag != "article" or self._has_headline(term)
            ):
                plain = (
                    term.tag == "h1"
                    or plain
                    and (term.tag == GROUP or term.label in PROSE_TAGS)
                )
                stack.extend((child, plain) for child in term.children)

    def _own_blocks(self, term: Term, plain: bool) -> list[int]:
        """Return a term's blocks, excluding template text that enough pages repeat at a fixed position."""
        wrapper_term = self._known[term]
        if not self._is_fixed_position(wrapper_term, plain):
            return term.blocks
        counts = self._repeats.pages
        limit = FIXED_PROSE_PAGES if plain else FIXED_PAGES
        return [
            block
            for block in term.blocks
            if counts.get((wrapper_term.position, self._hashes[block]), 0) < limit
        ]

    def _is_fixed_position(self, wrapper_term: Term, plain: bool) -> bool:
        return self._repeats.shares.get(wrapper_term.position, 0) > (
            FIXED_PROSE_SHARE if plain else FIXED_SHARE
        )

    def _is_link_list(self, term: Term) -> bool:
        if term.label == "p" or term.tag == GROUP or term.tag in HEADINGS:
            return False
        texts = [self._known[node] for node in term.walk()]
        return sum(text.link_chars for text in texts) > MAX_LINK_DENSITY * sum(
            text.chars for text in texts
        )

    def _is_prose(self, term: Term) -> bool:
        """Return whether a term is prose. Repeated text-only elements count as paragraphs regardless of tag."""
        if term.tag in PROSE_TAGS or term.tag in (TEXT, GROUP):
            return True
        return self._known.get(term, term).repeated and all(
            child.tag == TEXT for child in term.children
        )

    def _running_text(self, term: Term) -> Iterator[Term]:
        yield term
        for child in term.children:
            if self._is_prose(child) and child.tag not in ("table", "h1"):
                yield from self._running_text(child)

    def _body_score(self, container: Term) -> float:
        parent = self._parent.get(container)
        titled = any(
            self._parent[headline] in (container, parent)
            for headline in self._headlines
        )
        return self._mean(container, self._running_text(self._known[container])) * (
            HEADLINE_WEIGHT if titled else 1
        )

    def _mean(self, container: Term, terms: Iterator[Term]) -> float:
        """Return the weighted non-link character count of `terms` across the host, per occurrence of `container`."""
        texts = [self._known.get(term, term) for term in terms if term.tag == TEXT]
        weights = [
            1 - (1 - FIXED_WEIGHT) * self._repeats.shares.get(text.position, 0)
            for text in texts
        ]
        weighted_chars = sum(
            (text.chars - text.link_chars) * weight
            for text, weight in zip(texts, weights)
        )
        return weighted_chars / self._known[container].seen

    @staticmethod
    def _title_in(boilerplate: Term) -> Term | None:
        """Return the headline to keep from a boilerplate element, such as an article's own header."""
        tags = HEADINGS if boilerplate.tag == "header" else {"h1"}
        return next((node for node in boilerplate.walk() if node.tag in tags), None)

    @staticmethod
    def _has_headline(term: Term) -> bool:
        return any(node.tag == "h1" for node in term.walk())
