"""Wrapper induction: infer union-free regular expressions over the tags and text of a host's pages.

A wrapper starts as one page's token stream and is aligned with each subsequent page (Crescenzi, Mecca and
Merialdo, 2001). A text mismatch produces a slot. A tag mismatch produces a repeated group if the extra
terms repeat the preceding ones, and an optional group otherwise. Two wrappers align in the same way, so
each task can infer its own and the results can be merged.
"""

import heapq
import json
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from itertools import count

TEXT, GROUP = "#text", "#group"

# Maximum number of elements in a repeated group, such as a heading and its paragraphs.
MAX_GROUP_LENGTH = 4
# Beyond these limits, a wrapper's rarest optional terms are pruned and the page's own structure is used instead.
MOST_TERMS, MOST_CHILDREN = 2000, 96
# Sequences with more term pairs than this are concatenated instead of aligned.
_MAX_PAIRS = 100_000


@dataclass(slots=True, eq=False)
class Term:
    """An element, group or text node, with totals aggregated over its `seen` matches."""

    tag: str
    label: str
    furniture: bool = False
    optional: bool = False
    repeated: bool = False
    seen: int = 1
    chars: int = 0
    link_chars: int = 0
    # Text nodes only: block hashes, keyed by page hash.
    values: dict[int, list[int]] = field(default_factory=dict)
    children: list["Term"] = field(default_factory=list)
    # Text nodes in a single-page wrapper only: indices of the page blocks that the node covers.
    blocks: list[int] = field(default_factory=list)
    # Set when loaded from JSON: the term's pre-order index, used as the key for counting its texts.
    position: int | None = None

    def walk(self) -> Iterator["Term"]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(reversed(term.children))

    def pattern(self, fixed_positions: Container[int] = ()) -> str:
        """Render the expression, e.g. `<ul>(<li>#SLOT</li>)+</ul>`. `fixed_positions` identifies template text."""
        inner = "".join(child.pattern(fixed_positions) for child in self.children)
        if self.tag == TEXT:
            is_constant = (
                len(self.values) > 1 and len(set(map(tuple, self.values.values()))) == 1
            )
            inner = (
                "#FIXED" if is_constant or self.position in fixed_positions else "#SLOT"
            )
        elif self.tag != GROUP:
            inner = f"<{self.label}>{inner}</{self.tag}>"
        quantifier = (
            ("*" if self.optional else "+") if self.repeated else "?" * self.optional
        )
        return f"({inner}){quantifier}" if quantifier else inner

    def to_json(self) -> str:
        def serialize(term: Term) -> list:
            flags = [int(term.furniture), int(term.optional), int(term.repeated)]
            totals = [term.seen, term.chars, term.link_chars]
            return [
                term.tag,
                term.label,
                *flags,
                *totals,
                list(term.values.items()),
                list(map(serialize, term.children)),
            ]

        return json.dumps(serialize(self), separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Term":
        def deserialize(fields: list) -> Term:
            *scalar_fields, values, children = fields
            return cls(*scalar_fields, dict(values), list(map(deserialize, children)))

        wrapper = deserialize(json.loads(text))
        for position, term in enumerate(wrapper.walk()):
            term.position = position
        return wrapper


def generalize(wrapper: Term, other: Term, same_page: bool = False) -> None:
    """Generalize `wrapper` in place to also match `other`, which has the same label. Do not reuse `other` afterwards."""
    wrapper.seen += other.seen
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    if wrapper.tag == TEXT:
        _merge_text(wrapper, other, same_page)
        return
    terms = []
    for left, right in align_terms(
        apply_model_groups(other.children, wrapper.children),
        apply_model_groups(wrapper.children, other.children),
    ):
        if left and right:
            generalize(left, right, same_page)
        else:
            (left or right).optional = True
        terms.append(left or right)
    wrapper.children = terms if same_page else _most_frequent_terms(terms)


def align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two sequences by label, maximizing match count plus similarity. Unmatched terms are paired with None."""
    if len(left) == len(right) and all(a.label == b.label for a, b in zip(left, right)):
        return list(zip(left, right))
    i = j = 0
    pairs = []
    if len(left) * len(right) <= _MAX_PAIRS:
        scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
        for row in reversed(range(len(left))):
            for column in reversed(range(len(right))):
                scores[row][column] = max(
                    scores[row + 1][column], scores[row][column + 1]
                )
                if left[row].label == right[column].label:
                    match_score = (
                        scores[row + 1][column + 1]
                        + 1
                        + _jaccard_similarity(left[row], right[column])
                    )
                    scores[row][column] = max(scores[row][column], match_score)
        while i < len(left) and j < len(right):
            same_label = left[i].label == right[j].label
            if same_label and scores[i][j] == scores[i + 1][
                j + 1
            ] + 1 + _jaccard_similarity(left[i], right[j]):
                pairs.append((left[i], right[j]))
            else:
                pairs.append(
                    (left[i], None)
                    if scores[i][j] == scores[i + 1][j]
                    else (None, right[j])
                )
            i, j = i + (pairs[-1][0] is not None), j + (pairs[-1][1] is not None)
    return [
        *pairs,
        *((term, None) for term in left[i:]),
        *((None, term) for term in right[j:]),
    ]


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse each run of similar elements, then each run of similar sequences, into one repeated term."""
    for size in range(1, MAX_GROUP_LENGTH + 1):
        if len(terms) < 2 * size:
            break
        collapsed, start = [], 0
        while start < len(terms):
            candidate = terms[start : start + size]
            end = start + size
            while end + size <= len(terms) and all(
                map(_repeats, candidate, terms[end : end + size])
            ):
                for left, right in zip(candidate, terms[end : end + size]):
                    generalize(left, right, same_page=True)
                end += size
            if end == start + size:
                collapsed.append(terms[start])
                start += 1
            else:
                collapsed.append(candidate[0] if size == 1 else _make_group(candidate))
                collapsed[-1].repeated, start = True, end
        terms = collapsed
    return terms


def apply_model_groups(model: list[Term], terms: list[Term]) -> list[Term]:
    """Return `terms` with each sequence that matches one of the groups in `model` wrapped in a group."""
    for label in dict.fromkeys(term.label for term in model if term.tag == GROUP):
        grouped, start = [], 0
        while start < len(terms):
            sizes = (
                range(2, MAX_GROUP_LENGTH + 1)
                if label.startswith(terms[start].label, 1)
                else ()
            )
            size = next(
                (
                    size
                    for size in sizes
                    if _group_label(terms[start : start + size]) == label
                ),
                1,
            )
            grouped.append(
                terms[start] if size == 1 else _make_group(terms[start : start + size])
            )
            start += size
        terms = grouped
    return terms


def prune(wrapper: Term) -> None:
    """Prune the wrapper in place to its `MOST_TERMS` most frequent terms."""
    retained, tiebreaker = set(), count(1)
    heap = [(0, 0, wrapper)]
    while heap and len(retained) < MOST_TERMS:
        retained.add(term := heapq.heappop(heap)[2])
        for child in _most_frequent_terms(term.children):
            heapq.heappush(heap, (-child.seen, next(tiebreaker), child))
    for term in retained:
        term.children = [child for child in term.children if child in retained]


def _merge_text(target: Term, other: Term, same_page: bool) -> None:
    target.chars += other.chars
    target.link_chars += other.link_chars
    if same_page:
        target.blocks += other.blocks
    else:
        target.values |= other.values


def _most_frequent_terms(terms: list[Term]) -> list[Term]:
    if len(terms) <= MOST_CHILDREN:
        return terms
    top_terms = set(heapq.nlargest(MOST_CHILDREN, terms, key=lambda term: term.seen))
    return [term for term in terms if term in top_terms]


def _jaccard_similarity(one: Term, other: Term) -> float:
    labels = {child.label for child in one.children}
    other_labels = {child.label for child in other.children}
    return (
        1.0
        if labels == other_labels
        else len(labels & other_labels) / len(labels | other_labels)
    )


def _repeats(one: Term, other: Term) -> bool:
    """Return whether two siblings have the same label and similar children.

    The label alone is not enough: a menu and an article in plain divs do not form a list.
    """
    return one.label == other.label and _jaccard_similarity(one, other) > 0.5


def _make_group(terms: list[Term]) -> Term:
    return Term(
        GROUP,
        _group_label(terms),
        seen=min(term.seen for term in terms),
        children=terms,
    )


def _group_label(terms: list[Term]) -> str:
    return f"({' '.join(term.label for term in terms)})"
