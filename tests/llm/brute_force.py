"""Brute-force reference implementations of the operators. Input rows are (doc_id, text) pairs."""

import math
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(items, size: int) -> list[tuple]:
    return list(zip(*(items[offset:] for offset in range(size))))


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def compute_word_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    metrics = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return (
        len(words),
        *metrics,
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def repeats(rows, length: int = 50) -> list[tuple]:
    """Return (doc_id, byte count, removed byte count, removed spans, remaining bytes) for each row."""
    rows, first_seen = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for start in range(len(text) - length + 1):
            first_seen.setdefault(text[start : start + length], rank(doc_id))
    results = []
    for doc_id, text in rows:
        removed = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if first_seen[text[start : start + length]] < rank(doc_id):
                removed[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed))
        results.append(
            (
                doc_id,
                len(text),
                sum(removed),
                spans,
                bytes(byte for byte, masked in zip(text, removed) if not masked),
            )
        )
    return results


def near_duplicate_classes(rows, size: int, percent: int = 80) -> list[tuple]:
    """Return (doc_id, shingle count, cluster ID, kept flag) for each row."""
    tokenized_docs = [
        split_on_whitespace((text or "").translate(_LOWER)) for _, text in rows
    ]
    shingle_sets = [
        set(map(" ".join, windows(words, min(size, len(words)))))
        for words in tokenized_docs
    ]
    clusters = [{i} for i in range(len(rows))]
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            is_candidate = left and 100 * min(len(left), len(right)) >= percent * max(
                len(left), len(right)
            )
            if (
                is_candidate
                and j not in clusters[i]
                and 100 * len(left & right) >= percent * len(left | right)
            ):
                for member in (merged := clusters[i] | clusters[j]):
                    clusters[member] = merged
    cluster_ids = [
        min((rows[member][0] for member in members), key=rank) for members in clusters
    ]
    return [
        (doc_id, len(shingles), cluster_id, doc_id == cluster_id)
        for (doc_id, _), shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def contamination(rows, items, size: int = 13) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched item IDs, contaminated flag) for each row."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(terms(text), min(size, len(terms(text)))):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words = terms(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(words, length)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(hits),
                sorted(matched_ids - {None}),
                bool(hits) and 20 * len(hits) >= len(words),
            )
        )
    return results


def compute_backoff_scores(
    rows, order: int = 3, backoff: float = 0.4, trains=lambda doc_id: True
) -> list[tuple]:
    """Return (doc_id, word count, out-of-vocabulary word count, total log10 score) for each row."""
    tokenized_docs = [terms(text) for _, text in rows]
    per_doc_counts = [
        Counter(
            ngram
            for size in range(1, order + 1)
            for ngram in windows(words, size)
            if trains(doc_id)
        )
        for (doc_id, _), words in zip(rows, tokenized_docs)
    ]
    corpus_counts = Counter()
    for doc_counts, (doc_id, _), words in zip(per_doc_counts, rows, tokenized_docs):
        doc_counts[()] = len(words) * trains(doc_id)
        corpus_counts.update(doc_counts)
    results = []
    for doc_counts, (doc_id, _), words in zip(per_doc_counts, rows, tokenized_docs):
        log10_score = n_unknown = 0
        for end in range(1, len(words) + 1):
            ngram, factor = tuple(words[max(end - order, 0) : end]), 1
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            count = corpus_counts[ngram] - doc_counts[ngram] if ngram else 1
            log10_score += math.log10(
                factor
                * count
                / max(corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]], 1)
            )
            n_unknown += not ngram
        results.append((doc_id, len(words), n_unknown, log10_score))
    return results
