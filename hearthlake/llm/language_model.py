"""Score documents using an n-gram model with stupid backoff (Brants et al., 2007).

Documents are exploded into n-grams of every order, which are counted in hash-partitioned tables. The counts
are joined back to the n-grams, and log scores are summed per document. The model is never held in a single
task or broadcast, so it scales with the corpus.

Words are sequences of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, try_divide

from hearthlake.llm.arrays import (
    ascii_lower,
    extend_hashes,
    strings_to_buffers,
    hash_spans,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    concat_ranges,
    runs,
    sum_per_list,
)
from hearthlake.llm.blocks import Block, Blocks, BlockSummary
from hearthlake.llm.documents import doc_id

SCORES_SCHEMA = "n_words long, n_unknown long, log10_score double"

# Gives a hash collision rate of about one in a million n-grams.
SPARE_KEY_BITS = 20
_WORDS_PER_CHUNK = 1 << 16


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    training: Column | None = None,
) -> DataFrame:
    """Score each document, returning its `doc_id`, `n_words`, `n_unknown`, total `log10_score` and `perplexity`.

    The model is trained on documents where `training` is true (all by default). Scoring is leave-one-out: a
    document's own counts are excluded so that it cannot predict itself. A word's score is the relative frequency of
    the longest remaining n-gram ending in it, multiplied by `backoff` for each context word dropped. Unknown words
    back off once more, to a count of one. Context never crosses document boundaries.

    Null or empty text has no words, a score of 0 and a null perplexity. Each row is a separate document
    regardless of its ID, so duplicate rows predict each other. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("the order must be positive, and the backoff in (0, 1]")
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    blocks = Blocks.of(
        docs,
        struct(doc_id(), is_training.alias("trains")),
        lambda texts, metadata: _encode_words(texts, metadata, order),
    )
    n_training_words = blocks.weight

    def extract_ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
        training_masks = [
            np.repeat(_training_mask(block.given), np.diff(offsets))
            for offsets in _ngram_offsets(block, order)
        ]
        return _ngram_keys(block, order), np.concatenate(training_masks)

    def compute_scores(
        block: Block, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        keys = _ngram_keys(block, order)
        scores = _score_block(
            block, keys, lookup_counts(keys), order, backoff, n_training_words
        )
        return pa.table({"given": block.given, "added": pa.concat_arrays(list(scores))})

    scored_docs = blocks.join_counts(
        extract_ngrams,
        compute_scores,
        blocks.schema_with(SCORES_SCHEMA),
        SPARE_KEY_BITS,
    ).select("given.doc_id", "added.*")
    return scored_docs.withColumn(
        "perplexity", F.pow(10, try_divide(-col("log10_score"), "n_words"))
    )


def _training_mask(metadata: pa.StructArray) -> np.ndarray:
    return metadata.field("trains").to_numpy(zero_copy_only=False)


def _encode_words(
    texts: pa.Array, metadata: pa.StructArray, order: int
) -> BlockSummary:
    """Dictionary-encode a block as its distinct word hashes, each word's index into them, and document lengths."""
    hashes, lengths = [], []
    for chunk in iter_chunks(strings_to_buffers(texts)[1]):
        data, offsets = strings_to_buffers(texts[chunk])
        data = ascii_lower(data)
        words = runs(
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80),
            offsets,
        )
        hashes.append(hash_spans(data, words.starts, words.ends))
        lengths.append(np.diff(words.offsets))
    word_ids, vocabulary = pd.factorize(np.concatenate(hashes))
    lengths = np.concatenate(lengths)
    return BlockSummary(
        [vocabulary, word_ids.astype(np.int32), lengths],
        order * len(word_ids),
        int(lengths[_training_mask(metadata)].sum()),
    )


def _ngram_offsets(block: Block, order: int) -> list[np.ndarray]:
    """Return each document's offsets into the block's keys, as one array per n-gram order."""
    offsets = [lengths_to_offsets(block.arrays[2])]
    for context_length in range(1, order):
        offsets.append(
            offsets[-1][-1]
            + lengths_to_offsets(np.maximum(block.arrays[2] - context_length, 0))
        )
    return offsets


def _ngram_keys(block: Block, order: int) -> np.ndarray:
    """Return a block's n-gram hashes: unigrams first, then bigrams, and so on."""
    vocabulary, word_ids, lengths = block.arrays
    word_hashes = ngram_hashes = vocabulary[word_ids]
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    keys = [word_hashes]
    for context_length in range(1, order):
        ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), word_hashes)
        keys.append(ngram_hashes[positions >= context_length])
    return np.concatenate(keys)


def _score_block(
    block: Block,
    keys: np.ndarray,
    counts: np.ndarray,
    order: int,
    backoff: float,
    n_training_words: int,
) -> Iterator[pa.StructArray]:
    offsets_by_order = _ngram_offsets(block, order)
    for chunk in iter_chunks(offsets_by_order[0], _WORDS_PER_CHUNK):
        lengths = block.arrays[2][chunk]
        is_training = _training_mask(block.given)[chunk]
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        context_counts = np.repeat(
            np.maximum(n_training_words - lengths * is_training, 1), lengths
        )
        frequency = 1 / context_counts
        matched_order = np.zeros_like(positions)
        for context_length, offsets in enumerate(offsets_by_order):
            offsets = offsets[chunk.start : chunk.stop + 1]
            span = slice(offsets[0], offsets[-1])
            doc_indices = parent_indices(offsets)
            doc_ngram_ids, _ = pd.factorize(keys[span] + doc_indices.view(np.uint64))
            leave_one_out_counts = np.zeros_like(positions)
            leave_one_out_counts[positions >= context_length] = (
                counts[span]
                - np.bincount(doc_ngram_ids)[doc_ngram_ids] * is_training[doc_indices]
            )
            is_seen = (leave_one_out_counts > 0) & (context_counts > 0)
            frequency[is_seen], matched_order[is_seen] = (
                leave_one_out_counts[is_seen] / context_counts[is_seen],
                context_length + 1,
            )
            context_counts = np.roll(leave_one_out_counts, 1)
        scores = np.log10(frequency) + (
            np.minimum(positions + 1, order) - matched_order
        ) * np.log10(backoff)
        offsets = lengths_to_offsets(lengths)
        totals = [
            lengths,
            sum_per_list(matched_order == 0, offsets),
            sum_per_list(scores, offsets, np.float64),
        ]
        yield pa.StructArray.from_arrays(
            totals, ["n_words", "n_unknown", "log10_score"]
        )
