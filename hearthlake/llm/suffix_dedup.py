"""Remove passages that also occur in an earlier document, using a partitioned suffix array.

Suffixes are partitioned by their window's anchor and shuffled as segments; see `hearthlake.llm.segments`.

1. Count anchors across the corpus, skipping exact duplicates of earlier texts, which add no new windows and are
   removed in full. A window with a unique anchor cannot be a duplicate, which rules out most text.
2. Shuffle the remaining segments by anchor. Each block emits each distinct segment once, and the windows of a
   hot anchor are partitioned individually, so common passages and phrases do not cause partition skew.
3. Sort each suffix array partition with the deep-shallow algorithm. Equal windows are then adjacent,
   and all except those in the earliest document are duplicates.
4. Shuffle the duplicates back to their blocks as bitmasks, and remove them there.

Full texts are compared by SHA-256. Other hashes only co-locate windows, which are then compared byte for byte.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from hearthlake.functions.columns import column
from hearthlake.llm.arrays import (
    buffers_to_strings,
    strings_to_buffers,
    min_per_group,
    dictionary_encode,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    runs,
    sum_per_list,
)
from hearthlake.llm.blocks import Block, Blocks, BlockSummary, compress_arrays, unpacked
from hearthlake.llm.documents import doc_id, aggregate_for_skew_join, flatten_structs
from hearthlake.llm.segments import MAX_WINDOWS, SegmentContents, Segments, Windows
from hearthlake.llm.suffix_sort import sort_suffixes

REMOVALS = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

SEGMENTS_PER_PARTITION = 1 << 17
HOT_ANCHOR = 1 << 15
BLOCKS_PER_LANE = 1 << 14

# A false positive on a duplicate anchor only costs shuffling its segment.
_SPARE_KEY_BITS = 8
_LAST_ID = np.iinfo(np.int64).max

# Each block also emits one metadata row that is routed back to it, with its segment positions in `places`.
_SEGMENT_ROWS = "partition long, block long, segment long, content binary, doc_id long, places binary"
_REPEAT_ROWS = "block long, segment long, repeats int, places binary"


def remove_duplicate_spans(
    docs: DataFrame, length: int = 50, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a `length`-byte window that also occurs in a document with a smaller `doc_id`.

    Replaces `text` with `n_bytes`, `n_removed`, the removed byte `spans` and the remaining bytes in `kept`.
    With `whole_characters`, partially removed characters are removed entirely, so `kept` is valid UTF-8.
    Duplicates are detected on the original input and never span documents. Repeats within a document are ignored.

    Null text is treated as empty, and text shorter than `length` is unchanged. Rows with the same ID are not
    deduplicated against each other, and null IDs sort last. Other columns are preserved unless an output column
    has the same name.
    """
    if length < 1:
        raise ValueError("the length must be positive")
    windows = Windows(length)

    def summarize(texts: pa.Array, _: pa.StructArray) -> BlockSummary:
        data, offsets = strings_to_buffers(texts)
        return BlockSummary([data, offsets], 2 * len(data) // (windows.per_anchor + 1))

    passthrough_cols = struct(
        *[column(name) for name in docs.columns if name.lower() != "text"]
    )
    doc_metadata = struct(
        doc_id(),
        unhex(sha2("text", 256)).alias("digest"),
        passthrough_cols.alias("others"),
    )
    blocks = Blocks.of(docs, doc_metadata, summarize).marking(_find_exact_duplicates)
    n_partitions = blocks.n_keys // SEGMENTS_PER_PARTITION + 1
    hot_threshold = HOT_ANCHOR

    def get_anchor_keys(block: Block) -> tuple[np.ndarray, None]:
        return windows.segments(*block.arrays, block.marked).key, None

    def emit_segments(
        block: Block, lookup_counts: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Table:
        segments = windows.segments(*block.arrays, block.marked)
        counts = lookup_counts(segments.key)
        regular_segments = segments.at((counts > 1) & (counts <= hot_threshold))
        hot_segments = segments.at(counts > hot_threshold)
        return _build_segment_rows(
            block.number,
            *_deduplicate_block_segments(
                block, windows, regular_segments, hot_segments
            ),
            n_partitions,
        )

    segments_df = blocks.join_counts(
        get_anchor_keys, emit_segments, _SEGMENT_ROWS, _SPARE_KEY_BITS
    )
    segments_df = _deduplicate_within_buckets(
        segments_df, -(-blocks.n_blocks // BLOCKS_PER_LANE), n_partitions, length
    )
    duplicates_df = segments_df.groupBy("partition").applyInArrow(
        lambda rows: _find_duplicate_windows(rows, length), _REPEAT_ROWS
    )
    cogrouped = blocks.rows.groupBy("block").cogroup(duplicates_df.groupBy("block"))
    deduped_df = cogrouped.applyInArrow(
        lambda block_row, results: _remove_duplicate_bytes(
            Block.of(block_row), results, length, whole_characters
        ),
        blocks.schema_with(REMOVALS),
    )
    return flatten_structs(deduped_df.withColumn("given", col("given.others")))


def drop_duplicate_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove duplicate passages from `text`, and update the `n_chars` column if present.

    Documents left empty or whitespace-only are dropped. Documents with nothing removed are returned unchanged.
    """
    # Wrap the columns in a struct so that none is overwritten. Its text field is emptied, preserving nulls.
    doc = struct("*").withField("text", substring("text", 1, 0)).alias("doc")
    deduped_df = remove_duplicate_spans(
        docs.select(doc, "doc_id", "text"), length, whole_characters=True
    )
    is_changed = col("n_removed") > 0
    text = col("kept").cast("string")
    doc = col("doc").withField("text", concat("doc.text", text))
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        doc = doc.withField(
            "n_chars",
            when(is_changed, F.length(text).cast(n_chars_type)).otherwise(
                col("doc.n_chars")
            ),
        )
    return (
        deduped_df.where(~is_changed | text.rlike(r"\S"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    sort_key = coalesce("doc_id", lit(_LAST_ID))
    duplicate_groups_df = aggregate_for_skew_join(
        docs, "digest", F.min(sort_key).alias("first"), count("*").alias("copies")
    ).where("copies > 1")
    return docs.join(duplicate_groups_df, "digest").where(sort_key > col("first"))


def _deduplicate_block_segments(
    block: Block, windows: Windows, regular_segments: Segments, hot_segments: Segments
) -> tuple[list[SegmentContents], Segments]:
    """Return the segment batches to shuffle, and the segments already found in an earlier document of the block."""
    data, offsets = block.arrays
    doc_ids = pc.fill_null(block.given.field("doc_id"), _LAST_ID).to_numpy()
    hot_batches = list(windows.contents(data, offsets, doc_ids, hot_segments))
    single_windows = windows.one_by_one(
        data, Segments.joined([batch.first for batch in hot_batches])
    )
    batches = list(
        windows.contents(
            data, offsets, doc_ids, Segments.joined([regular_segments, single_windows])
        )
    )
    return batches, Segments.joined([batch.later for batch in (*hot_batches, *batches)])


def _build_segment_rows(
    block: int,
    batches: list[SegmentContents],
    local_duplicates: Segments,
    n_partitions: int,
) -> pa.Table:
    rows, segment_ids = [], [np.empty(0, np.int64)]
    for batch, first_id in zip(
        batches, lengths_to_offsets([len(batch.texts) for batch in batches])
    ):
        partition = np.empty(len(batch.texts), np.int64)
        partition[batch.numbers] = batch.first.key % np.uint64(n_partitions)
        routing_cols = {
            "partition": partition,
            "segment": first_id + np.arange(len(partition)),
        }
        rows.append(
            pa.table(
                routing_cols
                | {"content": batch.texts.cast(pa.binary()), "doc_id": batch.earliest}
            )
        )
        segment_ids.append(first_id + batch.numbers)

    index_arrays = (
        Segments.joined([batch.first for batch in batches]).start,
        np.concatenate(segment_ids),
        local_duplicates.start,
    )
    encoded_positions = compress_arrays(
        [
            *(np.diff(values, prepend=0) for values in index_arrays),
            local_duplicates.windows,
        ]
    )
    metadata_row = {
        "partition": [block % n_partitions],
        "segment": pa.nulls(1, pa.int64()),
        "content": pa.nulls(1, pa.binary()),
        "doc_id": pa.nulls(1, pa.int64()),
        "places": [encoded_positions],
    }
    rows = pa.concat_tables([pa.table(metadata_row), *rows], promote_options="default")
    return rows.add_column(1, "block", pa.repeat(block, len(rows)))


def _deduplicate_within_buckets(
    rows: DataFrame, n_buckets: int, n_partitions: int, length: int
) -> DataFrame:
    """Deduplicate segments within each bucket of blocks, so that partition size does not grow with the corpus.

    Later duplicates get their `repeats` mask here and their content is set to null. With a single bucket,
    deduplication is deferred to the suffix array partitions.
    """
    if n_buckets <= 1:
        return rows.withColumn("repeats", lit(None).cast("int"))
    bucket_window = Window.partitionBy(
        coalesce("content", "places"), pmod("block", lit(n_buckets))
    )
    flagged_df = rows.withColumn(
        "later", col("doc_id") > F.min("doc_id").over(bucket_window)
    )
    updates = {
        "partition": f"if(later, pmod(block, {n_partitions}), partition)",
        "content": "if(later, NULL, content)",
        "repeats": f"if(later, shiftrightunsigned(-1, {MAX_WINDOWS + length - 1} - length(content)), NULL)",
    }
    return flagged_df.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    ).drop("later")


def _find_duplicate_windows(rows: pa.Table, length: int) -> pa.Table:
    """For each segment in a partition, compute a bitmask of the windows that occur in an earlier document."""
    is_segment = rows["content"].is_valid()
    segments = rows.filter(is_segment).drop_columns("repeats")
    passthrough_rows = rows.filter(pc.invert(is_segment))
    codes, contents = dictionary_encode(segments["content"].combine_chunks())
    doc_ids = segments["doc_id"].to_numpy()
    min_doc_ids = min_per_group(codes, doc_ids, len(contents))

    data, offsets = strings_to_buffers(contents)
    window_counts = np.diff(offsets) - length + 1
    suffixes, equals_previous = sort_suffixes(
        data, concat_ranges(offsets[:-1], window_counts), length
    )
    suffix_codes = parent_indices(offsets)[suffixes]
    run_bounds = run_offsets(~equals_previous)
    is_duplicate = min_doc_ids[suffix_codes] > np.repeat(
        np.minimum.reduceat(min_doc_ids[suffix_codes], run_bounds[:-1]),
        np.diff(run_bounds),
    )
    masks = np.zeros(len(contents), np.int64)
    np.add.at(
        masks,
        suffix_codes[is_duplicate],
        1 << (suffixes[is_duplicate] - offsets[suffix_codes[is_duplicate]]),
    )

    masks = np.where(
        doc_ids > min_doc_ids[codes], (1 << window_counts[codes]) - 1, masks[codes]
    )
    duplicates = segments.append_column(
        "repeats", pa.array(masks.astype(np.int32))
    ).filter(masks != 0)
    results = pa.concat_tables(
        [duplicates, passthrough_rows], promote_options="default"
    )
    return results.select(["block", "segment", "repeats", "places"])


def _duplicate_byte_mask(size: int, results: pa.Table, length: int) -> np.ndarray:
    """Return a mask of the block's bytes covered by a duplicate window, whether found locally or in a partition."""
    *deltas, local_window_counts = unpacked(results["places"].drop_null()[0].as_py())
    starts, segment_ids, local_starts = map(np.cumsum, deltas)
    duplicates = results.filter(results["segment"].is_valid())
    masks = np.zeros(len(segment_ids), np.int32)
    masks[duplicates["segment"].to_numpy()] = duplicates["repeats"].to_numpy()
    masks = masks[segment_ids]

    is_duplicate = np.zeros(size, bool)
    for window in range(MAX_WINDOWS):
        is_duplicate[starts[masks >> window & 1 == 1] + window] = True
        is_duplicate[local_starts[local_window_counts > window] + window] = True
    covered = 1
    while step := min(covered, length - covered):
        is_duplicate[step:] |= is_duplicate[:-step].copy()
        covered += step
    return is_duplicate


def _remove_duplicate_bytes(
    block: Block, results: pa.Table, length: int, whole_characters: bool
) -> pa.Table:
    data, offsets = block.arrays
    sizes = np.diff(offsets)
    is_removed = _duplicate_byte_mask(len(data), results, length) | np.repeat(
        block.marked & (sizes >= length), sizes
    )
    if whole_characters:
        continuation_positions = np.flatnonzero(data[1:] >> 6 == 0b10) + 1
        for _ in range(3):
            split_positions = continuation_positions[
                is_removed[continuation_positions]
                != is_removed[continuation_positions - 1]
            ]
            is_removed[split_positions] = is_removed[split_positions - 1] = True

    spans = runs(is_removed, offsets)
    n_removed = sum_per_list(spans.ends - spans.starts, spans.offsets)
    doc_starts = offsets[parent_indices(spans.offsets)]
    span_bounds = pa.StructArray.from_arrays(
        [spans.starts - doc_starts, spans.ends - doc_starts], ["start", "end"]
    )
    return block.result(
        n_bytes=sizes,
        n_removed=n_removed,
        spans=pa.ListArray.from_arrays(spans.offsets.astype(np.int32), span_bounds),
        kept=buffers_to_strings(
            data[~is_removed], offsets - lengths_to_offsets(n_removed)
        ).cast(pa.binary()),
    )
