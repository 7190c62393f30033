"""Pack documents into training sequences by concatenating their tokens and splitting the stream into windows.

The first pass tokenizes each partition and records each document's offset within it. A prefix sum over
the partition totals converts these to offsets in the global token stream, and the second pass splits at
multiples of the window size. Tokens are materialized between the passes so that both see the same order,
and they are not shuffled.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from hearthlake.llm.arrays import buffers_to_strings, strings_to_buffers, iter_chunks
from hearthlake.llm.documents import doc_id, sanitize_text
from hearthlake.llm.token_lookup import ID_TYPE, SharedEncoder
from hearthlake.llm.vocabularies import BYTE_LEVEL_BPE
from hearthlake.runtime.frames import local_frame
from hearthlake.runtime.scratch import materialize

ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame,
    tokenizer: str = BYTE_LEVEL_BPE,
    window: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    A document is its token ids followed by `end_id`, `doc_tokens` in total. A segment holds `length` of them
    from `start`, as little-endian 32-bit `ids`, and begins at `offset` in sequence `sequence_id`. Every
    sequence except the last is full.

    A null or empty text yields only the end id, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored; empty input gives empty output.
    """
    shared_encoder = SharedEncoder.for_corpus(docs, tokenizer)
    tokenized = docs.select(doc_id(), sanitize_text().alias("text")).mapInArrow(
        lambda batches: _tokenize(batches, shared_encoder, end_id),
        "doc_id long, part int, within_part long, doc_tokens long, ids binary",
    )
    tokens = materialize(
        tokenized,
        "tokens",
        {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"},
    )

    # Only one total per partition is collected and broadcast, regardless of the number of documents.
    totals = dict(sorted(tokens.groupBy("part").sum("doc_tokens").collect()))
    partition_offsets = local_frame(
        docs.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0)),
        "part int, before long",
    )

    doc_start = col("before") + col("within_part")
    sequence_start = col("sequence_id") * window
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", offset, lit(window))
            for offset in (doc_start, doc_end - 1)
        )
    )
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = least(doc_end, sequence_start + window) - segment_start
    return (
        tokens.join(broadcast(partition_offsets), "part")
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            substring(
                "ids",
                (start * ID_BYTES + 1).cast("int"),
                (length * ID_BYTES).cast("int"),
            ).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (segment_start - sequence_start).alias("offset"),
        )
    )


def build_sequences(
    segments: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble training sequences with their `ids`, `n_tokens` before padding, and segment `boundaries`.

    A short sequence is padded to the window size, unless its length is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(window - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length))
    return sequences.select(
        "sequence_id",
        concat(
            aggregate("pieces", lit(b""), lambda acc, x: concat(acc, x.ids)), padding
        ).alias("ids"),
        "n_tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], shared_encoder: SharedEncoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = shared_encoder.local()
    partition_id = TaskContext.get().partitionId()
    token_count = 0
    for batch in batches:
        for chunk in iter_chunks(strings_to_buffers(batch["text"])[1]):
            docs = batch[chunk]
            ids, offsets = encoder.encode(docs["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "part": np.full(len(docs), partition_id, np.int32),
                    "within_part": token_count + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": buffers_to_strings(
                        ids.view(np.uint8), offsets * ID_BYTES
                    ).cast(pa.binary()),
                }
            )
            token_count += offsets[-1]
