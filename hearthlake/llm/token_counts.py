"""Per-document token counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from hearthlake.llm.documents import sanitize_text
from hearthlake.llm.token_lookup import TABLE_ENTRIES, SharedEncoder, iter_text_chunks
from hearthlake.llm.vocabularies import BYTE_LEVEL_BPE


def count_tokens(
    docs: DataFrame,
    tokenizer: str = BYTE_LEVEL_BPE,
    limit: int = 1024,
    table_entries: int = TABLE_ENTRIES,
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` columns using a two-tier lookup, without a shuffle.

    `tokenizer` is a tokenizers .json or a sentencepiece .model file. Counts match that library's, with no
    BOS/EOS tokens, truncation or padding. Null or empty texts have zero bytes and tokens. Each row is
    counted in full and independently, regardless of its id. Existing columns with these names are replaced.
    """
    shared_encoder = SharedEncoder.for_corpus(docs, tokenizer, table_entries)

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder.local()
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [encoder.count(chunk) for chunk in iter_text_chunks(texts)]
                )
            )

    size_columns = {
        "n_bytes": octet_length(sanitize_text()).cast("long"),
        "n_tokens": count_tokens_udf(sanitize_text()),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )
