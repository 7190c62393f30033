"""Row hashes and aggregate checksums."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count_if, expr, md5, when

from hearthlake.functions.columns import quoted


def content_hash(columns: Sequence[str]) -> Column:
    """Compute the MD5 of the values joined by '|', a hash that any SQL database can reproduce.

    Nulls are skipped, so shifting a value into an adjacent null column does not change the hash.
    """
    values = ", ".join(f"cast({quoted(name)} AS string)" for name in columns)
    return expr(f"md5(concat_ws('|', {values}))")


def key_hash_sql(key_columns: Sequence[str]) -> str:
    """Build SQL for a 64-bit key hash. Values are cast to string, so widening int to bigint preserves the hash."""
    return f"xxhash64({', '.join(f'cast({quoted(name)} AS string)' for name in key_columns)})"


def row_fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a non-null 64-bit hash that depends on column position and distinguishes null from an empty string."""
    values = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    return expr(f"xxhash64({seed}, {values})")


def group_checksum(columns: Sequence[str], counted: Column) -> Column:
    """Compute an order-independent aggregate checksum of the rows where `counted` is true.

    Two independent fingerprints are summed across the rows. Unlike XOR, a sum does not cancel out
    duplicate rows, and Spark can partially aggregate it before the shuffle.
    """
    sums = [
        F.sum(
            when(counted, row_fingerprint(columns, seed))
            .otherwise(0)
            .cast("decimal(20,0)")
        )
        for seed in (1, 2)
    ]
    return md5(concat_ws(":", count_if(counted), *sums))
