"""Validate that an SCD Type 2 history has contiguous, non-overlapping versions for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthlake.functions.columns import quoted
from hearthlake.operators.history import HistoryColumns


def validate_scd2_history(
    history: DataFrame, keys: Sequence[str], columns: HistoryColumns = HistoryColumns()
) -> DataFrame:
    """Return one row per key with its `versions` count and an `is_sound` validity flag.

    A history is valid if `open_versions` is exactly one, there are no `loose_ends` (closed versions with
    no successor starting at their end time), and no version is `malformed` (an empty or inverted interval,
    or an incorrect current flag). Together these checks rule out gaps and overlaps. Starts and ends are
    only counted per timestamp, so a key's versions are never sorted or shuffled to a single task.
    """
    quoted_keys = [quoted(key) for key in keys]
    valid_from, valid_to, is_current = map(
        quoted, (columns.valid_from, columns.valid_to, columns.is_current)
    )
    is_well_formed = f"if({valid_to} IS NULL, {valid_from} IS NOT NULL AND {is_current}, {valid_from} < {valid_to} AND NOT {is_current})"
    boundaries_sql = f"stack(2, {valid_from}, 1, 0, int({is_well_formed} IS NOT TRUE), {valid_to}, 0, 1, 0)"
    return (
        history.selectExpr(
            *quoted_keys, f"{boundaries_sql} AS (_moment, _begins, _ends, _malformed)"
        )
        .groupBy(*quoted_keys, "_moment")
        .agg(*[F.sum(name).alias(name) for name in ("_begins", "_ends", "_malformed")])
        .groupBy(*quoted_keys)
        .agg(
            expr("sum(_begins) AS versions"),
            expr("sum(if(_moment IS NULL, _ends, 0)) AS open_versions"),
            expr(
                "sum(if(_moment IS NULL, 0, greatest(_ends - _begins, 0))) AS loose_ends"
            ),
            expr("sum(_malformed) AS malformed"),
        )
        .withColumn(
            "is_sound", expr("open_versions = 1 AND loose_ends = 0 AND malformed = 0")
        )
    )
