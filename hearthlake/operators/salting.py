"""Salt hot join keys to distribute them across tasks.

Each hot key gets a grid with one axis per join side. A side is split into salt buckets along its own
axis and replicated along the others, so every combination of rows is joined in exactly one cell
(Afrati and Ullman, "Optimizing joins in a map-reduce environment", 2010). All other keys have a
single-cell grid and are neither split nor replicated.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from hearthlake.functions.columns import quoted
from hearthlake.runtime.frames import get_comparable_columns, union_all

# Cells are hash-partitioned across tasks. Keeping them small limits the imbalance from uneven assignment.
CELLS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a join. The `PARTS` column of `grids` holds each key's salt bucket count per side."""

    PARTS: ClassVar[str] = "_parts"

    grids: DataFrame
    keys: Sequence[str]
    cut_sides: Sequence[int]

    @property
    def cell(self) -> list[str]:
        """Names of the salt columns to join on in addition to the keys."""
        return [f"_part_{side}" for side in self.cut_sides]

    def filter(self, df: DataFrame, how: str) -> DataFrame:
        """Return rows with ('semi') or without ('anti') a hot key, or all rows with `PARTS` added ('left')."""
        key_aliases = _hot_key_aliases(self.keys)
        keys_match = " AND ".join(
            f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
        )
        return df.join(broadcast(self.grids), expr(keys_match), how).drop(
            *key_aliases.values()
        )

    def salted(self, df: DataFrame, side: int, in_turn: bool = False) -> DataFrame:
        """Salt one join side, replicating each row to its cells and adding `PARTS` and the `cell` columns.

        The salt is derived from the row's content and input partition, so unlike a random salt it is
        deterministic across task retries. Exact duplicates in one partition therefore share a bucket.
        `in_turn` distributes those too, at the cost of a sort within each partition.
        """
        row_hash = when(
            self.is_cut(side), xxhash64(*map(quoted, get_comparable_columns(df)))
        )
        df = self.filter(df, "left")
        if side in self.cut_sides:
            if in_turn:
                df = df.sortWithinPartitions(row_hash)
                salt_input = monotonically_increasing_id()
            else:
                salt_input = row_hash
            salt = pmod(xxhash64(salt_input, spark_partition_id()), self._parts(side))
            df = df.withColumn(f"_part_{side}", salt.cast("int"))
        for other_side in set(self.cut_sides) - {side}:
            df = df.withColumn(
                f"_part_{other_side}",
                explode(sequence(lit(0), self._parts(other_side) - 1)),
            )
        return df

    def is_cut(self, side: int) -> Column:
        """Return a predicate on salted rows that is true if `side` has multiple salt buckets for the row's key."""
        return self._parts(side) > 1

    def _parts(self, side: int) -> Column:
        return expr(f"coalesce({self.PARTS}[{side}], 1)")


def find_hot_keys(
    dfs: Sequence[DataFrame], keys: Sequence[str], num_tasks: int
) -> HotKeys | None:
    """Scan the key columns once for keys whose join cost exceeds one cell's share. Return None if there are none.

    The total cost is divided among `num_tasks * CELLS_PER_TASK` cells, so fewer keys than that can be hot.
    This bounds the data collected to the driver and later broadcast, regardless of input size.
    """
    key_aliases = _hot_key_aliases(keys)
    key_exprs = [f"{quoted(key)} AS {alias}" for key, alias in key_aliases.items()]
    count_exprs = [f"count_if(_side = {side})" for side in range(len(dfs))]
    input_rows = " + ".join(count_exprs)
    output_rows = " * ".join(f"greatest({count}, 1D)" for count in count_exprs)
    stats_df = (
        union_all(
            df.selectExpr(*key_exprs, f"{side} AS _side") for side, df in enumerate(dfs)
        )
        .groupBy(*key_aliases.values())
        .agg(
            expr(f"array({', '.join(count_exprs)}) AS _rows"),
            expr(f"{input_rows} + {output_rows} AS _work"),
        )
    )
    cost_per_cell = stats_df.agg(F.sum("_work") / (num_tasks * CELLS_PER_TASK)).scalar()
    hot_keys = (
        stats_df.withColumn("_cells", col("_work") / cost_per_cell)
        .where("_cells > 1")
        .toArrow()
    )
    if not hot_keys.num_rows:
        return None

    bucket_counts = [
        _cuts(counts, cells)
        for counts, cells in zip(
            hot_keys["_rows"].to_pylist(), hot_keys["_cells"].to_pylist()
        )
    ]
    grids = hot_keys.select(list(key_aliases.values())).append_column(
        HotKeys.PARTS, pa.array(bucket_counts, pa.list_(pa.int32()))
    )
    schema = StructType(
        [
            *stats_df.schema[: len(keys)],
            StructField(HotKeys.PARTS, ArrayType(IntegerType())),
        ]
    )
    split_sides = [
        side
        for side, buckets_per_key in enumerate(zip(*bucket_counts))
        if max(buckets_per_key) > 1
    ]
    return HotKeys(
        stats_df.sparkSession.createDataFrame(grids, schema), keys, split_sides
    )


def _cuts(row_counts: Sequence[int], min_cells: float) -> list[int]:
    """Return the salt bucket count per side, repeatedly splitting the largest buckets to minimize replication."""
    bucket_counts = [1] * len(row_counts)
    while math.prod(bucket_counts) < min_cells:
        bucket_counts[
            max(
                range(len(row_counts)),
                key=lambda side: row_counts[side] / bucket_counts[side],
            )
        ] *= 2
    return bucket_counts


def _hot_key_aliases(keys: Sequence[str]) -> dict[str, str]:
    return {key: f"_hot_key_{position}" for position, key in enumerate(keys)}
