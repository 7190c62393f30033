"""Enrich a fact table with left joins, prefixing columns to avoid name collisions."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame

from hearthlake.functions.columns import quoted
from hearthlake.operators.joins import even_join, fanout_join, lookup_join


class Cardinality(Enum):
    """Cardinality of a fact-to-dimension relationship, which determines the join strategy."""

    ONE_TO_ONE = auto()
    MANY_TO_ONE = auto()
    MANY_TO_MANY = auto()


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its join configuration.

    `columns` defaults to all columns. `prefix` is applied to conflicting names and to every column
    in `prefixed`, which is meant for names such as 'status' that are ambiguous in a wide table.
    """

    rows: DataFrame
    keys: Sequence[str]
    prefix: str
    cardinality: Cardinality = Cardinality.MANY_TO_ONE
    columns: Sequence[str] | None = None
    prefixed: Sequence[str] = ()


def enrich(facts_df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left-join the dimensions in order. A dimension may join on a column added by an earlier one.

    Until a join fans out, hot keys are detected on the original facts to avoid recomputing earlier joins.
    """
    base_df = facts_df
    for (cardinality, keys), group in groupby(
        dimensions, lambda dim: (dim.cardinality, tuple(dim.keys))
    ):
        existing_cols = list(facts_df.columns)
        dim_dfs = []
        for dimension in group:
            dim_dfs.append(_prefix_conflicting_columns(dimension, existing_cols))
            existing_cols += dim_dfs[-1].columns
        has_keys = {key.lower() for key in keys} <= {
            name.lower() for name in base_df.columns
        }
        key_source_df = base_df if has_keys else None
        if cardinality is Cardinality.MANY_TO_MANY:
            facts_df = base_df = fanout_join(
                facts_df, dim_dfs, keys, counted=key_source_df
            )
        else:
            join = (
                even_join
                if cardinality is Cardinality.ONE_TO_ONE
                else partial(lookup_join, counted=key_source_df)
            )
            for dim_df in dim_dfs:
                facts_df = join(facts_df, dim_df, keys)
    return facts_df


def _prefix_conflicting_columns(
    dimension: Dimension, existing_cols: Sequence[str]
) -> DataFrame:
    keys = {key.lower() for key in dimension.keys}
    value_cols = [
        name
        for name in dimension.columns or dimension.rows.columns
        if name.lower() not in keys
    ]
    names_to_prefix = {name.lower() for name in (*existing_cols, *dimension.prefixed)}
    reserved_names = names_to_prefix | {name.lower() for name in value_cols}
    projection = [quoted(key) for key in dimension.keys]
    for name in value_cols:
        alias = name
        if name.lower() in names_to_prefix:
            while alias.lower() in reserved_names:
                alias = (dimension.prefix or "_") + alias
            reserved_names.add(alias.lower())
        projection.append(f"{quoted(name)} AS {quoted(alias)}")
    return dimension.rows.selectExpr(*projection)
