"""Referential integrity checks for foreign keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthlake.functions.columns import quoted, sql_string
from hearthlake.operators.joins import even_join
from hearthlake.runtime.frames import union_all


@dataclass(frozen=True)
class ForeignKey:
    """A column in a child table that references the parent table's column of the same name."""

    child: str
    column: str
    parent: str


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child's distinct non-null key values that are missing from the parent."""
    child_keys_df = (
        child_df.select(quoted(key)).where(f"{quoted(key)} IS NOT NULL").distinct()
    )
    return even_join(
        child_keys_df, parent_df.select(quoted(key)).distinct(), [key], "anti"
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key with counts of child rows, null rows, orphan rows and distinct orphan keys.

    A parent and all its children are counted per key in a single aggregation, so the parent is read
    once and skewed keys are reduced to partial counts before the shuffle.
    """
    children_by_parent_key: dict[tuple[str, str], list[str]] = {}
    for foreign_key in foreign_keys:
        children_by_parent_key.setdefault(
            (foreign_key.parent, foreign_key.column), []
        ).append(foreign_key.child)
    return union_all(
        _check_parent_references(tables, parent, key, children)
        for (parent, key), children in children_by_parent_key.items()
    )


def _check_parent_references(
    tables: Mapping[str, DataFrame], parent: str, key: str, children: Sequence[str]
) -> DataFrame:
    tagged_keys_df = union_all(
        tables[table_name].selectExpr(
            f"{quoted(key)} AS value", f"{table_index} AS member"
        )
        for table_index, table_name in enumerate([parent, *children])
    )
    key_counts_df = tagged_keys_df.groupBy("value").agg(
        *[
            expr(f"count_if(member = {table_index}) AS rows_{table_index}")
            for table_index in range(len(children) + 1)
        ]
    )
    orphan_condition = "value IS NOT NULL AND rows_0 = 0"
    struct_exprs = [
        f"""struct(
            {sql_string(child)} AS child_table,
            {sql_string(key)} AS column_name,
            coalesce(sum(rows_{table_index}), 0) AS child_rows,
            coalesce(sum(if(value IS NULL, rows_{table_index}, 0)), 0) AS null_rows,
            coalesce(sum(if({orphan_condition}, rows_{table_index}, 0)), 0) AS orphan_rows,
            count_if({orphan_condition} AND rows_{table_index} > 0) AS orphan_keys)"""
        for table_index, child in enumerate(children, start=1)
    ]
    return key_counts_df.selectExpr(
        f"array({', '.join(struct_exprs)}) AS records"
    ).selectExpr("inline(records)")
