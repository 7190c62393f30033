"""Find the values that violate a load's uniqueness and referential integrity rules."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hearthlake.functions.columns import column
from hearthlake.operators.joins import even_join
from hearthlake.operators.transform import Rules
from hearthlake.runtime.frames import local_frame, union_all

VIOLATING_VALUES_SCHEMA = "rule_name string, bad_value string, row_count bigint"


def find_violating_values(
    df: DataFrame, rules: Rules, get_table: Callable[[str], DataFrame | None]
) -> DataFrame:
    """Return duplicate values in `unique` columns and orphan values in foreign key columns, as strings.

    Null can be a duplicate but never an orphan. Rules on a missing column or parent table are skipped.
    Values for all rules are counted in a single pass, before any shuffle or join.
    """

    def has_column(table_df: DataFrame | None, name: str) -> bool:
        return table_df is not None and name.lower() in map(str.lower, table_df.columns)

    parent_key_dfs = {}
    for name, parent in rules.references.items():
        if has_column(df, name) and has_column(
            parent_df := get_table(parent.table), parent.column
        ):
            key_col = column(parent.column).cast("string").alias("bad_value")
            parent_key_dfs[name] = parent_df.select(
                lit(f"orphan.{name}").alias("rule_name"), key_col
            )
    column_by_rule = {
        f"dupes.{name}": name for name in rules.unique if has_column(df, name)
    }
    column_by_rule |= {f"orphan.{name}": name for name in parent_key_dfs}
    if not column_by_rule:
        return local_frame(df.sparkSession, [], VIOLATING_VALUES_SCHEMA)

    candidates_df = (
        df.select(
            [
                column(name).cast("string").alias(rule_name)
                for rule_name, name in column_by_rule.items()
            ]
        )
        .unpivot([], None, "rule_name", "bad_value")
        .groupBy("rule_name", "bad_value")
        .agg(expr("count(*) AS row_count"))
        .where(
            "if(startswith(rule_name, 'dupes.'), row_count > 1, bad_value IS NOT NULL)"
        )
    )
    if not parent_key_dfs:
        return candidates_df
    return even_join(
        candidates_df,
        union_all(parent_key_dfs.values()).distinct(),
        ["rule_name", "bad_value"],
        "anti",
    )
