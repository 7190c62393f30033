"""Count data quality rule violations. Each table is read once, regardless of the number of rules."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct

from hearthlake.functions.columns import quoted
from hearthlake.functions.sql import register_sql_functions
from hearthlake.operators.cleanse import cast_columns, cleanse
from hearthlake.operators.transform import Rules
from hearthlake.runtime.frames import local_frame, union_all

RULE_REPORT_SCHEMA = "rule_name string, rows_checked bigint, violations bigint"


@dataclass(frozen=True)
class BusinessRule:
    """A SQL condition that every row of a table should meet. It may call the library's SQL functions."""

    name: str
    table: str
    condition: str


def check_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per not-null, uniqueness and range rule, with its violation count.

    For a column C, `nulls.C` and `range.C` count rows. `dupes.C` counts the distinct values that occur
    more than once, treating null as a single value.
    """
    violation_exprs = rules.breaches()
    if not violation_exprs and not rules.unique:
        return local_frame(df.sparkSession, [], RULE_REPORT_SCHEMA)

    aliases = {rule_name: f"_broken_{i}" for i, rule_name in enumerate(violation_exprs)}
    unique_cols = [quoted(name) for name in rules.unique]
    flagged_df = df.select(
        *unique_cols,
        *[
            violation_exprs[rule_name].alias(alias)
            for rule_name, alias in aliases.items()
        ],
    )
    count_exprs = [
        expr("count(*) AS _rows"),
        *[expr(f"count_if({alias}) AS {alias}") for alias in aliases.values()],
    ]
    if unique_cols:
        # Each grouping set covers every row exactly once, so the row totals can be summed from the first set.
        grouping_flags = [
            expr(f"grouping({name}) = 0 AS _by_{i}")
            for i, name in enumerate(unique_cols)
        ]
        value_counts_df = flagged_df.groupingSets(
            [[name] for name in unique_cols], *unique_cols
        ).agg(*count_exprs, *grouping_flags)
        totals_df = value_counts_df.selectExpr(
            *[
                f"coalesce(sum(if(_by_0, {alias}, 0)), 0) AS {alias}"
                for alias in ("_rows", *aliases.values())
            ],
            *[
                f"count_if(_by_{i} AND _rows > 1) AS _repeated_{i}"
                for i in range(len(unique_cols))
            ],
        )
        aliases |= {
            f"dupes.{name}": f"_repeated_{i}" for i, name in enumerate(rules.unique)
        }
    else:
        totals_df = flagged_df.agg(*count_exprs)
    wide_df = totals_df.select(
        col("_rows").alias("rows_checked"),
        *[col(alias).alias(rule_name) for rule_name, alias in aliases.items()],
    )
    report_df = wide_df.unpivot("rows_checked", None, "rule_name", "violations")
    return report_df.select("rule_name", "rows_checked", "violations")


def violations(df: DataFrame, rules: Rules) -> dict[str, int]:
    """Collect the `check_rules` counts into a dict that a job can act on, e.g. {'nulls.email': 3, 'range.age': 0}."""
    return dict(check_rules(df, rules).select("rule_name", "violations").collect())


def check_source_rules(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Run `check_rules` on a source after cleansing and casting it as a load would, without dropping rows.

    Rules on columns missing from the source are skipped; the schema check reports those columns.
    """
    rules = _restrict_rules_to_columns(rules, {name.lower() for name in raw_df.columns})
    return check_rules(cast_columns(cleanse(raw_df), rules.casts), rules)


def check_business_rules(
    tables: Mapping[str, DataFrame], rules: Sequence[BusinessRule]
) -> DataFrame:
    """Return violation counts per rule. Rows where the condition is null (`undecided`) also count as violations."""
    register_sql_functions(tables[rules[0].table].sparkSession)
    report_dfs = [
        _check_conditions(
            tables[table_name], [rule for rule in rules if rule.table == table_name]
        )
        for table_name in dict.fromkeys(rule.table for rule in rules)
    ]
    return union_all(report_dfs).withColumn("violations", expr("failed + undecided"))


def _check_conditions(df: DataFrame, rules: Sequence[BusinessRule]) -> DataFrame:
    evaluated_df = df.select(
        *[expr(rule.condition).alias(f"_holds_{i}") for i, rule in enumerate(rules)]
    )
    struct_exprs = [
        struct(
            lit(rule.name).alias("rule_name"),
            expr("count(*) AS rows_checked"),
            expr(f"count_if(NOT _holds_{i}) AS failed"),
            expr(f"count_if(_holds_{i} IS NULL) AS undecided"),
        )
        for i, rule in enumerate(rules)
    ]
    return evaluated_df.agg(array(*struct_exprs).alias("tallies")).selectExpr(
        "inline(tallies)"
    )


def _restrict_rules_to_columns(rules: Rules, columns: Collection[str]) -> Rules:
    return replace(
        rules,
        casts={
            name: dtype
            for name, dtype in rules.casts.items()
            if name.lower() in columns
        },
        not_null=tuple(name for name in rules.not_null if name.lower() in columns),
        unique=tuple(name for name in rules.unique if name.lower() in columns),
        range={
            name: bounds
            for name, bounds in rules.range.items()
            if name.lower() in columns
        },
    )
