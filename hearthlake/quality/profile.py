"""Data profiling to help decide which quality rules a table needs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, percentile_approx, try_divide
from pyspark.sql.types import DataType

from hearthlake.functions.casts import strict_cast_sql
from hearthlake.functions.columns import column, quoted, sql_string
from hearthlake.runtime.frames import union_all

# 2^14 registers give the HyperLogLog sketch a standard error below 1%.
SKETCH_BITS = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls and blank strings per column. Cleansing would convert the blanks to nulls."""

    def build_metrics_sql(name: str, dtype: str) -> str:
        blank_sql = (
            f"count_if(trim({quoted(name)}) = '')" if dtype == "string" else "0L"
        )
        return f"count(*) AS row_count, count_if({quoted(name)} IS NULL) AS null_count, {blank_sql} AS blank_count"

    profile_df = union_all(
        _aggregate_per_column(
            table_name,
            df,
            {name: build_metrics_sql(name, dtype) for name, dtype in df.dtypes},
        )
        for table_name, df in tables.items()
    )
    return profile_df.withColumn("null_ratio", try_divide("null_count", "row_count"))


def estimate_key_cardinality(
    tables: Mapping[str, DataFrame], suffix: str = "_id"
) -> DataFrame:
    """Return the non-null count and approximate distinct count of each key column.

    Only one sketch per task is shuffled. An estimate well below the non-null count means the exact
    uniqueness check is worth its cost.
    """

    def build_metrics_sql(name: str) -> str:
        # Hash first, because the sketch ignores empty strings and supports only a few types.
        hashed = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))"
        return f"count({quoted(name)}) AS filled_rows, least({estimate}, count({quoted(name)})) AS distinct_estimate"

    key_cols = {
        table_name: [name for name in df.columns if name.endswith(suffix)]
        for table_name, df in tables.items()
    }
    return union_all(
        _aggregate_per_column(
            table_name,
            tables[table_name],
            {name: build_metrics_sql(name) for name in names},
        )
        for table_name, names in key_cols.items()
        if names
    )


def compute_percentile_bounds(
    df: DataFrame, group_cols: Sequence[str], value_col: str, tail: float = 0.01
) -> DataFrame:
    """Return approximate `low`, `median` and `high` values per group, at quantiles `tail`, 0.5 and `1 - tail`."""
    percentiles = percentile_approx(
        column(value_col), [tail, 0.5, 1 - tail], PERCENTILE_ACCURACY
    )
    return (
        df.where(column(value_col).isNotNull())
        .groupBy(*map(quoted, group_cols))
        .agg(count("*").alias("row_count"), percentiles.alias("_at"))
        .selectExpr(
            *map(quoted, group_cols),
            "row_count",
            "_at[0] AS low",
            "_at[1] AS median",
            "_at[2] AS high",
        )
    )


def cast_failures(
    tables: Mapping[str, DataFrame], casts: Mapping[str, Mapping[str, DataType]]
) -> DataFrame:
    """Return the string values that each table's casts would silently convert to null, with their row counts."""

    def find_uncastable_values(table_name: str) -> DataFrame:
        dtypes = {quoted(name): dtype for name, dtype in casts[table_name].items()}
        exprs = [
            f"if({strict_cast_sql(name, dtype)} IS NULL, {name}, NULL) AS {name}"
            for name, dtype in dtypes.items()
        ]
        df = tables[table_name].selectExpr(
            f"{sql_string(table_name)} AS table_name", *exprs
        )
        return df.unpivot("table_name", list(dtypes), "column_name", "bad_value").where(
            "bad_value IS NOT NULL"
        )

    failures_df = union_all(map(find_uncastable_values, casts))
    return failures_df.groupBy(*failures_df.columns).agg(count("*").alias("row_count"))


def classify_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return the keys that appear in more than one row, with the type of duplicate in `kind`.

    COPIES: all rows are identical. VERSIONS: there is one distinct latest row. CONFLICT: different rows
    tie for latest, so deduplication has to choose by content rather than by time.
    """
    key_cols = [quoted(key) for key in keys]
    order_col = quoted(order_by)
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(expr("count(*) AS _copies"))
        .groupBy(*key_cols, order_col)
        .agg(expr("sum(_copies) AS _rows"), expr("count(*) AS _distinct"))
        .groupBy(*key_cols)
        .agg(
            expr("sum(_rows) AS row_count"),
            expr("sum(_distinct) AS distinct_rows"),
            expr(f"max(struct({order_col} AS stamp, _distinct)) AS _latest"),
        )
        .where("row_count > 1")
        .selectExpr(
            *key_cols,
            "row_count",
            "distinct_rows",
            f"_latest.stamp AS {quoted(f'latest_{order_by}')}",
            "_latest._distinct AS latest_rows",
            "CASE WHEN distinct_rows = 1 THEN 'COPIES' WHEN _latest._distinct > 1 THEN 'CONFLICT'"
            " ELSE 'VERSIONS' END AS kind",
        )
    )


def _aggregate_per_column(
    table_name: str, df: DataFrame, aggregates_by_column: Mapping[str, str]
) -> DataFrame:
    """Compute each column's SQL aggregates in a single pass and return one row per column."""
    struct_exprs = [
        f"struct({sql_string(table_name)} AS table_name, {sql_string(name)} AS column_name, {aggregates})"
        for name, aggregates in aggregates_by_column.items()
    ]
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS records").selectExpr(
        "inline(records)"
    )
