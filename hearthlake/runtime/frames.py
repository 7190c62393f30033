"""Helpers for creating, combining and querying DataFrames."""

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlake.functions.columns import quoted

_INCOMPARABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant(?![\w:])")


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name, as a balanced tree to keep plan analysis fast."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("a union needs at least one frame")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle], fill_missing).unionByName(
        union_all(dfs[middle:], fill_missing), fill_missing
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names. Warehouses return uppercase names, unlike files and APIs."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def get_comparable_columns(rows: DataFrame) -> list[str]:
    """Return the columns that Spark can sort and hash: those whose type contains no map or variant."""
    return [
        name
        for name, dtype in rows.dtypes
        if not _INCOMPARABLE_TYPE_PATTERN.search(dtype)
    ]


def run_sql_with_tables(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SELECT with the given DataFrames bound to table names.

    The names are CTEs scoped to this statement, so concurrent jobs cannot see each other's tables.
    The query is wrapped in a subquery, which makes it read-only.
    """
    dfs_by_placeholder = {
        f"table_{index}": df for index, df in enumerate(tables.values())
    }
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs_by_placeholder)
    )
    body = query.strip().rstrip(";")
    if not dfs_by_placeholder:
        return spark.sql(f"SELECT * FROM (\n{body}\n)")
    body = body.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{body}\n)", **dfs_by_placeholder)
