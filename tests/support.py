"""Shared test helpers."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of tuples to a multiset for order-insensitive comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def nulls_first(values) -> tuple:
    """Return a tuple sort key that puts nulls first, matching Spark's ascending order."""
    return tuple((value is not None, value) for value in values)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def connect_duckdb_to_extracts(extracts_dir: Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet extract in the directory."""
    connection = duckdb.connect()
    for path in extracts_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, extracts_dir: Path) -> None:
    """Assert that columns and rows, including duplicates, match the DuckDB query. Doubles are rounded to 9 places."""
    connection = connect_duckdb_to_extracts(extracts_dir)
    connection.register("actual", actual_df.toArrow())
    connection.register("expected", connection.sql(sql).to_arrow_table())
    assert actual_df.columns == connection.table("expected").columns
    projection = ", ".join(
        f'round("{name}", 9)' if dtype == "double" else f'"{name}"'
        for name, dtype in actual_df.dtypes
    )
    for left, right in (("actual", "expected"), ("expected", "actual")):
        unmatched_rows = connection.sql(
            f"SELECT {projection} FROM {left} EXCEPT ALL SELECT {projection} FROM {right}"
        ).fetchall()
        assert (
            not unmatched_rows
        ), f"{len(unmatched_rows)} rows only in the {left} result, such as {unmatched_rows[0]}"
