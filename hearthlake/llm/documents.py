"""Shared helpers for reading documents and applying operator results to them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from hearthlake.functions.columns import column
from hearthlake.runtime.scratch import new_scratch_path, scratch_space


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(column(col_name).cast("string"), lit("")))


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def doc_key(content_cols: Sequence[str] = ("text",)) -> Column:
    """Build the key that joins results to documents. It includes a content hash, as IDs may be null or duplicated."""
    return struct(
        doc_id(), xxhash64(*map(column, content_cols)).alias("content_hash")
    ).alias("doc_key")


def without(
    docs: DataFrame, exclusions: DataFrame, content_cols: Sequence[str] = ("text",)
) -> DataFrame:
    """Anti-join the documents against `exclusions` on `doc_key`."""
    keyed_docs = docs.select(doc_key(content_cols), struct("*").alias("doc"))
    return keyed_docs.join(exclusions.select("doc_key"), "doc_key", "anti").select(
        "doc.*"
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names."""
    return flatten_structs(
        df.select(struct("*").alias("given"), struct_col.alias("added"))
    )


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten the `given` and `added` structs into columns. `added` takes precedence on name collisions."""
    added_names = {name.lower() for name in df.schema["added"].dataType.names}
    passthrough_names = [
        name
        for name in df.schema["given"].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *[col("given").getField(name).alias(name) for name in passthrough_names],
        "added.*",
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by `key` without preventing skew optimization of a subsequent join on that key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by a struct
    prevents it from reusing the aggregate's partitioning, which would pin a hot key to a single task.
    """
    return (
        df.groupBy(struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, col(key).getField(key))
    )


def settled(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` in the shared scratch directory and clean up its intermediate tables."""
    output_path = new_scratch_path(spark, purpose)
    with scratch_space(spark):
        result = compute()
        result.write.parquet(output_path)
    return spark.read.schema(result.schema).parquet(output_path)
