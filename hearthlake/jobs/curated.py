"""Consolidate small landing zone files into a single table."""

from pyspark.sql.types import StructType

from hearthlake.operators.cleanse import cleanse
from hearthlake.sources.files import read_mixed_formats
from hearthlake.tables.lakehouse import Lakehouse


def curate_files(
    lake: Lakehouse, source_dir: str, schema: StructType, target: str
) -> int:
    """Overwrite a table with cleansed rows from all CSV, JSON and Parquet files in the date folders of `source_dir`.

    The rebalance hint lets Spark size the output files by bytes, regardless of how the input was partitioned.
    """
    return lake.overwrite(
        target,
        cleanse(read_mixed_formats(lake.spark, source_dir, schema)).hint("rebalance"),
    )
