"""Stage large dumps as catalog tables so that SQL comparisons can reference them by name."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthlake.functions.columns import quoted, sql_string
from hearthlake.reconciliation.reports import store_report
from hearthlake.reconciliation.totals import compare_null_ratios
from hearthlake.runtime.scratch import new_scratch_path
from hearthlake.runtime.sizes import repartition_for_write
from hearthlake.runtime.tasks import run_concurrently
from hearthlake.tables.catalog import create_external_table
from hearthlake.tables.lakehouse import Lakehouse


@dataclass(frozen=True)
class StagingArea:
    """A temporary database for staging dumps; see `staging_area`."""

    spark: SparkSession
    database: str

    def attach(
        self,
        table: str,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Register existing Parquet data as an external table without copying it, and return the table name."""
        qualified_name = f"{self.database}.{quoted(table)}"
        create_external_table(
            self.spark, qualified_name, schema, partition_by, location
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)
        return qualified_name

    def store(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` to a managed table and return its name. Empty strings in partition columns become null."""
        qualified_name = f"{self.database}.{quoted(table)}"
        repartition_for_write(df, *partition_by).write.format("parquet").partitionBy(
            *partition_by
        ).saveAsTable(qualified_name)
        return qualified_name


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[StagingArea]:
    """Create a temporary database for a single comparison.

    On exit, the database is dropped along with the managed tables created by `store`. External
    data registered with `attach` is preserved.
    """
    database = f"staging_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {sql_string(new_scratch_path(spark, 'staging'))}"
    )
    try:
        yield StagingArea(spark, database)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def compare_staged_dumps(
    lake: Lakehouse,
    source_path: str,
    target: DataFrame,
    partition_column: str,
    report_table: str,
    run_id: str,
) -> DataFrame:
    """Compare row counts and null ratios between a partitioned source dump and the migrated target.

    The result is written to `report_table` under the run ID and returned.
    """
    spark = lake.spark
    with staging_area(spark) as staging:
        table_names = run_concurrently(
            spark,
            partial(
                staging.attach, "source", source_path, target.schema, [partition_column]
            ),
            partial(staging.store, "target", target, [partition_column]),
        )
        compare_columns = [name for name in target.columns if name != partition_column]
        return store_report(
            lake,
            report_table,
            compare_null_ratios(
                *map(spark.table, table_names), [partition_column], compare_columns
            ),
            run_id,
        )
