"""Tables stored in an external catalog or path, for consumers that do not use this library."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from hearthlake.functions.columns import quoted
from hearthlake.sources.files import LOSSLESS_OPTIONS, read_files
from hearthlake.tables.lakehouse import Lakehouse


@dataclass(frozen=True)
class Destination:
    """A catalog `table`, a `path`, or a table at a path, written with Spark's standard DataFrameWriter.

    `mode` is the Spark save mode. The library never deletes destination data on its own, so by default the
    destination must not exist. 'overwrite' replaces all existing data and is not atomic: concurrent readers
    may see an empty table. The table name is passed to Spark unchanged, including any catalog prefix.
    """

    table: str | None = None
    path: str | None = None
    file_format: str = "parquet"
    partition_by: Sequence[str] | None = None
    mode: str = "errorifexists"

    def __post_init__(self):
        if not self.table and not self.path:
            raise ValueError("a destination needs a table or a path")

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        """Write `df` and return the row count. `self.partition_by`, if set, overrides `partition_by`."""
        observation = Observation()
        writer = (
            df.observe(observation, expr("count(*) AS written"))
            .write.format(self.file_format)
            .mode(self.mode)
        )
        writer = writer.options(
            **LOSSLESS_OPTIONS.get(self.file_format, {}),
            partitionOverwriteMode="static",
        )
        writer = writer.partitionBy(
            *(partition_by if self.partition_by is None else self.partition_by)
        )
        if self.table:
            (writer.option("path", self.path) if self.path else writer).saveAsTable(
                self.table
            )
        else:
            writer.save(self.path)
        return observation.get["written"]

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        df = (
            spark.table(self.table)
            if self.table
            else read_files(spark, self.path, self.file_format, schema)
        )
        return df.select(*map(quoted, schema.names))


class RoutedLakehouse(Lakehouse):
    """A lakehouse that routes selected tables to external destinations. Works with any full-refresh job.

    For a routed table, the lakehouse itself stores only the schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        destinations: Mapping[str, Destination],
        **settings,
    ):
        super().__init__(spark, root, **settings)
        self._destinations = {
            self.place(name): destination for name, destination in destinations.items()
        }

    def keeps_elsewhere(self, name: str) -> bool:
        return self.place(name) in self._destinations

    def table(self, name: str, *args, **kwargs) -> DataFrame:
        df = super().table(name, *args, **kwargs)
        destination = self._destinations.get(self.place(name))
        return destination.read(self.spark, df.schema) if destination else df

    def append(self, name: str, *args, **kwargs) -> int:
        if self.keeps_elsewhere(name):
            raise ValueError(
                f"{name} is kept at a destination, and can only be refreshed whole"
            )
        return super().append(name, *args, **kwargs)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_cols: list[str],
        by_task: bool = False,
    ) -> tuple[list[str], int]:
        destination = self._destinations.get(self.place(name))
        return (
            ([], destination.write(rows, partition_cols))
            if destination
            else super()._write(name, rows, partition_cols, by_task)
        )
