"""Register published tables in the Spark catalog so they can be queried by name in SQL."""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from hearthlake.functions.columns import quoted, sql_string
from hearthlake.tables.versions import Version, parse_partition_values


def create_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str],
    location: str,
) -> None:
    """Create an external table over existing Parquet folders. Dropping it does not delete the files."""
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {sql_string(location)}"
    )


class CatalogViews:
    """Expose each table as a view backed by two alternating (blue/green) external tables.

    A version's partitions are registered on the inactive table before the view is switched to it, so SQL
    readers never see a partially registered table. The inactive table still has the partitions from two
    versions ago, so only the difference is applied.
    """

    def __init__(self, spark: SparkSession, write_column: StructField):
        self._spark = spark
        self._write_column = write_column
        self._registered: dict[str, Version] = {}

    def publish(
        self, database: str, view: str, version: Version, location: str
    ) -> None:
        """Point the view `database.view` at a version whose folders are under `location`."""
        spark = self._spark
        view_name, backing_table = (
            f"{quoted(database)}.{quoted(table)}"
            for table in (view, f"{view}__{version.number % 2}")
        )
        registered_folders = self._folders_to_build_on(backing_table, version, location)
        if not registered_folders:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
            spark.sql(f"DROP TABLE IF EXISTS {backing_table}")
            schema = StructType([*version.schema, self._write_column])
            create_external_table(
                spark,
                backing_table,
                schema,
                [self._write_column.name, *version.partition_by],
                location,
            )
        if stale_folders := sorted(registered_folders - set(version.folders)):
            spark.sql(
                f"ALTER TABLE {backing_table} DROP {', '.join(map(_partition_clause, stale_folders))}"
            )
        if new_folders := sorted(set(version.folders) - registered_folders):
            spark.sql(
                f"ALTER TABLE {backing_table} ADD {' '.join(map(_partition_clause, new_folders))}"
            )
        statement = (
            "ALTER VIEW" if spark.catalog.tableExists(view_name) else "CREATE VIEW"
        )
        spark.sql(
            f"{statement} {view_name} AS SELECT {', '.join(map(quoted, version.visible_schema.names))} FROM {backing_table}"
        )
        self._registered[backing_table] = version

    def _folders_to_build_on(
        self, table: str, version: Version, location: str
    ) -> set[str]:
        """Return the folders already registered on an external table.

        An empty set means the table should be recreated, e.g. after a failed publish.
        """
        previous = self._registered.pop(table, None)
        if (
            previous is None
            or previous.number != version.number - 2
            or set(previous.folders).isdisjoint(version.folders)
        ):
            return set()
        same_definition = (previous.schema, previous.partition_by) == (
            version.schema,
            version.partition_by,
        )
        return (
            set(previous.folders)
            if same_definition and self._is_at(table, location)
            else set()
        )

    def _is_at(self, table: str, location: str) -> bool:
        """Return whether the table exists at `location`.

        It may have been dropped, or its name reused by another lakehouse, since it was registered.
        """
        if not self._spark.catalog.tableExists(table):
            return False
        metadata_rows = self._spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()
        return (
            json.loads(metadata_rows[0][0]).get("location", "").replace(":///", ":/", 1)
            == location
        )


def _partition_clause(folder: str) -> str:
    spec = ", ".join(
        f"{quoted(name)} = {sql_string(value)}"
        for name, value in parse_partition_values(folder).items()
    )
    return f"PARTITION ({spec})"
