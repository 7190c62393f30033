"""Versioned Parquet tables with atomic commits.

Spark's built-in Parquet overwrite deletes the existing data before writing. A failure in between loses
the table, and a job cannot read the table it is overwriting. Instead, each change here is a regular
Spark write to a new folder, committed by a small version file that lists the active folders:

    <root>/gold/property_360/data/_write=3f9c.../region=North/part-....parquet
    <root>/gold/property_360/versions/0000000007.json

Only one application may write to a table at a time. Files are never deleted.
"""

import re
import threading
import uuid
from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType

from hearthlake.functions.columns import quoted
from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.frames import local_frame, lowercase_column_names
from hearthlake.runtime.scratch import NO_SUCCESS_FILE, new_scratch_path
from hearthlake.runtime.tasks import RetryPolicy
from hearthlake.tables.catalog import CatalogViews
from hearthlake.tables.schemas import merge_schemas, conform_to_schema
from hearthlake.tables.versions import WRITE_ID_COLUMN, Partitions, Version

_WRITE = StructField(WRITE_ID_COLUMN, StringType())
_TABLE_NAME = re.compile(r"(?:(\w+)\.)?(\w+)\.(\w+)", re.ASCII)

# Spark splits scans by bytes, and repetitive rows compress very well. This caps the rows a task reads from one file.
ROWS_PER_FILE = 1_000_000


class TableNotFoundError(LookupError):
    """Raised when a table does not exist in the lakehouse."""


class Lakehouse:
    """A collection of tables under one root folder, named `layer.table` or `catalog.layer.table`.

    If `in_catalog` is set, published tables can also be queried by name through `spark.sql`.
    `retries` is the retry policy that jobs apply to each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        in_catalog: bool = True,
        catalog: str = "lakehouse",
        retries: RetryPolicy = RetryPolicy(),
    ):
        self.spark = spark
        self.catalog = catalog.lower()
        self.retries = retries
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._views = CatalogViews(spark, _WRITE) if in_catalog else None
        self._last_seen: dict[tuple[str, str], int] = {}
        self._publishing = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch space, kept out of the catalog to avoid name collisions."""
        return cls(spark, new_scratch_path(spark, "lakehouse"), in_catalog=False)

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def could_have(self, name: str) -> bool:
        """Return whether `name` is a valid table name for this lakehouse. The table need not exist."""
        match = _TABLE_NAME.fullmatch(name.lower())
        return match is not None and match[1] in (None, self.catalog)

    def place(self, name: str) -> tuple[str, str]:
        """Parse a table name into (layer, table). Names are validated because they can come from configuration."""
        match = _TABLE_NAME.fullmatch(name.lower())
        if match is None:
            raise ValueError(f"a table name must look like layer.table, not {name!r}")
        if not self.could_have(name):
            raise ValueError(
                f"{name} is not in this lakehouse, whose catalog is {self.catalog}"
            )
        return match[2], match[3]

    def keeps_elsewhere(self, name: str) -> bool:
        """Return whether the table is stored at an external destination, where writes cannot be rolled back."""
        return False

    def version(self, name: str) -> Version | None:
        """Return the table's current version, or None if the table does not exist."""
        number = self._current_number(name)
        return (
            Version.from_json(self._files.read_text(self._version_file(name, number)))
            if number
            else None
        )

    def properties(self, name: str) -> dict[str, Any]:
        """Return the current table properties, or an empty dict if the table does not exist."""
        version = self.version(name)
        return version.properties if version else {}

    def table(
        self,
        name: str,
        partitions: Partitions | None = None,
        *,
        with_hidden: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table, optionally limited to `partitions`. Later commits are not visible in it."""
        version = self.version(name)
        if version is None:
            raise TableNotFoundError(f"no table {name} in {self.root}")
        stored_schema = StructType([*version.schema, _WRITE])
        output_schema = stored_schema if with_hidden else version.visible_schema
        data_path = self.data_folder(name)
        folders = version.folders_of(partitions or {})
        if not folders:
            return local_frame(self.spark, [], output_schema)
        reader = self.spark.read.schema(stored_schema).option("basePath", data_path)
        return reader.parquet(
            *[f"{data_path}/{folder}" for folder in folders]
        ).selectExpr(*map(quoted, output_schema.names))

    def row_count(self, name: str) -> int:
        """Return the row count from the Parquet footers, or 0 if the table does not exist."""
        return self.table(name).count() if self.exists(name) else 0

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        keep_columns: bool = False,
        skip_empty: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        The schema is also replaced unless `keep_columns` is set, in which case columns missing from `rows`
        are kept and filled with nulls. With `skip_empty`, empty input leaves an existing table unchanged.
        """
        rows = lowercase_column_names(rows)
        partition_cols = [column.lower() for column in partition_by]
        if keep_columns and (current := self.version(name)):
            rows = conform_to_schema(
                rows, merge_schemas(current.visible_schema, rows.schema)
            )
        folders, rows_written = self._write(name, rows, partition_cols)
        with self._publishing:
            current = self.version(name)
            if rows_written or not (skip_empty and current):
                self._publish(
                    name,
                    current,
                    rows.schema,
                    partition_cols,
                    folders,
                    properties or {},
                )
        return rows_written

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        *,
        replacing: Partitions | None = None,
        by_task: bool = False,
        skip_empty: bool = False,
        properties: Mapping[str, Any] | None = None,
    ) -> int:
        """Append rows and return the number written, creating the table or evolving its schema as needed.

        Partitions in `replacing` are dropped in the same commit, even if there are no new rows for
        them, which makes the write idempotent. Other files are unaffected.
        With `by_task`, each task's output gets its own write ID and can be replaced independently.
        """
        rows = lowercase_column_names(rows)
        partition_cols = [column.lower() for column in partition_by]
        folders, rows_written = self._write(name, rows, partition_cols, by_task)
        with self._publishing:
            current = self.version(name)
            if current is None:
                self._publish(
                    name, None, rows.schema, partition_cols, folders, properties or {}
                )
            elif current.partition_by != partition_cols:
                raise ValueError(
                    f"{name} is partitioned by {current.partition_by}, not by {partition_cols}"
                )
            elif rows_written or not skip_empty:
                replaced_folders = (
                    set(current.folders_of(replacing)) if replacing else set()
                )
                folders = [
                    folder
                    for folder in current.folders
                    if folder not in replaced_folders
                ] + folders
                schema = merge_schemas(current.schema, rows.schema)
                self._publish(
                    name,
                    current,
                    schema,
                    partition_cols,
                    folders,
                    {**current.properties, **(properties or {})},
                )
        return rows_written

    def annotate(self, name: str, properties: Mapping[str, Any]) -> None:
        """Update table properties in a metadata-only commit."""
        with self._publishing:
            current = self.version(name)
            self._publish(
                name,
                current,
                current.schema,
                current.partition_by,
                current.folders,
                current.properties | properties,
            )

    def data_folder(self, name: str) -> str:
        """Return the base path that a version's `folders` are relative to."""
        return "/".join([self.root, *self.place(name), "data"])

    def _versions_folder(self, name: str) -> str:
        return "/".join([self.root, *self.place(name), "versions"])

    def _version_file(self, name: str, number: int) -> str:
        return f"{self._versions_folder(name)}/{number:010}.json"

    def _current_number(self, name: str) -> int:
        """Return the latest version number, or 0 if the table does not exist.

        Version numbers are contiguous, so this probes forward from the cached number. The folder is
        listed only if no number is cached or its version file is missing.
        """
        number = self._last_seen.get(self.place(name))
        if number and self._files.exists(self._version_file(name, number)):
            while self._files.exists(self._version_file(name, number + 1)):
                number += 1
        else:
            path = self._files.last_match(f"{self._versions_folder(name)}/*.json")
            number = int(PurePosixPath(path).stem) if path else 0
        self._last_seen[self.place(name)] = number
        return number

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_cols: list[str],
        by_task: bool = False,
    ) -> tuple[list[str], int]:
        """Write rows to new folders and return the relative partition paths and the row count."""
        data_path = self.data_folder(name)
        write_id = uuid.uuid4().hex
        observation = Observation()
        rows = rows.observe(observation, expr("count(*) AS written"))
        if by_task:
            rows = rows.withColumn(
                WRITE_ID_COLUMN, expr(f"'{write_id}-' || spark_partition_id()")
            )
            writer = rows.write.mode("append").partitionBy(
                WRITE_ID_COLUMN, *partition_cols
            )
            output_path = data_path
        else:
            writer = rows.write.partitionBy(*partition_cols)
            output_path = f"{data_path}/{WRITE_ID_COLUMN}={write_id}"
        writer.options(**NO_SUCCESS_FILE, maxRecordsPerFile=ROWS_PER_FILE).parquet(
            output_path
        )
        rows_written = observation.get["written"]
        paths = (
            self._files.glob(
                f"{data_path}/{WRITE_ID_COLUMN}={write_id}*"
                + "/*=*" * len(partition_cols)
            )
            if rows_written
            else []
        )
        return [
            "/".join(path.split("/")[-len(partition_cols) - 1 :]) for path in paths
        ], rows_written

    def _publish(
        self,
        name: str,
        current: Version | None,
        schema: StructType,
        partition_cols: list[str],
        folders: list[str],
        properties: Mapping[str, Any],
    ) -> None:
        schema = StructType(
            [StructField(field.name, field.dataType) for field in schema.toNullable()]
        )
        version = Version(
            current.number + 1 if current else 1,
            schema,
            partition_cols,
            folders,
            dict(properties),
        )
        self._files.create_text(
            self._version_file(name, version.number), version.to_json()
        )
        if self._views and not self.keeps_elsewhere(name):
            self._views.publish(*self.place(name), version, self.data_folder(name))
