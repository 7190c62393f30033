"""Batch and streaming file readers with a common interface across formats."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType, StructField, StructType

from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.frames import lowercase_column_names, union_all
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.sources.registry import FileFeed

# Landing zone partition directories are named like `date=2025-07-01`.
DATE_PARTITION_COLUMN = "date"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

# Options that let values round-trip exactly. Spark's defaults would trim CSV fields, split
# records on quoted newlines and truncate timestamps to milliseconds.
LOSSLESS_OPTIONS = {
    "csv": {
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
}

_DATASET_NAME_PATTERN = re.compile(r"[\w-]+(/[\w-]+)*", re.ASCII)


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet, CSV, JSON, or any other format on the cluster's classpath, such as Delta.

    CSV and JSON require a schema, since inference scans the data twice and can vary between
    runs. A malformed record fails the job unless the caller overrides `mode`.
    """
    if schema is None and file_format in LOSSLESS_OPTIONS:
        raise ValueError(f"{file_format} files need a declared schema")
    reader = spark.read.format(file_format).options(
        **{**_get_read_options(file_format), **options}
    )
    return (reader if schema is None else reader.schema(schema)).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream files from a directory, oldest first. Late-arriving files are never skipped."""
    options = {**_get_read_options(file_format), "maxFileAge": "36500d", **options}
    if files_per_batch:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return (
        spark.readStream.format(file_format)
        .options(**options)
        .schema(schema)
        .load(path)
    )


def read_mixed_formats(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str = "landing_date",
    formats: Sequence[str] = ("csv", "json", "parquet"),
) -> DataFrame:
    """Read date partitions that contain mixed file formats, identified by file extension.

    The partition date and `file_format` are appended to the schema's columns. Spark packs small
    files into full-sized tasks, so even thousands of them add little overhead.
    """

    def read_format(file_format: str) -> DataFrame:
        extension_glob = f"*.{{{file_format},{file_format}.*}}"
        df = read_files(
            spark,
            path,
            file_format,
            _add_date_partition_field(schema),
            pathGlobFilter=extension_glob,
        )
        return df.withColumnRenamed(DATE_PARTITION_COLUMN, date_column).withColumn(
            "file_format", lit(file_format)
        )

    return union_all(map_concurrently(spark, read_format, formats))


class LandingZone:
    """A base directory of datasets, each stored as `<name>/date=.../`, a plain directory, or `<name>.parquet`."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self._files = FileSystem(spark, base)
        self.base = self._files.qualified(base)

    def has(self, name: str) -> bool:
        return self._locate(name) is not None

    def read(
        self,
        name: str,
        date_column: str | None = "landing_date",
        schema: str | None = None,
        file_format: str = "parquet",
        multi_line: bool = True,
    ) -> DataFrame:
        """Read a full dataset. The partition date becomes `date_column`, unless the files already have that column.

        Without an explicit schema, the schemas of all date partitions are merged.
        """
        path = self._path(name)
        options = get_multiline_options(file_format, multi_line)
        partition_glob = f"{path}/{DATE_PARTITION_COLUMN}=*"
        if self._files.last_match(partition_glob) is None:
            return lowercase_column_names(
                read_files(self.spark, path, file_format, schema, **options)
            )
        df = read_files(
            self.spark,
            partition_glob,
            file_format,
            schema,
            basePath=path,
            mergeSchema="true",
            **options,
        )
        return _with_partition_date(lowercase_column_names(df), date_column)

    def read_feed(self, feed: FileFeed) -> DataFrame:
        """Read all landed files for a feed."""
        return self.read(
            feed.path, feed.date_column, feed.schema, feed.file_format, feed.multi_line
        )

    def stream_feed(
        self, feed: FileFeed, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream files from the feed's date partitions. This is the streaming equivalent of `read_feed`."""
        if feed.schema:
            file_schema = StructType.fromDDL(feed.schema)
        else:
            file_schema = self.read(
                feed.path, date_column=None, file_format=feed.file_format
            ).schema
        path = self._path(feed.path)
        options = get_multiline_options(feed.file_format, feed.multi_line)
        df = stream_files(
            self.spark,
            path,
            _add_date_partition_field(file_schema),
            feed.file_format,
            files_per_batch,
            **options,
        )
        return _with_partition_date(lowercase_column_names(df), feed.date_column)

    def _path(self, name: str) -> str:
        path = self._locate(name)
        if path is None:
            raise FileNotFoundError(f"no dataset {name} in {self.base}")
        return path

    def _locate(self, name: str) -> str | None:
        if not _DATASET_NAME_PATTERN.fullmatch(name):
            return None
        candidates = (f"{self.base}/{name}.parquet", f"{self.base}/{name}")
        return next((path for path in candidates if self._files.exists(path)), None)


def get_multiline_options(file_format: str, multi_line: bool) -> dict[str, str]:
    """Return the `multiLine` option for CSV. Spark can only split a CSV file across tasks when it is disabled."""
    return {"multiLine": str(multi_line).lower()} if file_format == "csv" else {}


def _get_read_options(file_format: str) -> dict[str, str]:
    return (
        {**LOSSLESS_OPTIONS[file_format], "mode": "FAILFAST"}
        if file_format in LOSSLESS_OPTIONS
        else {}
    )


def _add_date_partition_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(DATE_PARTITION_COLUMN, DateType())])


def _with_partition_date(df: DataFrame, date_column: str | None) -> DataFrame:
    if date_column is None or date_column in df.columns:
        return df.drop(DATE_PARTITION_COLUMN)
    return df.withColumn(date_column, col(DATE_PARTITION_COLUMN).cast("date")).drop(
        DATE_PARTITION_COLUMN
    )
