"""Readers for warehouse tables and queries, backed by a live connector or Parquet extracts."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from hearthlake.runtime.frames import lowercase_column_names, run_sql_with_tables
from hearthlake.sources.files import LandingZone
from hearthlake.sources.registry import WarehouseTable


class Warehouse(Protocol):
    """Interface for reading warehouse tables and queries."""

    # Whether every DataFrame action re-queries a remote system. Jobs stage such tables before using them.
    is_remote: bool

    def read(self, source: WarehouseTable) -> DataFrame:
        """Return the table or query result with lowercase column names."""


@dataclass(frozen=True)
class ConnectorWarehouse:
    """A warehouse accessed through a Spark connector: 'jdbc', or 'snowflake' if installed.

    `options` holds the connection URL and credentials, which are supplied by the caller and never persisted.
    """

    spark: SparkSession
    connector: str
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16
    is_remote: bool = True

    def read(self, source: WarehouseTable) -> DataFrame:
        options = (
            self._jdbc_options(source)
            if self.connector == "jdbc"
            else snowflake_options(source)
        )
        return lowercase_column_names(self._load(options))

    def _load(self, options: Mapping[str, str]) -> DataFrame:
        return (
            self.spark.read.format(self.connector)
            .options(**{**self.options, **options})
            .load()
        )

    def _jdbc_options(self, source: WarehouseTable) -> dict[str, str]:
        relation = (
            f"({source.query}) configured_query"
            if source.query
            else _qualified_name(source)
        )
        options = {
            "dbtable": relation,
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
        }
        if source.split_by is None:
            return options
        bounds_query = f"SELECT MIN({source.split_by}) AS lowest, MAX({source.split_by}) AS highest FROM {relation}"
        lower_bound, upper_bound = self._load(
            {"query": bounds_query, "preferTimestampNTZ": "true"}
        ).first()
        if lower_bound is None:
            return options
        # The first and last partitions are open-ended and the first includes nulls, so the bounds never filter rows.
        return {
            **options,
            "partitionColumn": source.split_by,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(self.connections),
        }


@dataclass(frozen=True)
class ExtractWarehouse:
    """A warehouse backed by Parquet extracts, one dataset per table. Queries run in Spark SQL."""

    extracts: LandingZone
    is_remote: bool = False

    def read(self, source: WarehouseTable) -> DataFrame:
        if source.query is None:
            return self.extracts.read(source.name)
        identifiers = set(re.findall(r"[a-z_]\w*", source.query.lower()))
        tables = {
            name: self.extracts.read(name)
            for name in sorted(identifiers)
            if self.extracts.has(name)
        }
        return lowercase_column_names(
            run_sql_with_tables(self.extracts.spark, source.query, tables)
        )


def snowflake_options(source: WarehouseTable) -> dict[str, str]:
    """Return the Snowflake connector options for a table or query. The connector parallelizes the unload itself."""
    options = {"sfDatabase": source.database, "sfSchema": source.schema}
    options |= {"query": source.query} if source.query else {"dbtable": source.table}
    return {name: value for name, value in options.items() if value is not None}


def _qualified_name(source: WarehouseTable) -> str:
    return ".".join(
        part for part in (source.database, source.schema, source.table) if part
    )
