"""Declarative source definitions. Adding a source only requires a new registry entry."""

from collections.abc import Collection
from dataclasses import dataclass


@dataclass(frozen=True)
class FileFeed:
    """A file source landed in `date=` partitions under `path`.

    `stamp` is the column that orders the versions of a key, and is output as `ingested_at`. The
    partition date is output as `date_column`, or dropped if that is None. CSV and JSON require a DDL
    `schema`; for Parquet it avoids reading every file's footer. If one of the keys is a time column,
    setting it as `key_time` enables file skipping during merges. Each CSV file is read by a single
    task unless `multi_line` is disabled, which is only safe if no value contains a newline.
    """

    name: str
    path: str
    target: str
    keys: tuple[str, ...]
    stamp: str = "ingested_at"
    date_column: str | None = "landing_date"
    schema: str | None = None
    file_format: str = "parquet"
    key_time: str | None = None
    multi_line: bool = True

    def __post_init__(self):
        if self.key_time is not None and self.key_time not in self.keys:
            raise ValueError(f"the key_time of {self.name} must be one of its keys")

    @property
    def source_system(self) -> str:
        return "adls"


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table or, if `query` is set, the result of a SELECT against its database.

    `split_by` is an integer or date column used to range-partition parallel JDBC reads.
    """

    database: str | None
    schema: str | None
    table: str
    target: str
    query: str | None = None
    split_by: str | None = None

    @property
    def name(self) -> str:
        return self.table.lower()

    @property
    def source_system(self) -> str:
        return f"snowflake:{self.database}"


@dataclass(frozen=True)
class Endpoint:
    """A paginated API endpoint whose items have the DDL `schema`. Structs in `flatten` are expanded into columns."""

    name: str
    path: str
    target: str
    keys: tuple[str, ...]
    schema: str
    flatten: tuple[str, ...] = ()

    @property
    def source_system(self) -> str:
        return f"webapi:{self.name}"


@dataclass(frozen=True)
class GoldTable:
    """The target table, partition columns and consuming teams of a named Gold dataset."""

    name: str
    target: str
    consumers: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ("region",)


@dataclass(frozen=True)
class Registry:
    """The sources for the three ingestion jobs and the Gold tables derived from them."""

    feeds: tuple[FileFeed, ...] = ()
    tables: tuple[WarehouseTable, ...] = ()
    endpoints: tuple[Endpoint, ...] = ()
    gold: tuple[GoldTable, ...] = ()

    def source_of(self, target: str) -> FileFeed | WarehouseTable | Endpoint:
        """Return the source that loads the given Silver table."""
        for source in (*self.feeds, *self.tables, *self.endpoints):
            if source.target == target:
                return source
        raise LookupError(f"no source loads {target}")

    def feed(self, name: str) -> FileFeed:
        for feed in self.feeds:
            if feed.name == name:
                return feed
        raise LookupError(f"there is no feed {name}")

    def only(self, targets: Collection[str]) -> "Registry":
        """Return a registry containing only the sources that load the given Silver tables."""
        source_groups = (self.feeds, self.tables, self.endpoints)
        return Registry(
            *[
                tuple(source for source in group if source.target in targets)
                for group in source_groups
            ]
        )
