"""Table version metadata: the schema and data folders of a committed snapshot."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql.types import StructType

# A partition filter mapping columns to allowed values. A partition must match on every listed column.
Partitions = Mapping[str, Collection[Any]]

# Partition column identifying the write that produced each row.
WRITE_ID_COLUMN = "_write"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. `properties` holds metadata that a job commits along with its data.

    Partition columns whose names start with an underscore only control the storage layout and are
    hidden from readers.
    """

    number: int
    schema: StructType
    partition_by: list[str]
    folders: list[str]
    properties: dict[str, Any]

    @classmethod
    def from_json(cls, text: str) -> "Version":
        metadata = json.loads(text)
        return cls(**{**metadata, "schema": StructType.fromJson(metadata["schema"])})

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @property
    def writes(self) -> list[str]:
        return sorted(
            {parse_partition_values(folder)[WRITE_ID_COLUMN] for folder in self.folders}
        )

    @property
    def visible_schema(self) -> StructType:
        hidden_cols = [name for name in self.partition_by if name.startswith("_")]
        return StructType(
            [field for field in self.schema if field.name not in hidden_cols]
        )

    def folders_of(self, partitions: Partitions) -> list[str]:
        """Return the folders that match the partition filter."""
        unknown_cols = set(partitions) - {WRITE_ID_COLUMN, *self.partition_by}
        if unknown_cols:
            raise ValueError(f"the table is not partitioned by {sorted(unknown_cols)}")
        filters = {
            name: {_format_partition_value(value) for value in values}
            for name, values in partitions.items()
        }
        return [
            folder
            for folder in self.folders
            if all(
                parse_partition_values(folder)[name] in values
                for name, values in filters.items()
            )
        ]


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse partition values from a Hive-style path such as `region=North/day=2025-07-01`."""
    pairs = (part.split("=", 1) for part in folder.split("/"))
    return {
        unquote(name): None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


def _format_partition_value(value: Any) -> str | None:
    """Format a value as Spark does in partition paths, where an empty string is equivalent to null."""
    if isinstance(value, bool):
        return str(value).lower()
    return None if value is None or value == "" else str(value)
