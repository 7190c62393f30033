"""The three source systems used by a run, and parsing of the settings file that configures them."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from hearthlake.runtime.filesystem import FileSystem
from hearthlake.sources.files import LandingZone
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.http_pages import PageClient
from hearthlake.sources.live_api import LiveApi
from hearthlake.sources.pulls import Api, RecordedApi
from hearthlake.sources.registry import (
    Endpoint,
    FileFeed,
    GoldTable,
    Registry,
    WarehouseTable,
)
from hearthlake.sources.warehouse import ConnectorWarehouse, ExtractWarehouse, Warehouse
from hearthlake.tables.destinations import Destination
from hearthlake.tables.lakehouse import Lakehouse

_VARIABLE_PATTERN = re.compile(r"\$\{(\w+)\}")


@dataclass(frozen=True)
class Systems:
    """The source systems: landing zone, warehouse and web API."""

    landing: LandingZone
    warehouse: Warehouse
    api: Api

    @classmethod
    def from_extracts(cls, spark: SparkSession, base_path: str) -> "Systems":
        """Create all three systems backed by a single directory of Parquet extracts."""
        landing = LandingZone(spark, base_path)
        return cls(landing, ExtractWarehouse(landing), RecordedApi(landing))


def read_settings(spark: SparkSession, path: str, variables: Mapping[str, str]) -> dict:
    """A JSON or YAML settings file; `examples/settings.yaml` is one.

    `${NAME}` in a value is taken from `variables`, which keeps secrets out of the file.
    """
    text = FileSystem(spark, path).read_text(path)
    return _substitute_variables(
        json.loads(text) if path.endswith(".json") else _parse_yaml(text), variables
    )


def parse_gold_tables(settings: dict) -> tuple[GoldTable, ...]:
    """Return the configured Gold tables, defaulting to the housing registry's if the section is missing."""
    return _entries(GoldTable, settings.get("gold"), HOUSING_REGISTRY.gold)


def destinations(settings: dict) -> dict[str, Destination]:
    """Return the custom catalog or path destinations in the settings, keyed by table name."""
    return {
        name: Destination(**entry)
        for name, entry in (settings.get("destinations") or {}).items()
    }


def load_settings(
    lake: Lakehouse, path: str, variables: Mapping[str, str]
) -> tuple[Registry, Systems]:
    """Build the registry and source systems from a settings file.

    A section that omits its source list defaults to the housing registry's. Without a warehouse `connector`
    or an API `base_url`, that system falls back to the extracts under `files.base`.
    """
    settings = read_settings(lake.spark, path, variables)
    files, warehouse, api = (
        settings.get(section) or {} for section in ("files", "warehouse", "api")
    )

    systems = Systems.from_extracts(lake.spark, files["base"])
    if "connector" in warehouse:
        connector_args = warehouse["connector"], warehouse.get("options", {})
        connections = int(warehouse.get("connections", ConnectorWarehouse.connections))
        systems = replace(
            systems,
            warehouse=ConnectorWarehouse(lake.spark, *connector_args, connections),
        )
    if "base_url" in api:
        connections = int(api.get("connections", LiveApi.connections))
        client = PageClient(
            api["token"], attempts=int(api.get("attempts", PageClient.attempts))
        )
        systems = replace(
            systems, api=LiveApi(lake, api["base_url"], client, connections)
        )
    return (
        replace(_registry(files, warehouse, api), gold=parse_gold_tables(settings)),
        systems,
    )


def _registry(files: dict, warehouse: dict, api: dict) -> Registry:
    tables = _entries(WarehouseTable, warehouse.get("tables"), HOUSING_REGISTRY.tables)
    split_by = warehouse.get("split_by", {})
    return Registry(
        feeds=_entries(FileFeed, files.get("feeds"), HOUSING_REGISTRY.feeds),
        tables=tuple(
            replace(table, split_by=split_by.get(table.name, table.split_by))
            for table in tables
        ),
        endpoints=_entries(Endpoint, api.get("endpoints"), HOUSING_REGISTRY.endpoints),
    )


def _entries(
    entry_cls: type, entries: tuple[dict, ...] | None, default: tuple
) -> tuple:
    return (
        default if entries is None else tuple(entry_cls(**entry) for entry in entries)
    )


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; install it or write the settings as JSON"
        ) from error
    return yaml.safe_load(text)


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return tuple(_substitute_variables(item, variables) for item in value)
    if not isinstance(value, str):
        return value
    try:
        return _VARIABLE_PATTERN.sub(lambda match: variables[match[1]], value)
    except KeyError as error:
        raise ValueError(
            f"the settings use the variable {error}, which is not set"
        ) from error
