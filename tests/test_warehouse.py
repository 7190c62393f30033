"""Warehouse source tests. JDBC tests use Spark's bundled Derby database, running in memory in the test JVM."""

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from hearthlake.jobs.bronze import copy_to_bronze, read_warehouse_snapshot
from hearthlake.jobs.silver import load_warehouse_tables
from hearthlake.runtime.frames import local_frame
from hearthlake.sources.files import LandingZone
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.registry import WarehouseTable
from hearthlake.sources.systems import load_settings
from hearthlake.sources.warehouse import (
    ConnectorWarehouse,
    ExtractWarehouse,
    snowflake_options,
)
from tests.support import to_multiset, physical_plan

RUN_TIME = datetime(2025, 7, 1, 9)
REPAIRS = WarehouseTable(None, "APP", "REPAIRS", "silver.repairs")
ROWS = [(n, " tap ", datetime(2025, 3, 30, 1, 30, 0, n)) for n in range(40)] + [
    (None, "", None),
    (7, None, None),
] * 2

EXAMPLE_SETTINGS_PATH = str(Path(__file__).parents[1] / "examples" / "settings.yaml")
# Dummy values for testing; these are not real credentials.
ENV_VARS = {
    "WAREHOUSE_URL": "jdbc:example://warehouse",
    "WAREHOUSE_USER": "loader",
    "WAREHOUSE_PASSWORD": "not-a-password",
    "API_TOKEN": "not-a-token",
}


@pytest.fixture(scope="module")
def warehouse(spark):
    options = {"url": "jdbc:derby:memory:warehouse;create=true"}
    df = local_frame(
        spark, ROWS, "ID bigint, NOTE string, UPDATED_AT timestamp_ntz"
    ).coalesce(1)
    df.write.format("jdbc").options(
        **options, dbtable="REPAIRS", createTableColumnTypes="NOTE STRING"
    ).save()
    return ConnectorWarehouse(spark, "jdbc", options, connections=4)


def test_partitioned_read_returns_every_row_once(warehouse):
    df = warehouse.read(replace(REPAIRS, split_by="ID"))
    assert df.columns == ["id", "note", "updated_at"]
    assert to_multiset(df) == to_multiset(ROWS)
    assert df.selectExpr("spark_partition_id()").distinct().count() == 4


def test_queries_and_filters_are_pushed_down(warehouse):
    table_config = replace(
        REPAIRS, query="SELECT ID FROM REPAIRS WHERE ID > 37", split_by="ID"
    )
    assert to_multiset(warehouse.read(table_config)) == to_multiset([(38,), (39,)])
    assert (
        warehouse.read(
            replace(table_config, query="SELECT ID FROM REPAIRS WHERE ID > 99")
        ).collect()
        == []
    )
    assert "*GreaterThan(ID,37)" in physical_plan(
        warehouse.read(REPAIRS).where("id > 37")
    )


def test_copy_to_bronze_overwrites_only_its_date_partition(lake, warehouse):
    for day in (1, 2, 2):
        copy_to_bronze(lake, warehouse, REPAIRS, date(2025, 7, day))
    assert to_multiset(lake.table("bronze.repairs")) == to_multiset(
        (*row, date(2025, 7, day)) for row in ROWS for day in (1, 2)
    )


def test_remote_table_loads_to_silver_via_bronze_with_rule_applied(lake, warehouse):
    rules = {"repairs": lambda df: df.where("note = 'tap'")}
    (load_result,) = load_warehouse_tables(lake, warehouse, [REPAIRS], RUN_TIME, rules)
    assert (load_result.rows_read, load_result.rows_written) == (44, 40)
    assert to_multiset(
        read_warehouse_snapshot(lake, warehouse, REPAIRS, RUN_TIME.date())
    ) == to_multiset(ROWS)


def test_snowflake_options_set_either_dbtable_or_query():
    table_config = WarehouseTable("REPAIR_DB", "CORE", "REPAIRS", "silver.repairs")
    assert snowflake_options(table_config) == {
        "sfDatabase": "REPAIR_DB",
        "sfSchema": "CORE",
        "dbtable": "REPAIRS",
    }
    assert snowflake_options(replace(REPAIRS, query="SELECT 1")) == {
        "sfSchema": "APP",
        "query": "SELECT 1",
    }


def test_extract_queries_are_read_only(spark, frame, tmp_path):
    frame([(1,), (2,)], "id int").write.parquet(str(tmp_path / "repairs"))
    extracts = ExtractWarehouse(LandingZone(spark, str(tmp_path)))
    assert extracts.read(
        replace(REPAIRS, query="SELECT max(ID), '{x}' FROM Repairs;")
    ).collect() == [(2, "{x}")]
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        extracts.read(replace(REPAIRS, query="DROP TABLE IF EXISTS repairs"))


def test_example_settings_define_housing_sources_and_hide_secrets(lake, tmp_path):
    pytest.importorskip("yaml")
    registry, systems = load_settings(
        lake, EXAMPLE_SETTINGS_PATH, {**ENV_VARS, "LANDING_FOLDER": str(tmp_path)}
    )
    assert (registry.feeds, registry.endpoints) == (
        HOUSING_REGISTRY.feeds,
        HOUSING_REGISTRY.endpoints,
    )
    assert registry.source_of("silver.repair_history").split_by == "REPAIR_ID"
    assert systems.warehouse.options["password"] == "not-a-password"
    assert "not-a-" not in repr(systems)
    with pytest.raises(ValueError, match="LANDING_FOLDER"):
        load_settings(lake, EXAMPLE_SETTINGS_PATH, ENV_VARS)


def test_unconfigured_systems_fall_back_to_extracts(lake, tmp_path):
    (tmp_path / "settings.json").write_text(
        json.dumps({"files": {"base": str(tmp_path), "feeds": []}})
    )
    registry, systems = load_settings(lake, str(tmp_path / "settings.json"), {})
    assert (registry.feeds, registry.tables, systems.warehouse.is_remote) == (
        (),
        HOUSING_REGISTRY.tables,
        False,
    )
