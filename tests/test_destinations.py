from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException

from hearthlake.jobs.bronze import copy_to_date_folder
from hearthlake.jobs.gold import refresh_gold
from hearthlake.jobs.run_log import LoadError
from hearthlake.jobs.silver import load_all, load_dated_tenancies, load_feeds
from hearthlake.plans.gold import COMPLIANCE_AUDIT
from hearthlake.queries import gold_sql
from hearthlake.sources.files import LandingZone
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.registry import FileFeed, GoldTable
from hearthlake.sources.systems import Systems
from hearthlake.tables.destinations import Destination, RoutedLakehouse
from tests.support import to_multiset, connect_duckdb_to_extracts, settings

MONDAY = datetime(2025, 6, 30, 9)
TUESDAY = datetime(2025, 7, 1, 9)


@pytest.fixture
def systems(spark, data_dir):
    return Systems.from_extracts(spark, str(data_dir / "sf0.001"))


def test_bronze_rerun_overwrites_only_its_date_partition(spark, systems, tmp_path):
    destination = Destination(path=str(tmp_path), mode="overwrite")
    source = HOUSING_REGISTRY.source_of("silver.repair_history")
    row_count = copy_to_date_folder(
        systems.warehouse, source, destination, MONDAY.date()
    )
    monday_files = set(spark.read.parquet(destination.path).inputFiles())
    for _ in range(2):
        copy_to_date_folder(systems.warehouse, source, destination, TUESDAY.date())
    bronze_df = spark.read.parquet(destination.path)
    assert to_multiset(bronze_df.groupBy("landing_date").count()) == to_multiset(
        [(MONDAY.date(), row_count), (TUESDAY.date(), row_count)]
    )
    assert monday_files < set(bronze_df.inputFiles())


def test_second_tenancy_load_replaces_previous_snapshot(spark, systems, tmp_path):
    for run_time in (MONDAY, TUESDAY):
        row_count = load_dated_tenancies(
            systems.landing.read("tenancy_records"),
            Destination(path=str(tmp_path), mode="overwrite"),
            run_time,
        )
    assert spark.read.parquet(str(tmp_path)).groupBy(
        "ingested_date"
    ).count().collect() == [(date(2025, 7, 1), row_count)]


def test_default_write_rejects_existing_path_and_unknown_catalog(spark, tmp_path):
    (tmp_path / "theirs.txt").write_text("keep")
    for destination in (
        Destination(path=str(tmp_path)),
        Destination(table="dev.default.homes"),
    ):
        with pytest.raises(AnalysisException):
            destination.write(spark.range(1))
    assert (tmp_path / "theirs.txt").exists() and not spark.catalog.tableExists(
        "default.homes"
    )


def test_routes_silver_and_gold_tables_to_custom_destinations(
    spark, systems, data_dir, tmp_path
):
    destinations = {
        "silver.property_details": Destination(
            path=str(tmp_path / "homes"), file_format="json"
        ),
        "gold.audit": Destination(table="certificate_audit", file_format="orc"),
    }
    lake = RoutedLakehouse(
        spark, str(tmp_path / "lake"), destinations, in_catalog=False
    )
    load_all(
        lake,
        HOUSING_REGISTRY.only({f"silver.{name}" for name in COMPLIANCE_AUDIT.inputs}),
        systems,
        TUESDAY,
    )
    refresh_gold(lake, TUESDAY, [GoldTable("compliance_audit", "gold.audit")])
    expected = connect_duckdb_to_extracts(data_dir / "sf0.001").sql(
        f"SELECT certificate_id, region FROM ({gold_sql.COMPLIANCE_AUDIT})"
    )
    assert to_multiset(
        spark.table("certificate_audit").select("certificate_id", "region")
    ) == to_multiset(expected.fetchall())
    assert (
        lake.version("gold.audit").folders
        == lake.version("silver.property_details").folders
        == []
    )
    with pytest.raises(ValueError, match="refreshed whole"):
        lake.append("gold.audit", spark.range(1))


def test_load_retries_transient_error_and_preserves_table_on_persistent_error(
    lake, systems, monkeypatch
):
    def run_load(run_time):
        return load_feeds(lake, systems.landing, HOUSING_REGISTRY.feeds[:1], run_time)[
            0
        ]

    initial_load = run_load(MONDAY)
    original_write = lake._write
    pending_errors = [OSError("storage is away")] * 4

    def flaky_write(*args):
        result = original_write(*args)
        if pending_errors:
            raise pending_errors.pop()
        return result

    monkeypatch.setattr(lake, "_write", flaky_write)
    with pytest.raises(LoadError, match="3 attempts made: OSError"):
        run_load(TUESDAY)
    assert lake.table(initial_load.target).select(
        "silver_ingested_at"
    ).distinct().collect() == [(MONDAY,)]
    retried_load = run_load(TUESDAY)
    assert (
        retried_load.attempts,
        retried_load.rows_read,
        lake.row_count(initial_load.target),
    ) == (2, initial_load.rows_read, initial_load.rows_written)


@pytest.mark.parametrize(("multi_line", "split"), [(True, False), (False, True)])
def test_csv_feed_is_splittable_unless_multiline(spark, tmp_path, multi_line, split):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "a.csv").write_text(
        "id,note\n" + "".join(f"{n},text\n" for n in range(5000))
    )
    feed = FileFeed(
        "notes",
        "notes",
        "silver.notes",
        ("id",),
        schema="id int, note string",
        file_format="csv",
        multi_line=multi_line,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        task_count, row_count = (
            LandingZone(spark, str(tmp_path))
            .read_feed(feed)
            .selectExpr("spark_partition_id() AS task", "id")
            .selectExpr("count(DISTINCT task)", "count(id)")
            .first()
        )
    assert (task_count > 1, row_count) == (split, 5000)


def test_every_warehouse_table_has_split_column():
    assert all(table.split_by for table in HOUSING_REGISTRY.tables)
