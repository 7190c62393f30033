from datetime import date

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.tables import lakehouse
from hearthlake.tables.lakehouse import Lakehouse, TableNotFoundError
from hearthlake.tables.merges import compact, refresh_copy
from tests.support import to_multiset, physical_plan

HOMES_SCHEMA = "id int, region string"
EDGE_CASE_REGIONS = ["Côte", "Marrow/Fenlow", "St Ivrel's", "007", "East ", "east"]
EDGE_CASE_REGIONS += ["a}b,c*", "\tq", "50%25", "a=b\\", None]


def test_reader_keeps_snapshot_after_overwrite(lake, frame):
    lake.overwrite("silver.homes", frame([(1, "old")], HOMES_SCHEMA))
    snapshot_df = lake.table("silver.homes")
    assert (
        lake.overwrite(
            "silver.homes", snapshot_df.selectExpr("id + 1 AS id", "'new' AS region")
        )
        == 1
    )
    assert snapshot_df.collect() == [(1, "old")]
    assert lake.table("silver.homes").collect() == [(2, "new")]


def test_partial_write_failure_leaves_table_unchanged(spark, lake, frame):
    lake.overwrite("silver.homes", frame([(1, "old")], HOMES_SCHEMA))
    ids_df = spark.range(0, 4, numPartitions=4)
    failing_df = ids_df.selectExpr(
        "int(id) AS id", "if(id = 3, raise_error('lost'), 'new') AS region"
    )
    for write in (lake.overwrite, lake.append):
        with pytest.raises(Exception, match="lost"):
            write("silver.homes", failing_df)
    assert lake.table("silver.homes").collect() == [(1, "old")]


def test_new_session_discovers_tables_from_storage(spark, lake, frame):
    lake.overwrite(
        "lakehouse.silver.homes", frame([(1, "North")], HOMES_SCHEMA), ["region"]
    )
    assert Lakehouse(spark.newSession(), lake.root).table("SILVER.Homes").collect() == [
        (1, "North")
    ]


def test_overwrite_replaces_schema_unless_keep_columns_is_set(lake, frame):
    lake.overwrite("silver.homes", frame([(1, "N1")], "id int, postcode string"))
    lake.overwrite(
        "silver.homes", frame([(2, 90)], "ID bigint, RENT int"), keep_columns=True
    )
    assert lake.table("silver.homes").dtypes == [
        ("id", "bigint"),
        ("postcode", "string"),
        ("rent", "int"),
    ]
    assert lake.table("silver.homes").collect() == [(2, None, 90)]
    with pytest.raises(ValueError, match="rent is stored as int"):
        lake.overwrite(
            "silver.homes", frame([("high",)], "rent string"), keep_columns=True
        )
    lake.overwrite("silver.homes", frame([("high",)], "rent string"))
    assert lake.table("silver.homes").dtypes == [("rent", "string")]


def test_append_supports_new_columns_and_type_widening(lake, frame):
    lake.append("bronze.homes", frame([(1,)], "id int"))
    lake.append("bronze.homes", frame([(2**40, "North")], "id bigint, region string"))
    assert to_multiset(lake.table("bronze.homes")) == to_multiset(
        [(1, None), (2**40, "North")]
    )


def test_skip_empty_creates_empty_table_or_preserves_existing_rows(lake, frame):
    lake.overwrite("silver.homes", frame([], HOMES_SCHEMA), ["region"], skip_empty=True)
    assert (lake.table("silver.homes").columns, lake.row_count("silver.homes")) == (
        ["id", "region"],
        0,
    )
    lake.overwrite("silver.homes", frame([(1, "North")], HOMES_SCHEMA), ["region"])
    lake.overwrite("silver.homes", frame([], HOMES_SCHEMA), ["region"], skip_empty=True)
    assert lake.row_count("silver.homes") == 1


def test_edge_case_partition_values_round_trip_and_can_be_replaced(lake, frame):
    rows = list(enumerate(EDGE_CASE_REGIONS))
    lake.overwrite("gold.homes", frame(rows, HOMES_SCHEMA), ["region"])
    assert to_multiset(lake.table("gold.homes")) == to_multiset(rows)
    lake.append(
        "gold.homes",
        frame([], HOMES_SCHEMA),
        ["region"],
        replacing={"region": EDGE_CASE_REGIONS[1:]},
    )
    assert lake.table("gold.homes").collect() == rows[:1]


def test_replacing_by_one_partition_column_preserves_other_partitions(lake, frame):
    schema = f"{HOMES_SCHEMA}, day date"
    partition_columns = ["region", "day"]
    june = date(2025, 6, 1)
    july = date(2025, 7, 1)
    lake.overwrite(
        "gold.homes",
        frame([(1, "North", june), (2, "North", july), (3, None, july)], schema),
        partition_columns,
    )
    untouched_files = set(lake.table("gold.homes", {"day": [june]}).inputFiles())
    lake.append(
        "gold.homes",
        frame([(4, "South", july)], schema),
        partition_columns,
        replacing={"day": [july]},
    )
    assert to_multiset(lake.table("gold.homes")) == to_multiset(
        [(1, "North", june), (4, "South", july)]
    )
    assert untouched_files < set(lake.table("gold.homes").inputFiles())
    assert "PartitionFilters: [isnotnull(day" in physical_plan(
        lake.table("gold.homes").where(col("day") == june)
    )


def test_append_rejects_different_partitioning(lake, frame):
    lake.append("bronze.homes", frame([(1, "North")], HOMES_SCHEMA))
    with pytest.raises(ValueError, match="partitioned by"):
        lake.append("bronze.homes", frame([(1, "North")], HOMES_SCHEMA), ["region"])


def test_concurrent_appends_all_commit(spark, lake, frame):
    map_concurrently(
        spark,
        lambda n: lake.append("etl.notes", frame([(n, "x")], HOMES_SCHEMA)),
        range(12),
    )
    assert to_multiset(lake.table("etl.notes")) == to_multiset(
        (n, "x") for n in range(12)
    )


@pytest.mark.parametrize(
    "name", ["homes", "../silver.homes", "silver.homes/..", "a.b.c.d", ""]
)
def test_rejects_malformed_table_names_and_path_traversal(lake, name):
    with pytest.raises(ValueError, match="layer.table"):
        lake.table(name)


def test_missing_table_raises_table_not_found(lake):
    with pytest.raises(TableNotFoundError):
        lake.table("silver.homes")


def test_sql_reads_current_version_by_table_name(spark, tmp_path, frame):
    lake = Lakehouse(spark, str(tmp_path))
    rows = list(enumerate(EDGE_CASE_REGIONS))
    lake.overwrite("shown.homes", frame([(1,)], "id int"))
    assert spark.table("shown.homes").collect() == [(1,)]
    lake.overwrite("shown.homes", frame(rows, HOMES_SCHEMA), ["region"])
    lake.append(
        "shown.homes",
        frame([(99, "007")], HOMES_SCHEMA),
        ["region"],
        replacing={"region": ["007", None]},
    )
    assert to_multiset(spark.sql("SELECT * FROM shown.homes")) == to_multiset(
        lake.table("shown.homes")
    )
    assert spark.sql("SELECT id FROM shown.homes WHERE region = '007'").collect() == [
        (99,)
    ]
    lake.overwrite("shown.homes", frame([], HOMES_SCHEMA), ["region"])
    assert spark.table("shown.homes").collect() == []


def test_refresh_copy_syncs_without_referencing_source_directories(lake, frame):
    lake.overwrite(
        "silver.homes",
        frame([(1, "North"), (2, "South"), (3, "East")], HOMES_SCHEMA),
        ["region"],
    )
    assert refresh_copy(lake, "silver.homes", "gold.homes") == 3
    lake.append("silver.homes", frame([(4, "South")], HOMES_SCHEMA), ["region"])
    assert refresh_copy(lake, "silver.homes", "gold.homes") == 4
    lake.append(
        "silver.homes",
        frame([], HOMES_SCHEMA),
        ["region"],
        replacing={"region": ["East"]},
    )
    assert refresh_copy(lake, "silver.homes", "gold.homes") == 3
    assert refresh_copy(lake, "silver.homes", "gold.homes") == 0
    assert to_multiset(lake.table("gold.homes")) == to_multiset(
        lake.table("silver.homes")
    )
    copy_version = lake.version("gold.homes")
    assert copy_version.partition_by == ["region"]
    assert not any(
        write in copy_version.to_json() for write in lake.version("silver.homes").writes
    )


def test_compaction_rewrites_rows_into_single_directory(spark, lake, frame):
    for n in range(3):
        lake.append(
            "bronze.homes",
            frame([(n, "North")], HOMES_SCHEMA),
            ["region"],
            properties={"last": n},
        )
    compacted_dir = compact(lake, "bronze.homes")
    assert (
        to_multiset(lake.table("bronze.homes"))
        == to_multiset(spark.read.parquet(compacted_dir))
        == to_multiset((n, "North") for n in range(3))
    )
    assert (
        len(lake.table("bronze.homes").inputFiles()),
        lake.version("bronze.homes").properties,
    ) == (1, {"last": 2})


def test_rejects_table_name_in_another_catalog(spark, tmp_path, frame):
    lake = Lakehouse(spark, str(tmp_path), in_catalog=False, catalog="prod")
    lake.overwrite("prod.silver.homes", frame([(1, "North")], HOMES_SCHEMA))
    with pytest.raises(ValueError, match="not in this lakehouse"):
        lake.overwrite("dev.silver.homes", frame([], HOMES_SCHEMA))
    assert lake.row_count("silver.homes") == 1


def test_highly_compressible_data_is_read_in_parallel(spark, lake, monkeypatch):
    monkeypatch.setattr(lakehouse, "ROWS_PER_FILE", 1000)
    lake.overwrite(
        "gold.homes",
        spark.range(0, 32_000, numPartitions=1).selectExpr(
            "1 AS id", "'North' AS region"
        ),
        ["region"],
    )
    rows_per_partition = [
        row_count
        for _, row_count in lake.table("gold.homes")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        max(rows_per_partition) <= 32_000 / spark.sparkContext.defaultParallelism + 1000
    )


def test_reader_finds_new_versions_without_listing_old_versions(
    spark, lake, frame, monkeypatch
):
    lake.overwrite("silver.homes", frame([(1, "North")], HOMES_SCHEMA))
    reader = Lakehouse(spark, lake.root, in_catalog=False)
    assert reader.version("silver.homes") == lake.version("silver.homes")
    monkeypatch.delattr(FileSystem, "last_match")
    for batch in range(3):
        lake.annotate("silver.homes", {"batch": batch})
    assert (
        reader.version("silver.homes").number,
        reader.properties("silver.homes"),
    ) == (4, {"batch": 2})


def test_catalog_sync_updates_only_changed_partitions(
    spark, tmp_path, frame, monkeypatch
):
    lake = Lakehouse(spark, str(tmp_path))
    rows = list(enumerate(EDGE_CASE_REGIONS))
    for batch in (rows, [(98, "North")]):
        lake.append("grown.homes", frame(batch, HOMES_SCHEMA), ["region"])
    snapshot_df = lake.table("grown.homes")
    statements = []
    original_sql = spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or original_sql(statement),
    )
    lake.append("grown.homes", frame([(99, "South")], HOMES_SCHEMA), ["region"])
    assert " ".join(statements).count("PARTITION (") == 2

    lake.append(
        "grown.homes",
        frame([], HOMES_SCHEMA),
        ["region"],
        replacing={"region": EDGE_CASE_REGIONS},
    )
    assert to_multiset(spark.table("grown.homes")) == to_multiset(
        [(98, "North"), (99, "South")]
    )
    assert to_multiset(snapshot_df) == to_multiset([*rows, (98, "North")])


def test_dropped_or_replaced_catalog_table_is_reregistered(spark, tmp_path, frame):
    lake, other_lake = (
        Lakehouse(spark, str(tmp_path / root)) for root in ("one", "other")
    )
    for n in range(4):
        if n == 2:
            other_lake.overwrite("contested.homes", frame([(9, "South")], HOMES_SCHEMA))
            spark.sql("DROP TABLE contested.homes__0")
        lake.append("contested.homes", frame([(n, "North")], HOMES_SCHEMA))
        assert to_multiset(spark.table("contested.homes")) == to_multiset(
            (home_id, "North") for home_id in range(n + 1)
        )
