from datetime import date, datetime

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from hearthlake.jobs.curated import curate_files
from hearthlake.sources.files import LOSSLESS_OPTIONS, LandingZone, read_files
from tests.odd_rows import TEXTS
from tests.support import to_multiset, physical_plan

NOTES_SCHEMA = "id bigint, note string, ingested_at timestamp_ntz"
ROWS = [
    (n, text, datetime(2025, 3, 30, 1, 30, 0, n)) for n, text in enumerate(TEXTS)
] + [(None, None, None)]


def write(df, path, file_format="parquet", **options):
    df.write.format(file_format).options(
        **LOSSLESS_OPTIONS.get(file_format, {}), **options
    ).save(str(path))


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_values_round_trip_in_each_file_format(spark, frame, tmp_path, file_format):
    rows = [row for row in ROWS if row[1] != ""]
    write(frame(rows, NOTES_SCHEMA), tmp_path / "notes", file_format)
    assert to_multiset(
        read_files(spark, str(tmp_path / "notes"), file_format, NOTES_SCHEMA)
    ) == to_multiset(rows)


def test_text_formats_require_and_enforce_schema(spark, tmp_path):
    (tmp_path / "notes.json").write_text('{"id": "seven"}')
    with pytest.raises(ValueError, match="declared schema"):
        read_files(spark, str(tmp_path), "json")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_files(spark, str(tmp_path), "json", NOTES_SCHEMA).collect()


def test_compacts_small_mixed_format_files_into_one(lake, frame, tmp_path):
    formats_by_day = {
        1: ("csv", "none"),
        2: ("json", "gzip"),
        3: ("parquet", "snappy"),
        4: ("csv", "gzip"),
    }
    for day, (file_format, compression) in formats_by_day.items():
        partition_dir = tmp_path / "in" / f"date=2025-01-0{day}"
        write(
            frame(ROWS, NOTES_SCHEMA).repartition(3),
            partition_dir,
            file_format,
            compression=compression,
        )
    for _ in range(2):
        curate_files(
            lake, str(tmp_path / "in"), StructType.fromDDL(NOTES_SCHEMA), "silver.notes"
        )
    assert to_multiset(lake.table("silver.notes")) == to_multiset(
        (
            key,
            (note or "").strip(" ") or None,
            ingested_at,
            date(2025, 1, day),
            file_format,
        )
        for day, (file_format, _) in formats_by_day.items()
        for key, note, ingested_at in ROWS
    )
    assert len(lake.table("silver.notes").inputFiles()) == 1


def test_partitioned_read_adds_landing_date_and_merges_schemas(spark, frame, tmp_path):
    write(frame([(1,)], "id int"), tmp_path / "notes" / "date=2025-01-01")
    write(
        frame([(2, "new")], "id int, Note string"),
        tmp_path / "notes" / "date=2025-01-02",
    )
    landing = LandingZone(spark, str(tmp_path))
    assert landing.read("notes").columns == ["id", "note", "landing_date"]
    assert to_multiset(landing.read("notes")) == to_multiset(
        [(1, None, date(2025, 1, 1)), (2, "new", date(2025, 1, 2))]
    )
    assert landing.read("notes", date_column=None).columns == ["id", "note"]
    single_day_df = landing.read("notes").where(col("landing_date") == date(2025, 1, 2))
    assert "PartitionFilters: [isnotnull(date" in physical_plan(single_day_df)


@pytest.mark.parametrize("name", ["absent", "../outside", "*"])
def test_reads_only_datasets_inside_landing_zone(spark, frame, tmp_path, name):
    for folder in ("outside", "zone/notes"):
        write(frame([(1,)], "id int"), tmp_path / folder)
    with pytest.raises(FileNotFoundError):
        LandingZone(spark, str(tmp_path / "zone")).read(name)
