from dataclasses import replace
from datetime import date, datetime
from types import SimpleNamespace

from hearthlake.jobs import daily
from hearthlake.jobs.bronze import reload_date_range, write_daily_partitions
from hearthlake.jobs.run_log import read_run_log
from hearthlake.jobs.silver import load_feeds
from hearthlake.plans.gold import DAILY_DATASETS
from hearthlake.plans.silver import AUDIT_COLUMNS
from hearthlake.queries import gold_sql
from hearthlake.sources.files import LandingZone
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.registry import FileFeed
from hearthlake.sources.systems import Systems
from tests.support import assert_matches_sql, to_multiset, connect_duckdb_to_extracts

RUN_TIME = datetime(2025, 7, 1, 9)


def unreachable(endpoints):
    raise ConnectionError("the service is down")


def test_rerun_resumes_failed_daily_pipeline(spark, lake, odd_dir):
    systems = Systems.from_extracts(spark, str(odd_dir))
    failed_run = daily.run_daily_pipeline(
        lake,
        HOUSING_REGISTRY,
        replace(systems, api=SimpleNamespace(responses=unreachable)),
        RUN_TIME,
    )
    assert [outcome.status for outcome in failed_run] == [
        "SUCCEEDED",
        "SUCCEEDED",
        "FAILED",
        "SKIPPED",
    ]
    assert (
        read_run_log(lake).where("status = 'FAILED'").first().message
        == "ConnectionError: the service is down"
    )
    assert not any(lake.exists(dataset.target) for dataset in DAILY_DATASETS)

    rerun = daily.run_daily_pipeline(lake, HOUSING_REGISTRY, systems, RUN_TIME)
    assert [(outcome.status, len(outcome.loads)) for outcome in rerun] == [
        ("SUCCEEDED", n) for n in (0, 0, 4, 4)
    ]
    for dataset in DAILY_DATASETS:
        sql, gold_df = getattr(gold_sql, dataset.name.upper()), lake.table(
            dataset.target
        )
        assert_matches_sql(
            gold_df.select(connect_duckdb_to_extracts(odd_dir).sql(sql).columns),
            sql,
            odd_dir,
        )
        assert lake.version(dataset.target).partition_by == ["region"]
        for name in set(dataset.inputs) - {"repair_history"}:
            business_columns = set(lake.table(f"silver.{name}").columns) - set(
                AUDIT_COLUMNS
            )
            assert all(
                any(gold_column.endswith(column) for gold_column in gold_df.columns)
                for column in business_columns
            )


def test_feed_load_keeps_latest_records_and_logs_rejects(
    spark, lake, frame, tmp_path, caplog
):
    rows_by_day = {
        1: [("a", "old", 1), (" a", "new", 2), (" ", "lost", 1)],
        2: [("a ", "late", 1), ("A", "other", None)],
    }
    for day, rows in rows_by_day.items():
        partition_dir = tmp_path / "notes" / f"date=2025-01-0{day}"
        frame(rows, "id string, note string, ingested_at int").write.parquet(
            str(partition_dir)
        )
    feed = FileFeed("notes", "notes", "silver.notes", ("id",))
    (load,) = load_feeds(lake, LandingZone(spark, str(tmp_path)), [feed], RUN_TIME)
    assert (
        load.rows_read,
        load.rows_rejected,
        load.rows_superseded,
        load.rows_written,
    ) == (5, 1, 2, 2)
    assert to_multiset(lake.table("silver.notes")) == to_multiset(
        [
            ("a", "new", 2, date(2025, 1, 1), "adls", RUN_TIME),
            ("A", "other", None, date(2025, 1, 2), "adls", RUN_TIME),
        ]
    )
    assert "notes: rejected 1 rows without id" in caplog.text


def test_reload_retries_and_replaces_only_partitions_in_range(lake, frame, monkeypatch):
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    rows = [
        (None, " raw ", days[0]),
        (1, " a ", days[1]),
        (1, " a ", days[1]),
        (None, "b", days[2]),
    ]
    landing_df = frame(rows, "id int, note string, landing_date date")
    write_daily_partitions(lake, "bronze.notes", landing_df, "initial")
    untouched_files = set(
        lake.table("bronze.notes", {"landing_date": days[:1]}).inputFiles()
    )
    original_append = lake.append
    pending_errors = [OSError("storage is away")]

    def flaky_append(*args, **kwargs):
        if pending_errors:
            raise pending_errors.pop()
        return original_append(*args, **kwargs)

    monkeypatch.setattr(lake, "append", flaky_append)
    for _ in range(2):
        assert (
            reload_date_range(
                lake,
                "bronze.notes",
                landing_df,
                ["id"],
                days[1],
                days[2],
                "reload",
                first_wait=0,
            )
            == 2
        )
    assert to_multiset(lake.table("bronze.notes")) == to_multiset(
        [(*rows[0], "initial"), *[(1, "a", days[1], "reload")] * 2]
    )
    assert untouched_files < set(lake.table("bronze.notes").inputFiles())
