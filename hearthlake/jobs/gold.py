"""Build and publish the Gold tables from the published Silver tables."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit, spark_partition_id

from hearthlake.functions.columns import quoted, timestamp_ntz_literal
from hearthlake.jobs.run_log import LoadResult, retried
from hearthlake.plans.gold import (
    DAILY_DATASETS,
    DATASETS,
    HOUSING_SUPPORT,
    PROPERTY_360,
    Dataset,
    SilverInputs,
    build_certificate_snapshot,
)
from hearthlake.runtime.frames import union_all
from hearthlake.runtime.scratch import cached
from hearthlake.runtime.sizes import (
    repartition_for_write,
    fits_broadcast,
    estimate_task_count,
)
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.registry import GoldTable
from hearthlake.sources.systems import parse_gold_tables, read_settings
from hearthlake.tables.lakehouse import Lakehouse

CERTIFICATE_SNAPSHOTS = "gold.certificate_snapshots"

# Files per partition for small datasets, so that a region skewed by join fan-out is written by several tasks.
FILES_PER_PARTITION = 3


def publish_gold(
    lake: Lakehouse,
    silver: SilverInputs,
    run_time: datetime,
    tables: Sequence[GoldTable] = HOUSING_REGISTRY.gold,
) -> list[LoadResult]:
    """Overwrite each listed table, including its schema. A failed write is retried and does not stop the others.

    The joined datasets are the widest and largest in the daily run, so they are not shuffled again
    before writing: there are few enough table partitions for each task to write a file to each one.
    Only small datasets are repartitioned by their partition columns first, to avoid tiny files.
    """
    if unknown_names := {table.name for table in tables} - DATASETS.keys():
        raise ValueError(f"there is no Gold dataset {', '.join(sorted(unknown_names))}")

    def publish_table(table: GoldTable) -> LoadResult:
        df = (
            DATASETS[table.name]
            .build(silver, run_time)
            .withColumn("gold_refreshed_at", timestamp_ntz_literal(run_time))
        )
        if table.partition_by and fits_broadcast(df):
            df = df.repartition(
                estimate_task_count(df),
                *table.partition_by,
                spark_partition_id() % FILES_PER_PARTITION,
            )
        write = partial(lake.overwrite, table.target, df, table.partition_by)
        return retried(
            lake, table.target, lambda: LoadResult(table.name, table.target, write())
        )

    reuses_tenancies = {PROPERTY_360.name, HOUSING_SUPPORT.name} <= {
        table.name for table in tables
    }
    should_cache = reuses_tenancies and not fits_broadcast(silver.latest_tenancies)
    with cached(silver.latest_tenancies) if should_cache else nullcontext():
        return map_concurrently(lake.spark, publish_table, tables)


def refresh_gold(
    lake: Lakehouse,
    run_time: datetime,
    tables: Sequence[GoldTable] = HOUSING_REGISTRY.gold,
) -> list[LoadResult]:
    """Publish Gold from the Silver tables in the same lakehouse."""
    return publish_gold(lake, SilverInputs(lake), run_time, tables)


def refresh_gold_from_settings(
    lake: Lakehouse,
    path: str,
    run_time: datetime,
    variables: Mapping[str, str] | None = None,
) -> Sequence[GoldTable]:
    """Publish only the Gold tables listed in a settings file and return their definitions."""
    tables = parse_gold_tables(read_settings(lake.spark, path, variables or {}))
    refresh_gold(lake, run_time, tables)
    return tables


def snapshot_certificates(
    lake: Lakehouse, silver: SilverInputs, run_time: datetime
) -> list[LoadResult]:
    """Snapshot certificate statuses as of the run date, replacing any existing snapshot for that date."""
    snapshot_df = repartition_for_write(
        build_certificate_snapshot(silver, run_time), "region"
    )
    partition_filter = {"snapshot_date": [run_time.date()]}
    rows_written = lake.append(
        CERTIFICATE_SNAPSHOTS,
        snapshot_df,
        ["region", "snapshot_date"],
        replacing=partition_filter,
    )
    return [LoadResult("compliance_records", CERTIFICATE_SNAPSHOTS, rows_written)]


def describe_gold(
    lake: Lakehouse, datasets: Sequence[Dataset] = DAILY_DATASETS
) -> DataFrame:
    """Return the row count, distinct property count and refresh time per published dataset and region."""
    columns = ["region", "property_id", "gold_refreshed_at"]
    combined_df = union_all(
        lake.table(dataset.target).select(lit(dataset.name).alias("dataset"), *columns)
        for dataset in datasets
    )
    return combined_df.groupBy("dataset", "region").agg(
        count("*").alias("row_count"),
        count_distinct("property_id").alias("properties"),
        F.max("gold_refreshed_at").alias("gold_refreshed_at"),
    )


def describe_published_table(lake: Lakehouse, table: GoldTable) -> DataFrame:
    """Return one row with a table's consumers and its actual partition columns, partition count and row count."""
    partition_cols = lake.version(table.target).partition_by
    partition_counts_df = (
        lake.table(table.target)
        .groupBy(*map(quoted, partition_cols))
        .agg(count("*").alias("_rows"))
    )
    return partition_counts_df.agg(
        lit(table.name).alias("dataset"),
        lit(table.target).alias("target_table"),
        lit(",".join(table.consumers)).alias("consumers"),
        lit(",".join(partition_cols)).alias("partitioned_by"),
        expr("count(*) AS partitions"),
        expr("coalesce(sum(_rows), 0) AS row_count"),
    )
