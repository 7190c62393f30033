"""Bronze jobs for raw ingestion and date range backfills."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hearthlake.functions.columns import all_not_null
from hearthlake.operators.cleanse import cleanse
from hearthlake.runtime.sizes import repartition_for_write
from hearthlake.runtime.tasks import RetryPolicy, retry
from hearthlake.sources.registry import WarehouseTable
from hearthlake.sources.warehouse import Warehouse
from hearthlake.tables.destinations import Destination
from hearthlake.tables.lakehouse import Lakehouse

LANDING_DATE = "landing_date"


def copy_to_bronze(
    lake: Lakehouse, warehouse: Warehouse, source: WarehouseTable, landing_date: date
) -> DataFrame:
    """Copy a warehouse table unchanged into a date partition of `bronze.<table>` and return that partition.

    Rerunning for the same date overwrites only that partition.
    """
    target = f"bronze.{source.name}"
    partition_filter = {LANDING_DATE: [landing_date]}
    df = warehouse.read(source).withColumn(LANDING_DATE, lit(landing_date))
    retry(
        lambda: lake.append(target, df, [LANDING_DATE], replacing=partition_filter),
        *lake.retries,
    )
    return lake.table(target, partition_filter)


def copy_to_date_folder(
    warehouse: Warehouse,
    source: WarehouseTable,
    dest: Destination,
    landing_date: date,
    retries: RetryPolicy = RetryPolicy(),
) -> int:
    """Copy a warehouse table unchanged into `landing_date=<date>` under a plain folder that any reader can use.

    The destination's save mode applies only to that partition, so a rerun with 'overwrite' leaves other dates intact.
    """
    if dest.table:
        raise ValueError("date folders need a path, not a table")
    partition_dest = replace(dest, path=f"{dest.path}/{LANDING_DATE}={landing_date}")
    return retry(lambda: partition_dest.write(warehouse.read(source)), *retries)


def read_warehouse_snapshot(
    lake: Lakehouse, warehouse: Warehouse, source: WarehouseTable, landing_date: date
) -> DataFrame:
    """Read a warehouse table as loaded on `landing_date`. Uses the Bronze copy to avoid querying a remote warehouse."""
    if not warehouse.is_remote:
        return warehouse.read(source)
    return lake.table(f"bronze.{source.name}", {LANDING_DATE: [landing_date]}).drop(
        LANDING_DATE
    )


def write_daily_partitions(
    lake: Lakehouse, target: str, raw_df: DataFrame, batch_id: str
) -> int:
    """Store landed rows unchanged, partitioned by their landing date and tagged with the batch."""
    return lake.overwrite(
        target, _cluster_by_landing_date(raw_df, batch_id), [LANDING_DATE]
    )


def reload_date_range(
    lake: Lakehouse,
    target: str,
    raw_df: DataFrame,
    key_columns: Sequence[str],
    start_date: date,
    end_date: date,
    batch_id: str,
    first_wait: float = 1.0,
) -> int:
    """Overwrite the partitions in an inclusive date range with cleansed rows whose key columns are all non-null.

    Only those partitions are read and written. A partition with no valid rows is emptied, and failed
    writes are retried.
    """
    dates = [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    valid_df = cleanse(
        raw_df.where(col(LANDING_DATE).between(start_date, end_date))
    ).where(all_not_null(key_columns))
    return retry(
        lambda: lake.append(
            target,
            _cluster_by_landing_date(valid_df, batch_id),
            [LANDING_DATE],
            replacing={LANDING_DATE: dates},
        ),
        first_wait=first_wait,
    )


def _cluster_by_landing_date(df: DataFrame, batch_id: str) -> DataFrame:
    return repartition_for_write(df.withColumn("batch_id", lit(batch_id)), LANDING_DATE)
