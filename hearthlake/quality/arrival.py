"""Late-arriving data checks that show whether a source is safe to load with a high watermark."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hearthlake.functions.columns import quoted, sql_string
from hearthlake.operators.joins import lookup_join
from hearthlake.runtime.frames import union_all
from hearthlake.runtime.scratch import materialize

_TABLE_DAY_KEYS = ["table_name", "landing_date"]


def compute_watermark_losses(
    tables: Mapping[str, DataFrame], timestamp_col: str
) -> DataFrame:
    """Count the rows a daily high-watermark load on `timestamp_col` would miss, per table and landing date.

    `watermark` is the maximum timestamp from earlier dates. `overtaken_rows` counts late rows with a
    timestamp at or below it, and `unstamped_rows` counts rows with a null timestamp. Reading from
    `lookback_hours` before the watermark would have captured every late row.
    """
    timestamps = union_all(
        df.selectExpr(
            f"{sql_string(name)} AS table_name",
            "landing_date",
            f"{quoted(timestamp_col)} AS stamp",
        )
        for name, df in tables.items()
    )
    # The input is pre-aggregated, so each window partition has only one row per day.
    prior_days_window = (
        Window.partitionBy("table_name")
        .orderBy("landing_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_max = timestamps.groupBy(*_TABLE_DAY_KEYS).agg(F.max("stamp").alias("stamp"))
    watermarks = materialize(
        daily_max.select(
            *_TABLE_DAY_KEYS, F.max("stamp").over(prior_days_window).alias("watermark")
        ),
        "watermarks",
    )
    return (
        lookup_join(timestamps, watermarks, _TABLE_DAY_KEYS)
        .groupBy(*_TABLE_DAY_KEYS, "watermark")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(stamp <= watermark) AS overtaken_rows"),
            expr("count_if(stamp IS NULL) AS unstamped_rows"),
            expr(
                "timestampdiff(HOUR, min(if(stamp <= watermark, stamp, NULL)), watermark) + 1 AS lookback_hours"
            ),
        )
    )
