"""Release validation for data migrations."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from hearthlake.functions.columns import all_not_null, quoted
from hearthlake.operators.pairing import union_source_and_target
from hearthlake.quality.schema import ColumnDrift, detect_schema_drift
from hearthlake.reconciliation.reports import store_report
from hearthlake.reconciliation.rows import unmatched_rows
from hearthlake.runtime.frames import local_frame
from hearthlake.runtime.tasks import run_concurrently
from hearthlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

_CHECKS_SCHEMA = (
    "check_name string, source_value bigint, target_value bigint, passed boolean"
)
_VERDICT_SCHEMA = (
    "passed boolean, failed_checks array<string>, schema_differences array<string>"
)

# These metrics must be zero in both source and target. All others only need to be equal.
_MUST_BE_ZERO = ("repeated_ids", "unmatched_rows")

Metrics = dict[str, tuple[int, int]]


@dataclass(frozen=True)
class ReleaseCheckResult:
    """Release validation result. `checks` has one row per check, with its source and target values."""

    checks: DataFrame
    failed_checks: list[str]
    schema_differences: list[ColumnDrift]

    @property
    def passed(self) -> bool:
        return not self.failed_checks and not self.schema_differences


def check_release(
    lake: Lakehouse,
    dataset: str,
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    release_id: str,
) -> ReleaseCheckResult:
    """Compare two dumps on schema, row counts, keys, nulls and content. All checks run even if one fails.

    The dumps are first staged as `staging.<dataset>_source` and `_target`, so that every check reads
    the same rows. Columns with schema drift fail the release and are excluded from the other
    checks. Results are written to `audit.<dataset>_checks`, `_unmatched` and `_verdicts` under the
    release ID.
    """
    spark = lake.spark
    staging_tables = get_staging_table_names(dataset)
    run_concurrently(
        spark,
        *[
            partial(lake.overwrite, name, df)
            for name, df in zip(staging_tables, (source, target))
        ],
    )
    source, target = map(lake.table, staging_tables)
    schema_diffs = detect_schema_drift(target.schema, source.schema)
    common_columns = [
        name
        for name in source.columns
        if name not in {drift.column_name for drift in schema_diffs}
    ]
    write_report = partial(
        store_report, lake, run_id=release_id, id_column="release_id"
    )

    def count_unmatched_rows() -> Metrics:
        unmatched_df = write_report(
            f"audit.{dataset}_unmatched",
            unmatched_rows(union_source_and_target(source, target, common_columns)),
        )
        counts_by_side = dict(unmatched_df.groupBy("side").sum("copies").collect())
        return {
            "unmatched_rows": (
                counts_by_side.get("source", 0),
                counts_by_side.get("target", 0),
            )
        }

    count_rows = partial(_count_rows_and_keys, source, target, keys, common_columns)
    counts, unmatched_counts = run_concurrently(spark, count_rows, count_unmatched_rows)
    results = [
        (
            name,
            *values,
            values == (0, 0) if name in _MUST_BE_ZERO else values[0] == values[1],
        )
        for name, values in (counts | unmatched_counts).items()
    ]
    failed_checks = [name for name, *_, passed in results if not passed]
    summary = (
        not failed_checks and not schema_diffs,
        failed_checks,
        [f"{drift.column_name}: {drift.issue}" for drift in schema_diffs],
    )
    checks_df, _ = run_concurrently(
        spark,
        partial(
            write_report,
            f"audit.{dataset}_checks",
            local_frame(spark, results, _CHECKS_SCHEMA).coalesce(1),
        ),
        partial(
            write_report,
            f"audit.{dataset}_verdicts",
            local_frame(spark, [summary], _VERDICT_SCHEMA),
        ),
    )
    log.info(
        "release %s %s",
        release_id,
        "passed" if summary[0] else f"failed: {', '.join(summary[1] + summary[2])}",
    )
    return ReleaseCheckResult(checks_df, failed_checks, schema_diffs)


def get_staging_table_names(dataset: str) -> tuple[str, str]:
    """Return the source and target staging table names used by `check_release`."""
    return f"staging.{dataset}_source", f"staging.{dataset}_target"


def _count_rows_and_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> Metrics:
    """Count rows, distinct keys, duplicate keys and nulls per column for source and target in one pass."""
    null_aliases = {
        f"nulls.{name}": f"_nulls_{index}" for index, name in enumerate(names)
    }
    key_counts_df = (
        union_source_and_target(source, target, [*keys, *names])
        .groupBy("_is_source", *map(quoted, keys))
        .agg(
            expr("count(*) AS _rows"),
            *[
                expr(f"count_if({quoted(name)} IS NULL) AS {alias}")
                for name, alias in zip(names, null_aliases.values())
            ],
        )
    )
    metric_exprs = {
        "row_count": F.sum("_rows"),
        "distinct_ids": count_if(all_not_null(keys)),
        **{check: F.sum(alias) for check, alias in null_aliases.items()},
        "repeated_ids": count_if(all_not_null(keys) & (col("_rows") > 1)),
    }
    metrics_df = key_counts_df.groupBy("_is_source").agg(*metric_exprs.values())
    metrics_by_side = {is_source: values for is_source, *values in metrics_df.collect()}
    zeros = [0] * len(metric_exprs)
    return dict(
        zip(
            metric_exprs,
            zip(metrics_by_side.get(True, zeros), metrics_by_side.get(False, zeros)),
        )
    )
