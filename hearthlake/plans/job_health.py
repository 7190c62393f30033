"""Health metrics for recurring jobs, computed from a large run log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, to_date

from hearthlake.functions.columns import quoted
from hearthlake.operators.joins import lookup_join
from hearthlake.operators.ordered import exact_median, with_previous_values
from hearthlake.runtime.scratch import materialize, materialize_if_large

# Number of preceding loads whose median row count forms a load's baseline.
BASELINE_LOADS = 7

_RUN_ORDER = ("started_at", "run_id")
_MICROSECONDS_PER_SECOND = 1_000_000


def build_health_report(run_log: DataFrame, job: str = "job_id") -> DataFrame:
    """Return one row per `job` with failure counts, successful run durations and row count anomalies.

    Accepts this library's run log, or any with `run_id`, `status`, `started_at`, `ended_at` and `rows_written`.
    Duplicate records are counted once. Runs are ordered by start time (nulls first), then by run ID.
    `open_failures` counts failures with no later success. A load is a successful run with a non-null row count.
    It counts toward `drops` if it is below half its baseline, and toward `spikes` if it exceeds twice the baseline.
    """
    records = run_log.selectExpr(
        f"{quoted(job)} AS job", *_RUN_ORDER, "status", "ended_at", "rows_written"
    )
    runs = materialize(records.distinct(), "runs").selectExpr(
        "*",
        "struct(started_at, run_id) AS place",
        "status = 'SUCCEEDED' AS succeeded",
        "status = 'FAILED' AS failed",
        "if(succeeded AND ended_at >= started_at, timestampdiff(MICROSECOND, started_at, ended_at), NULL) AS micros",
    )
    totals = runs.groupBy("job").agg(
        expr("count(*) AS runs"),
        expr("count_if(succeeded) AS successes"),
        expr("count_if(failed) AS failures"),
        expr("max_by(status, place) AS last_status"),
        expr("max(if(succeeded, place, NULL)) AS last_success"),
        expr("max(micros) AS longest"),
    )
    report = materialize_if_large(totals, "job-totals")
    failures = lookup_join(
        runs.where("failed"), report.select("job", "last_success"), ["job"]
    )
    failures = failures.where("last_success IS NULL OR place > last_success")
    open_failures = failures.groupBy("job").agg(expr("count(*) AS open"))
    for metric_df in (
        open_failures,
        exact_median(runs, "job", col("micros"), _MICROSECONDS_PER_SECOND),
        _detect_volume_anomalies(runs),
    ):
        report = report.join(metric_df, "job", "left")
    return report.selectExpr(
        f"job AS {quoted(job)}",
        "runs",
        "successes",
        "failures",
        "try_divide(failures, failures + successes) AS failure_rate",
        "last_status",
        "coalesce(open, 0) AS open_failures",
        f"median / {_MICROSECONDS_PER_SECOND} AS median_seconds",
        f"longest / {_MICROSECONDS_PER_SECOND} AS max_seconds",
        "coalesce(drops, 0) AS drops",
        "coalesce(spikes, 0) AS spikes",
        "last_change_run",
    )


def _detect_volume_anomalies(runs: DataFrame) -> DataFrame:
    loads = runs.where("succeeded AND rows_written IS NOT NULL").select(
        "job", *_RUN_ORDER, "rows_written"
    )
    return (
        with_previous_values(
            loads,
            "job",
            _RUN_ORDER,
            to_date("started_at"),
            "rows_written",
            BASELINE_LOADS,
        )
        .where(f"size(previous) = {BASELINE_LOADS}")
        .selectExpr(
            "*",
            f"cast(sort_array(previous)[{BASELINE_LOADS // 2}] AS decimal(20)) AS baseline",
            "rows_written < baseline / 2 AS is_drop",
            "rows_written > baseline * 2 AS is_spike",
        )
        .groupBy("job")
        .agg(
            expr("count_if(is_drop) AS drops"),
            expr("count_if(is_spike) AS spikes"),
            expr(
                "max(if(is_drop OR is_spike, struct(started_at, run_id), NULL)).run_id AS last_change_run"
            ),
        )
    )
