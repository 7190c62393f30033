"""Job results and the run log that records them.

The log is stored as JSON Lines, partitioned by run date. Each append creates a new file, so any number of
applications can write concurrently.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.types import StructType

from hearthlake.functions.columns import timestamp_ntz_literal
from hearthlake.runtime.filesystem import FileSystem
from hearthlake.runtime.frames import local_frame
from hearthlake.runtime.tasks import format_error, retry
from hearthlake.tables.lakehouse import Lakehouse

RUN_LOG_FOLDER = "etl/run_log"
RUN_LOG_SCHEMA = (
    "run_id string, run_time timestamp_ntz, job_id string, status string,"
    " started_at timestamp_ntz, ended_at timestamp_ntz,"
    " rows_read bigint, rows_rejected bigint, rows_written bigint, message string, run_date date"
)

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"
DISABLED = "DISABLED"


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def format_run_label(run_time: datetime) -> str:
    """Return the label that identifies a run's reports and batches. A rerun with the same run time overwrites them."""
    return f"{run_time:%Y%m%d-%H%M}"


@dataclass(frozen=True)
class LoadResult:
    """Metrics for a single table load. Counts that do not apply are None."""

    source: str
    target: str
    rows_written: int
    rows_read: int | None = None
    rows_rejected: int | None = None
    pulls_failed: int | None = None
    attempts: int = 1

    @property
    def rows_superseded(self) -> int:
        """The number of valid rows dropped by deduplication."""
        return self.rows_read - (self.rows_rejected or 0) - self.rows_written


class LoadError(RuntimeError):
    """Raised when every attempt to write a table has failed."""

    def __init__(self, target: str, attempts: int, cause: Exception):
        super().__init__(
            f"{target} was not written, with {attempts} attempts made: {format_error(cause)}"
        )
        self.attempts = attempts


def retried(lake: Lakehouse, target: str, load: Callable[[], LoadResult]) -> LoadResult:
    """Run a table load under the lakehouse's retry policy. Each attempt starts over, so its counts stay accurate."""
    attempts = 0

    def attempt_load() -> LoadResult:
        nonlocal attempts
        attempts += 1
        return replace(load(), attempts=attempts)

    try:
        return retry(attempt_load, *lake.retries)
    except Exception as error:
        raise LoadError(target, attempts, error) from error


@dataclass(frozen=True)
class JobOutcome:
    """The final status of one job in a run. `message` gives the reason, unless the job ran successfully."""

    job_id: str
    status: str
    message: str | None = None
    loads: Sequence[LoadResult] = ()
    started_at: datetime = field(default_factory=utc_now)
    ended_at: datetime = field(default_factory=utc_now)

    @property
    def counts(self) -> tuple[int | None, int | None, int | None]:
        """Total rows read, rejected and written across all of the job's tables."""
        return (
            _sum_counts([load.rows_read for load in self.loads]),
            _sum_counts([load.rows_rejected for load in self.loads]),
            _sum_counts([load.rows_written for load in self.loads]),
        )


def log_outcomes(
    lake: Lakehouse, run_id: str, run_time: datetime, outcomes: Sequence[JobOutcome]
) -> None:
    """Append one record per outcome to the run log."""
    field_names = StructType.fromDDL(RUN_LOG_SCHEMA).names
    records = [
        (
            run_id,
            run_time,
            o.job_id,
            o.status,
            o.started_at,
            o.ended_at,
            *o.counts,
            o.message,
        )
        for o in outcomes
    ]
    if records:
        lines = "".join(
            json.dumps(dict(zip(field_names, record)), default=datetime.isoformat)
            + "\n"
            for record in records
        )
        path = f"{lake.root}/{RUN_LOG_FOLDER}/run_date={run_time.date()}/{run_id}-{uuid.uuid4().hex}.json"
        FileSystem(lake.spark, path).create_text(path, lines)


def read_run_log(lake: Lakehouse, run_date: date | None = None) -> DataFrame:
    """Read the run log, optionally limited to one run date."""
    base_path = f"{lake.root}/{RUN_LOG_FOLDER}"
    path = f"{base_path}/run_date={run_date}" if run_date else base_path
    if not FileSystem(lake.spark, base_path).exists(path):
        return local_frame(lake.spark, [], RUN_LOG_SCHEMA)
    return (
        lake.spark.read.schema(RUN_LOG_SCHEMA).option("basePath", base_path).json(path)
    )


def get_succeeded_jobs(lake: Lakehouse, run_time: datetime) -> set[str]:
    """Return the IDs of jobs whose latest status for the given run time is SUCCEEDED."""
    log_df = read_run_log(lake, run_time.date()).where(
        col("run_time") == timestamp_ntz_literal(run_time)
    )
    latest_status_df = log_df.groupBy("job_id").agg(
        max_by("status", "ended_at").alias("status")
    )
    return {
        row.job_id
        for row in latest_status_df.where(col("status") == SUCCEEDED).collect()
    }


def summarize_job_health(lake: Lakehouse, start_date: date) -> DataFrame:
    """Return each job's run count, failure count, longest duration and latest outcome from `start_date` onwards."""
    return (
        read_run_log(lake)
        .where(col("run_date") >= start_date)
        .groupBy("job_id")
        .agg(
            expr("count(*) AS runs"),
            expr(f"count_if(status = '{FAILED}') AS failures"),
            expr("max(timestampdiff(SECOND, started_at, ended_at)) AS longest_seconds"),
            expr(f"max(if(status = '{SUCCEEDED}', run_time, NULL)) AS last_good_run"),
            expr("max_by(status, ended_at) AS last_status"),
            expr("max_by(message, ended_at) AS last_message"),
        )
    )


def _sum_counts(counts: Sequence[int | None]) -> int | None:
    non_null_counts = [count for count in counts if count is not None]
    return sum(non_null_counts) if non_null_counts else None
