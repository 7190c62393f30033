"""Run jobs in dependency order. Triggering a run is left to the caller's scheduler."""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import FIRST_COMPLETED, wait
from dataclasses import dataclass
from datetime import datetime

from hearthlake.jobs.run_log import (
    DISABLED,
    FAILED,
    SKIPPED,
    SUCCEEDED,
    LoadResult,
    JobOutcome,
    log_outcomes,
    utc_now,
)
from hearthlake.runtime.scratch import scratch_space
from hearthlake.runtime.tasks import action_threads, format_error
from hearthlake.tables.lakehouse import Lakehouse

log = logging.getLogger(__name__)

ALREADY_DONE = "already done for this run time"


@dataclass(frozen=True)
class Job:
    """An action that publishes tables, and the IDs of the upstream jobs that must succeed first."""

    job_id: str
    action: Callable[[], Sequence[LoadResult]]
    upstream: Collection[str] = ()
    enabled: bool = True


def run_jobs(
    lake: Lakehouse, jobs: Sequence[Job], run_time: datetime, done: Collection[str] = ()
) -> list[JobOutcome]:
    """Start each job as soon as all its upstream jobs have succeeded, and log one record per job.

    Failures are recorded rather than raised and block only downstream jobs, as do disabled or unknown
    upstream jobs and dependency cycles. A job in `done` is rerun only if an upstream job was rerun.
    """
    run_id = uuid.uuid4().hex
    outcomes: dict[str, JobOutcome] = {}
    pending = {job.job_id: job for job in jobs if job.enabled}

    def get_unmet_dependencies(job: Job) -> list[str]:
        return [
            job_id
            for job_id in job.upstream
            if job_id not in outcomes or outcomes[job_id].status != SUCCEEDED
        ]

    def run_if_needed(job: Job) -> JobOutcome:
        if job.job_id in done and all(
            outcomes[job_id].message == ALREADY_DONE for job_id in job.upstream
        ):
            return JobOutcome(job.job_id, SUCCEEDED, ALREADY_DONE)
        return _execute_job(lake, job)

    with action_threads(lake.spark) as submit:

        def submit_ready_jobs() -> set:
            return {
                submit(run_if_needed, pending.pop(job_id))
                for job_id, job in list(pending.items())
                if not get_unmet_dependencies(job)
            }

        running_futures = submit_ready_jobs()
        while running_futures:
            completed_futures, running_futures = wait(
                running_futures, return_when=FIRST_COMPLETED
            )
            new_outcomes = [future.result() for future in completed_futures]
            outcomes.update((outcome.job_id, outcome) for outcome in new_outcomes)
            running_futures |= submit_ready_jobs()
            log_outcomes(lake, run_id, run_time, new_outcomes)

    skipped_outcomes = [
        _skipped_outcome(job, get_unmet_dependencies(job))
        for job in jobs
        if job.job_id not in outcomes
    ]
    log_outcomes(lake, run_id, run_time, skipped_outcomes)
    outcomes.update((outcome.job_id, outcome) for outcome in skipped_outcomes)
    return [outcomes[job.job_id] for job in jobs]


def require_success(outcomes: Sequence[JobOutcome]) -> None:
    """Raise RuntimeError if any job failed."""
    failures = [
        f"{outcome.job_id}: {outcome.message}"
        for outcome in outcomes
        if outcome.status == FAILED
    ]
    if failures:
        raise RuntimeError("; ".join(failures))


def _execute_job(lake: Lakehouse, job: Job) -> JobOutcome:
    started_at = utc_now()
    try:
        with scratch_space(lake.spark):
            loads = job.action()
    except Exception as error:
        log.error("%s failed: %s", job.job_id, format_error(error))
        log.debug("the failure of %s in full", job.job_id, exc_info=True)
        return JobOutcome(
            job.job_id, FAILED, format_error(error), started_at=started_at
        )
    return JobOutcome(job.job_id, SUCCEEDED, loads=loads, started_at=started_at)


def _skipped_outcome(job: Job, unmet_dependencies: Sequence[str]) -> JobOutcome:
    if not job.enabled:
        return JobOutcome(job.job_id, DISABLED)
    return JobOutcome(
        job.job_id,
        SKIPPED,
        f"upstream did not succeed: {', '.join(unmet_dependencies)}",
    )
