"""The daily pipeline: three ingestion jobs followed by the Gold refresh. Reports run separately afterwards."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from hearthlake.jobs.audit import audit_sources
from hearthlake.jobs.dashboards import refresh_dashboards, refresh_scores
from hearthlake.jobs.gold import refresh_gold, snapshot_certificates
from hearthlake.jobs.history import refresh_property_history
from hearthlake.jobs.run_log import JobOutcome, get_succeeded_jobs
from hearthlake.jobs.runs import Job, run_jobs
from hearthlake.jobs.silver import load_endpoints, load_feeds, load_warehouse_tables
from hearthlake.plans.gold import SilverInputs
from hearthlake.sources.registry import Registry
from hearthlake.sources.systems import Systems
from hearthlake.tables.lakehouse import Lakehouse

FILES_JOB = "files_to_silver_job"
WAREHOUSE_JOB = "warehouse_to_silver_job"
API_JOB = "api_to_silver_job"
GOLD_JOB = "silver_to_gold_job"
JOB_IDS = (FILES_JOB, WAREHOUSE_JOB, API_JOB, GOLD_JOB)

DASHBOARDS_JOB = "dashboards_job"
SNAPSHOT_JOB = "certificate_snapshot_job"
SCORES_JOB = "scores_job"
HISTORY_JOB = "property_history_job"
AUDIT_JOB = "source_audit_job"
REPORT_JOB_IDS = (DASHBOARDS_JOB, SNAPSHOT_JOB, SCORES_JOB, HISTORY_JOB, AUDIT_JOB)


def run_daily_pipeline(
    lake: Lakehouse,
    registry: Registry,
    systems: Systems,
    run_time: datetime,
    resume: bool = True,
) -> list[JobOutcome]:
    """Refresh Silver from all sources, then Gold if all three ingestion jobs succeed.

    The ingestion jobs run concurrently, and a failure in one does not stop the others. To resume a
    failed run, call this again with the same run time: jobs recorded as succeeded in the run log are
    not rerun, unless `resume` is False.
    """
    succeeded_job_ids = get_succeeded_jobs(lake, run_time) if resume else ()
    return run_jobs(
        lake,
        _build_load_jobs(lake, registry, systems, run_time),
        run_time,
        succeeded_job_ids,
    )


def run_reports(
    lake: Lakehouse,
    registry: Registry,
    systems: Systems,
    run_time: datetime,
    resume: bool = True,
) -> list[JobOutcome]:
    """Refresh the dashboards, snapshots, scores, property history and audit tables. Run after `run_daily_pipeline`."""
    succeeded_job_ids = get_succeeded_jobs(lake, run_time) if resume else ()
    return run_jobs(
        lake,
        _build_report_jobs(lake, registry, systems, run_time),
        run_time,
        succeeded_job_ids,
    )


def run_single_job(
    lake: Lakehouse,
    registry: Registry,
    systems: Systems,
    run_time: datetime,
    job_id: str,
) -> list[JobOutcome]:
    """Run one daily job without checking its dependencies, for use by an orchestrator that manages them."""
    jobs = [
        *_build_load_jobs(lake, registry, systems, run_time),
        *_build_report_jobs(lake, registry, systems, run_time),
    ]
    job = {job.job_id: job for job in jobs}[job_id]
    return run_jobs(lake, [replace(job, upstream=())], run_time)


def _build_load_jobs(
    lake: Lakehouse, registry: Registry, systems: Systems, run_time: datetime
) -> list[Job]:
    gold_action = partial(refresh_gold, lake, run_time, registry.gold)
    return [
        Job(
            FILES_JOB,
            partial(load_feeds, lake, systems.landing, registry.feeds, run_time),
        ),
        Job(
            WAREHOUSE_JOB,
            partial(
                load_warehouse_tables,
                lake,
                systems.warehouse,
                registry.tables,
                run_time,
            ),
        ),
        Job(
            API_JOB,
            partial(load_endpoints, lake, systems.api, registry.endpoints, run_time),
        ),
        Job(GOLD_JOB, gold_action, upstream=(FILES_JOB, WAREHOUSE_JOB, API_JOB)),
    ]


def _build_report_jobs(
    lake: Lakehouse, registry: Registry, systems: Systems, run_time: datetime
) -> list[Job]:
    return [
        Job(DASHBOARDS_JOB, partial(refresh_dashboards, lake, run_time)),
        Job(
            SNAPSHOT_JOB,
            partial(snapshot_certificates, lake, SilverInputs(lake), run_time),
        ),
        Job(SCORES_JOB, partial(refresh_scores, lake, run_time)),
        Job(HISTORY_JOB, partial(refresh_property_history, lake, run_time)),
        Job(AUDIT_JOB, partial(audit_sources, lake, registry, systems, run_time)),
    ]
