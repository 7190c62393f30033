import threading
from datetime import datetime

import pytest

from hearthlake.jobs.run_log import (
    LoadResult,
    get_succeeded_jobs,
    summarize_job_health,
    read_run_log,
)
from hearthlake.jobs.runs import Job, require_success, run_jobs
from hearthlake.plans.job_health import build_health_report
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.tables.lakehouse import Lakehouse
from tests.support import to_multiset

MONDAY = datetime(2025, 6, 30, 9)
TUESDAY = datetime(2025, 7, 1, 9)


def succeed():
    return [
        LoadResult("a", "silver.a", 2, rows_read=5, rows_rejected=1),
        LoadResult("b", "silver.b", 3),
    ]


def fail():
    raise OSError("no route\nto the source")


def test_failure_skips_only_downstream_jobs(lake):
    jobs = [
        Job("second", succeed, ["first"]),
        Job("first", succeed),
        Job("broken", fail),
        Job("behind", succeed, ["first", "broken"]),
        Job("off", succeed, enabled=False),
        Job("stale", succeed, ["off", "gone"]),
        Job("circle", succeed, ["circle"]),
    ]
    outcomes = run_jobs(lake, jobs, MONDAY)
    assert [outcome.job_id for outcome in outcomes] == [job.job_id for job in jobs]
    assert to_multiset(
        read_run_log(lake).select(
            "job_id", "status", "rows_read", "rows_written", "message"
        )
    ) == to_multiset(
        [
            ("first", "SUCCEEDED", 5, 5, None),
            ("second", "SUCCEEDED", 5, 5, None),
            ("broken", "FAILED", None, None, "OSError: no route"),
            ("behind", "SKIPPED", None, None, "upstream did not succeed: broken"),
            ("off", "DISABLED", None, None, None),
            ("stale", "SKIPPED", None, None, "upstream did not succeed: off, gone"),
            ("circle", "SKIPPED", None, None, "upstream did not succeed: circle"),
        ]
    )
    assert outcomes[1].ended_at <= outcomes[0].started_at
    with pytest.raises(RuntimeError, match="broken: OSError"):
        require_success(outcomes)


def test_slow_job_does_not_block_independent_jobs(lake):
    chain_done = threading.Event()

    def wait_for_chain():
        assert chain_done.wait(60)
        return []

    jobs = [
        Job("slow", wait_for_chain),
        Job("first", succeed),
        Job("second", lambda: chain_done.set() or [], ["first"]),
    ]
    require_success(run_jobs(lake, jobs, MONDAY))


def test_completed_job_reruns_only_if_upstream_reruns(lake):
    executed_jobs = []
    upstream = {
        "kept": [],
        "after_kept": ["kept"],
        "redone": [],
        "after_redone": ["redone"],
    }
    jobs = [
        Job(name, lambda name=name: executed_jobs.append(name) or [], dependencies)
        for name, dependencies in upstream.items()
    ]
    run_jobs(lake, jobs, MONDAY, done={"kept", "after_kept", "after_redone"})
    assert executed_jobs == ["redone", "after_redone"]


def test_run_log_reports_succeeded_jobs_and_job_health(lake):
    assert (
        get_succeeded_jobs(lake, MONDAY),
        summarize_job_health(lake, MONDAY.date()).collect(),
    ) == (set(), [])
    for run_time, actions in (
        (MONDAY, (succeed, fail)),
        (MONDAY, (fail, succeed)),
        (TUESDAY, (fail, succeed)),
    ):
        run_jobs(lake, [Job("worse", actions[0]), Job("better", actions[1])], run_time)
    assert get_succeeded_jobs(lake, MONDAY) == {"better"}
    assert get_succeeded_jobs(lake, MONDAY.replace(hour=10)) == set()
    health_df = summarize_job_health(lake, MONDAY.date()).select(
        "job_id", "runs", "failures", "last_good_run", "last_status"
    )
    assert to_multiset(health_df) == to_multiset(
        [("worse", 3, 2, MONDAY, "FAILED"), ("better", 3, 1, TUESDAY, "SUCCEEDED")]
    )
    report_df = build_health_report(read_run_log(lake)).select(
        "job_id", "successes", "open_failures", "drops"
    )
    assert to_multiset(report_df) == to_multiset(
        [("worse", 1, 2, 0), ("better", 2, 0, 0)]
    )


def test_concurrent_applications_preserve_all_run_log_records(spark, lake):
    barrier = threading.Barrier(3)

    def wait_at_barrier():
        barrier.wait(60)
        return []

    def run_application(name):
        for _ in range(4):
            require_success(
                run_jobs(
                    Lakehouse(spark, lake.root, in_catalog=False),
                    [Job(name, wait_at_barrier)],
                    MONDAY,
                )
            )

    map_concurrently(spark, run_application, "abc")
    assert to_multiset(read_run_log(lake).select("job_id")) == to_multiset(
        zip("abc" * 4)
    )
