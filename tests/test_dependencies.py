import random
from functools import cache

from hearthlake.plans.dependencies import find_downstream_jobs, plan_execution_waves
from tests.support import to_multiset

CONTROL_SCHEMA = "job_id string, dependencies array<string>, target_table string"


def make_control_df(frame, dependencies):
    return frame(
        [(job, deps, f"silver.{job}") for job, deps in dependencies.items()],
        CONTROL_SCHEMA,
    )


def get_upstream_distances(dependencies, job):
    """Return the shortest distance to each job upstream of `job`, using breadth-first search."""
    distances, frontier, distance = {}, {job}, 0
    while frontier:
        distance += 1
        frontier = {
            dep
            for name in frontier
            for dep in dependencies.get(name) or ()
            if dep and dep not in distances
        }
        distances |= dict.fromkeys(frontier, distance)
    return distances


def make_edge_case_dependencies():
    rng = random.Random(4)
    jobs = {
        f"j{n}": [f"j{rng.randrange(n)}" for _ in range(rng.randrange(4) if n else 0)]
        for n in range(25)
    }
    cycle_cases = {"self": ["self"], "a": ["b", "j3"], "b": ["c"], "c": ["a"]}
    cycle_cases |= {"behind": ["c"], "far_behind": ["behind", "j1"]}
    return (
        jobs
        | cycle_cases
        | {
            "stale": ["gone"],
            "after_stale": ["stale"],
            "unset": None,
            "odd": [None, "j24", "j24"],
        }
    )


def test_execution_waves_match_reference_graph_search(frame):
    dependencies = make_edge_case_dependencies()
    cyclic_jobs = {
        job for job in dependencies if job in get_upstream_distances(dependencies, job)
    }

    @cache
    def get_wave(job):
        return max(
            (get_wave(dep) + 1 for dep in dependencies[job] or () if dep), default=0
        )

    def get_expected_row(job):
        if job in cyclic_jobs:
            return job, "CYCLE", None
        is_blocked = any(
            dep in cyclic_jobs or dep not in dependencies
            for dep in get_upstream_distances(dependencies, job)
        )
        return (job, "BLOCKED", None) if is_blocked else (job, "READY", get_wave(job))

    assert to_multiset(
        plan_execution_waves(make_control_df(frame, dependencies))
    ) == to_multiset(map(get_expected_row, dependencies))


def test_downstream_jobs_match_reference_graph_search(frame, either_size):
    dependencies = make_edge_case_dependencies()
    expected = [
        (failed_job, job, distance, f"silver.{job}")
        for job in dependencies
        for failed_job, distance in get_upstream_distances(dependencies, job).items()
        if failed_job != job and failed_job in dependencies
    ]
    assert to_multiset(
        find_downstream_jobs(make_control_df(frame, dependencies))
    ) == to_multiset(expected)


def test_execution_waves_follow_longest_path_in_deep_dag(frame):
    dependencies = {
        f"j{n}": [f"j{m}" for m in (n - 1, n - 5) if m >= 0] for n in range(130)
    }
    assert to_multiset(
        plan_execution_waves(make_control_df(frame, dependencies))
    ) == to_multiset((f"j{n}", "READY", n) for n in range(130))


def test_job_without_dependencies_runs_in_first_wave(frame):
    assert plan_execution_waves(make_control_df(frame, {"alone": []})).collect() == [
        ("alone", "READY", 0)
    ]
