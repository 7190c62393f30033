"""Helpers for running independent Spark actions concurrently and retrying failures."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def action_threads(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a `submit(action, *args)` function backed by a thread pool, and wait for all actions on exit.

    Actions inherit the caller's Spark job group and scratch space.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), *args
            )

        yield submit


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to each item concurrently, so one job's straggler tasks do not leave executors idle.

    All actions finish before the first error is raised.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with action_threads(spark) as submit:
        futures = [submit(action, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


class RetryPolicy(NamedTuple):
    """Maximum number of write attempts and the initial backoff in seconds."""

    attempts: int = 3
    first_wait: float = 1.0


def retry(
    action: Callable[[], Result], max_attempts: int = 3, first_wait: float = 1.0
) -> Result:
    """Run an idempotent action up to `max_attempts` times with exponential backoff.

    An invalid plan or argument would fail on every attempt, so those errors are raised immediately.
    """
    for attempt in range(1, max_attempts):
        try:
            return action()
        except (AnalysisException, ValueError):
            raise
        except Exception as error:
            log.warning(
                "attempt %d of %d failed: %s",
                attempt,
                max_attempts,
                format_error(error),
            )
            time.sleep(first_wait * 2 ** (attempt - 1))
    return action()


def format_error(error: Exception) -> str:
    """Format an error and its root cause as one line, without the JVM stack trace or query plan."""
    lines = [line.strip() for line in str(error).splitlines() if line.strip()]
    wrapped_by_py4j = len(lines) > 1 and lines[0].startswith(
        "An error occurred while calling"
    )
    summary = lines[1].lstrip(": ") if wrapped_by_py4j else "".join(lines[:1])
    causes = [line for line in lines if line.startswith("Caused by: ")]
    return " ".join([f"{type(error).__name__}: {summary}", *causes[-1:]])
