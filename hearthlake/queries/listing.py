"""Query discovery for lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthlake.queries import (
    control,
    dashboards,
    gold,
    history,
    quality,
    reconciliation,
    silver,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            silver,
            gold,
            dashboards,
            history,
            quality,
            control,
            reconciliation,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
