"""Spark session setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A run has far more distinct stages than fit in Spark's default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders so that a streaming query's cloned session also reuses the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "hearthlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The defaults are tuned for this library but are not required."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
