"""DataFrame definitions for the Silver tables, Gold tables and reports."""

from typing import Protocol

from pyspark.sql import DataFrame


class TableProvider(Protocol):
    """Resolves tables by name. Implemented by Lakehouse, SparkSession and `SilverOnDemand`."""

    def table(self, name: str, /) -> DataFrame: ...
