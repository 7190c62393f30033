"""Load a folder of source extracts for querying."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthlake.jobs.run_log import format_run_label
from hearthlake.jobs.silver import load_all
from hearthlake.plans.gold import SilverInputs
from hearthlake.plans.silver import SilverOnDemand
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.sources.housing import HOUSING_REGISTRY
from hearthlake.sources.systems import Systems
from hearthlake.tables.lakehouse import Lakehouse

# The extracts cover data through June 2025, so queries are evaluated as of the next morning's run.
RUN_TIME = datetime(2025, 7, 1, 9)
RUN_ID = format_run_label(RUN_TIME)

FEED_TABLES = ("tenant_change_requests", "document_uploads", "property_updates")
WAREHOUSE_TABLES = tuple(source.name for source in HOUSING_REGISTRY.tables)


class Extracts:
    """Access to the raw tables in a folder and the Silver tables derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.systems = Systems.from_extracts(spark, folder)

    def raw(self, table_name: str) -> DataFrame:
        """Read a source table exactly as it was extracted."""
        return self.systems.landing.read(table_name)

    def raw_tables(self, table_names: Iterable[str]) -> dict[str, DataFrame]:
        """Load several source tables concurrently and return them keyed by name."""
        table_names = list(table_names)
        return dict(
            zip(table_names, map_concurrently(self.spark, self.raw, table_names))
        )

    def patient_dumps(self) -> tuple[DataFrame, DataFrame]:
        """Return the patient register before (source) and after (target) its migration."""
        dumps_df = self.raw("patient_dumps")
        return dumps_df.where("side = 'source'").drop("side"), dumps_df.where(
            "side = 'target'"
        ).drop("side")

    def silver(self, *table_names: str, reread: bool = False) -> SilverInputs:
        """Return Silver tables computed on demand without publishing. The named tables are preloaded concurrently."""
        inputs = SilverInputs(
            SilverOnDemand(HOUSING_REGISTRY, self.systems, RUN_TIME, reread)
        )
        map_concurrently(self.spark, inputs.__getitem__, table_names)
        return inputs

    def publish_silver(self, table_names: Iterable[str]) -> Lakehouse:
        """Run the ingest jobs for the named Silver tables in a new scratch lakehouse and return it."""
        lake = Lakehouse.scratch(self.spark)
        load_all(
            lake,
            HOUSING_REGISTRY.only({f"silver.{name}" for name in table_names}),
            self.systems,
            RUN_TIME,
        )
        return lake
