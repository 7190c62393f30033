"""Publish dashboard metrics and model scores from the daily Silver and Gold tables."""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from hearthlake.jobs.run_log import LoadResult
from hearthlake.models.repair_cost import expected_costs
from hearthlake.models.sla_breach import breach_risks
from hearthlake.plans import dashboards
from hearthlake.plans.gold import MAINTENANCE_OPS, SilverInputs
from hearthlake.runtime.tasks import map_concurrently
from hearthlake.tables.lakehouse import Lakehouse

# Length of the scoring window. All older records are used for training.
SCORED_DAYS = 30


def refresh_dashboards(lake: Lakehouse, run_time: datetime) -> list[LoadResult]:
    """Overwrite the small Gold tables used by dashboards. Unlike the wide tables, they are safe to sum."""
    silver = SilverInputs(lake)
    run_date = run_time.date()
    builders = {
        "occupancy_kpi": lambda: dashboards.occupancy_by_month(silver),
        "current_properties": lambda: dashboards.current_properties(silver, run_date),
        "contractor_sla_kpi": lambda: dashboards.contractor_service_levels(
            lake.table(MAINTENANCE_OPS.target)
        ),
        "compliance_kpi": lambda: dashboards.compliance_by_region(silver, run_date),
        "support_caseload": lambda: dashboards.support_caseload(silver),
        "repeat_repairs": lambda: dashboards.repeat_repairs(silver),
        "income_and_repair_spend": lambda: dashboards.income_and_repair_spend(silver),
        "requested_changes": lambda: dashboards.requested_changes(silver),
    }
    return _publish(lake, builders)


def refresh_scores(lake: Lakehouse, run_time: datetime) -> list[LoadResult]:
    """Overwrite the SLA breach risks for recent requests and the expected costs for recent repairs."""
    silver = SilverInputs(lake)
    cutoff_date = run_time.date() - timedelta(SCORED_DAYS)
    builders = {
        "breach_risks": lambda: breach_risks(
            silver["maintenance_requests_api"], cutoff_date, run_time
        ),
        "expected_costs": lambda: expected_costs(silver["repair_history"], cutoff_date),
    }
    return _publish(lake, builders)


def _publish(
    lake: Lakehouse, builders: Mapping[str, Callable[[], DataFrame]]
) -> list[LoadResult]:
    def publish_table(name: str) -> LoadResult:
        return LoadResult(
            name, f"gold.{name}", lake.overwrite(f"gold.{name}", builders[name]())
        )

    return map_concurrently(lake.spark, publish_table, builders)
