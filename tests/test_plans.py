"""Check the physical plan properties that jobs need in order to scale to large datasets."""

import re

import pytest

from hearthlake.plans import gold
from hearthlake.queries import dashboards, quality, reconciliation
from hearthlake.queries.extracts import RUN_TIME, Extracts
from tests.support import physical_plan, settings

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|SinglePartition"
)


@pytest.fixture
def folder(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield str(data_dir / "sf0.001")


@pytest.mark.parametrize(
    "dataset",
    [*gold.DAILY_DATASETS, gold.TENANCY_360],
    ids=lambda dataset: dataset.name,
)
def test_source_to_gold_plans_avoid_unscalable_operators(spark, folder, dataset):
    silver = Extracts(spark, folder).silver(*dataset.inputs)
    assert not UNSCALABLE_PLAN_PATTERN.search(
        physical_plan(dataset.build(silver, RUN_TIME))
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboards.repeat_repairs,
        dashboards.regional_income_and_repair_spend,
        quality.approx_range_bounds,
        quality.business_rule_checks,
    ],
)
def test_repair_reports_prune_notes_column(spark, folder, query):
    plan = physical_plan(query(spark, folder))
    assert "repair_history" in plan
    assert "notes:string" not in plan


def test_api_scan_pushes_down_endpoint_filter_and_prunes_body(spark, folder):
    plan = physical_plan(dashboards.occupancy_kpi(spark, folder))
    assert "EqualTo(endpoint,occupancy)" in plan
    assert "body" not in plan


def test_strict_reconciliation_uses_one_shuffle_and_no_join(spark, folder):
    plan = physical_plan(reconciliation.patient_reconciliation_strict(spark, folder))
    assert (plan.count("Exchange"), plan.count("Join")) == (1, 0)
    assert "EqualTo(side,source)" in plan


@pytest.mark.parametrize(
    "query", [dashboards.compliance_kpi, dashboards.regional_income_and_repair_spend]
)
def test_joins_respect_broadcast_threshold(spark, folder, no_broadcast, query):
    assert "Broadcast" not in physical_plan(query(spark, folder))
