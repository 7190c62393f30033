import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta

import pytest

from hearthlake.models.repair_cost import expected_costs
from hearthlake.models.sla_breach import breach_risks
from hearthlake.queries.dashboards import repair_cost_model, sla_breach_model
from tests.support import connect_duckdb_to_extracts

REPAIRS = "repair_id int, contractor_id int, category string, priority string, reported_date date, cost_pence bigint"
REQUESTS_SCHEMA = (
    "request_id int, contractor_id int, category string, priority string,"
    " raised_at timestamp_ntz, due_date timestamp_ntz, completed_at timestamp_ntz"
)
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
NOW = datetime(2025, 7, 1, 9)
WEEK = timedelta(7)


def compute_roc_auc(predictions):
    """Return the ROC AUC: the probability that a request that breached its SLA scores higher than one that met it."""
    negative_scores = sorted(row.risk for row in predictions if row.missed is False)
    positive_scores = [row.risk for row in predictions if row.missed]
    return statistics.mean(
        (bisect_left(negative_scores, risk) + bisect_right(negative_scores, risk))
        / 2
        / len(negative_scores)
        for risk in positive_scores
    )


def test_cost_model_beats_median_baseline_on_holdout(spark, data_dir):
    baseline_sql = "SELECT median(cost_pence) FROM repair_history WHERE cost_pence > 0 AND reported_date < '2025-01-01'"
    ((median,),) = (
        connect_duckdb_to_extracts(data_dir / "sf0.01").sql(baseline_sql).fetchall()
    )
    predictions = repair_cost_model(spark, str(data_dir / "sf0.01")).collect()
    log_mae = statistics.mean(
        abs(math.log(row.cost_pence / row.expected_pence)) for row in predictions
    )
    assert log_mae <= 0.6 * statistics.mean(
        abs(math.log(row.cost_pence / median)) for row in predictions
    )


def test_cost_model_learns_category_costs_without_label_leakage(frame):
    typical_costs = {" lock": 5_000, "ROOF": 500_000}
    train_rows = [
        (n, 1, category, None, MAY.date(), cost)
        for category, cost in typical_costs.items()
        for n in range(50)
    ]
    train_rows += [
        (0, 1, "LOCK", None, MAY.date(), cost) for cost in (500_000, 0, -5, None)
    ]

    def score_repairs(cost):
        holdout_rows = [
            (n, 1, category, None, JUNE.date(), cost)
            for n, category in enumerate(["Lock", "roof", "new", None])
        ]
        undated_row = (9, 1, "LOCK", None, None, 1)
        return sorted(
            expected_costs(
                frame([*train_rows, *holdout_rows, undated_row], REPAIRS), JUNE.date()
            ).collect()
        )

    expensive = score_repairs(400_000)
    cheap = score_repairs(1)
    assert [row.expected_pence for row in expensive[:2]] == pytest.approx(
        list(typical_costs.values()), rel=0.1
    )
    assert [row.expected_pence for row in expensive] == pytest.approx(
        [row.expected_pence for row in cheap]
    )
    assert [row.suspicious for row in expensive] == [True, False, False, False]


def test_breach_model_meets_auc_threshold_on_holdout(spark, data_dir):
    assert (
        compute_roc_auc(sla_breach_model(spark, str(data_dir / "sf0.01")).collect())
        >= 0.7
    )


def test_breach_model_learns_contractor_risk_without_label_leakage(frame):
    train_rows = [
        (n, n % 2, "DAMP", None, MAY, MAY + WEEK, MAY if n % 2 else None)
        for n in range(80)
    ]

    def score_requests(completed_at):
        holdout_rows = [
            (n, contractor, None, "new", JUNE, JUNE + WEEK, completed_at)
            for n, contractor in enumerate([0, 1])
        ]
        edge_case_rows = [
            (2, None, None, None, JUNE, NOW, None),
            (None, 1, None, None, JUNE, NOW, None),
            (3, *[None] * 6),
        ]
        return sorted(
            breach_risks(
                frame([*train_rows, *holdout_rows, *edge_case_rows], REQUESTS_SCHEMA),
                JUNE.date(),
                NOW,
            ).collect()
        )

    on_time = score_requests(JUNE + WEEK)
    overdue = score_requests(None)
    assert [row.missed for row in (*on_time, *overdue)] == [
        False,
        False,
        None,
        True,
        True,
        None,
    ]
    assert [row.risk for row in on_time] == pytest.approx([row.risk for row in overdue])
    assert 0 < on_time[1].risk < on_time[2].risk < on_time[0].risk < 1


def test_both_models_handle_empty_training_set(frame):
    (repair,) = expected_costs(
        frame([(1, None, None, None, JUNE.date(), 5)], REPAIRS), JUNE.date()
    ).collect()
    (request,) = breach_risks(
        frame([(1, None, None, None, JUNE, NOW, None)], REQUESTS_SCHEMA),
        JUNE.date(),
        NOW,
    ).collect()
    assert (repair.expected_pence > 0, request.risk) == (True, 0.5)
