"""Predict which maintenance requests are likely to miss their due date, so that they can be followed up early."""

from datetime import date, datetime, time

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, lit, when

from hearthlake.functions.columns import timestamp_ntz_literal
from hearthlake.models.features import (
    FIT_PARAMS,
    linear_score,
    with_features,
    normalise_categories,
)
from hearthlake.runtime.scratch import cached, materialize

# `allowance` is the number of hours from `raised_at` to `due_date`, bucketed on a log2 scale.
CATEGORICAL_COLUMNS = ("contractor_id", "category", "priority", "allowance")

# Strength of the prior that shrinks each coefficient towards zero, as an equivalent number of requests.
PRIOR_REQUESTS = 1.0


def breach_risks(requests: DataFrame, cutoff_date: date, now: datetime) -> DataFrame:
    """Score requests raised on or after `cutoff_date`, returning the breach `risk` and the `missed` outcome.

    `missed` is null until the due time has passed. The risk comes from a logistic regression on earlier
    requests with a known outcome. The training data is first aggregated to counts per feature combination,
    so each iteration scans only the combinations, regardless of the number of requests.
    """
    missed = when(
        col("due_date") < timestamp_ntz_literal(now),
        expr("completed_at IS NULL OR completed_at > due_date"),
    )
    allowance = expr("int(log2(greatest(timestampdiff(HOUR, raised_at, due_date), 1)))")
    valid_df = requests.where(
        "request_id IS NOT NULL AND raised_at IS NOT NULL AND due_date IS NOT NULL"
    )
    labelled_df = normalise_categories(
        valid_df.withColumns({"missed": missed, "allowance": allowance}),
        CATEGORICAL_COLUMNS,
    )
    is_new = col("raised_at") >= timestamp_ntz_literal(
        datetime.combine(cutoff_date, time())
    )
    outcome_counts_df = (
        labelled_df.where(~is_new & col("missed").isNotNull())
        .groupBy(*CATEGORICAL_COLUMNS, expr("double(missed) AS label"))
        .agg(expr("count(*) AS weight"))
    )
    scoring_df = labelled_df.where(is_new)
    with cached(
        with_features(materialize(outcome_counts_df, "outcomes"), CATEGORICAL_COLUMNS)
    ) as training_df:
        request_count, breach_count = training_df.selectExpr(
            "zeroifnull(sum(weight))", "zeroifnull(sum(weight * label))"
        ).first()
        if breach_count in (0, request_count):
            risk = lit((breach_count + 1) / (request_count + 2))
        else:
            model = LogisticRegression(
                regParam=PRIOR_REQUESTS / request_count, **FIT_PARAMS
            ).fit(training_df)
            scoring_df = with_features(scoring_df, CATEGORICAL_COLUMNS)
            risk = 1 / (1 + exp(-linear_score(model)))
    return scoring_df.select("request_id", "missed", risk.alias("risk"))
