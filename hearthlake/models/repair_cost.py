"""Predict repair costs and flag outliers. A single range check cannot cover both lock and roof repairs."""

import math
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit

from hearthlake.models.features import (
    FIT_PARAMS,
    linear_score,
    with_features,
    normalise_categories,
)
from hearthlake.runtime.scratch import cached, materialize

CATEGORICAL_COLUMNS = ("category", "priority", "contractor_id")

# Costs above this multiple of the expected cost are flagged as suspicious.
OUTLIER_MULTIPLIER = 10
# Strength of the prior that shrinks each coefficient towards zero, as an equivalent number of repairs.
PRIOR_REPAIRS = 1.0
# Costs are bucketed into bins 5% wide, so that medians can be computed without sorting the repairs.
LOG_STEP = 0.05
# Fallback prediction when there is no training data.
DEFAULT_COST_PENCE = 20_000.0


def expected_costs(repairs: DataFrame, cutoff_date: date) -> DataFrame:
    """Score repairs reported on or after `cutoff_date` with `expected_pence` and a `suspicious` flag.

    Category, priority and contractor each have a multiplicative effect, fitted by ridge regression
    on the log cost of earlier repairs. The training data is first aggregated to one median per
    feature combination, so mistyped costs do not skew the fit and each iteration scans only the
    combinations, regardless of the number of repairs.
    """
    valid_df = repairs.where("reported_date IS NOT NULL AND cost_pence > 0")
    histogram_df = (
        valid_df.where(col("reported_date") < cutoff_date)
        .groupBy(
            *CATEGORICAL_COLUMNS,
            expr(f"rint(ln(cost_pence) / {LOG_STEP}) * {LOG_STEP} AS log_cost"),
        )
        .agg(expr("count(*) AS repairs"))
    )
    medians_df = (
        normalise_categories(histogram_df, CATEGORICAL_COLUMNS)
        .groupBy(*CATEGORICAL_COLUMNS)
        .agg(
            expr("percentile(log_cost, 0.5, repairs) AS label"),
            expr("sum(repairs) AS weight"),
        )
    )
    scoring_df = normalise_categories(
        valid_df.where(col("reported_date") >= cutoff_date), CATEGORICAL_COLUMNS
    )
    with cached(
        with_features(materialize(medians_df, "costs"), CATEGORICAL_COLUMNS)
    ) as training_df:
        total_weight, min_label, max_label = training_df.agg(
            F.sum("weight"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            expected_cost = lit(
                DEFAULT_COST_PENCE if min_label is None else math.exp(min_label)
            )
        else:
            model = LinearRegression(
                regParam=PRIOR_REPAIRS / total_weight, **FIT_PARAMS
            ).fit(training_df)
            scoring_df = with_features(scoring_df, CATEGORICAL_COLUMNS)
            expected_cost = exp(linear_score(model))
    return scoring_df.select(
        "repair_id", "cost_pence", expected_cost.alias("expected_pence")
    ).withColumn(
        "suspicious", col("cost_pence") > OUTLIER_MULTIPLIER * col("expected_pence")
    )
