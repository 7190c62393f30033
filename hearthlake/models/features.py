"""Helpers for encoding raw categorical columns as features and scoring fitted models as column expressions."""

import json
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    expr,
    from_json,
    get,
    lit,
    unwrap_udt,
    zip_with,
)

from hearthlake.functions.columns import quoted
from hearthlake.functions.text import normalised_sql

# Far more buckets than there are contractors, categories and priorities, to keep hash collisions rare.
NUM_FEATURES = 2**14

# Shared by both models: each row represents `weight` observations, and all coefficients are regularised equally.
FIT_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 15,
    "tol": 1e-4,
}


def normalise_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert categorical columns to normalised strings, so that ' Damp' and 'DAMP' map to the same feature."""
    return df.withColumns(
        {name: expr(normalised_sql(f"string({quoted(name)})")) for name in columns}
    )


def with_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One-hot encode categorical columns into the sparse vector `features`.

    Feature hashing needs no fitted vocabulary, and null or unseen values contribute nothing to the score.
    """
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=NUM_FEATURES
    ).transform(df)


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's intercept plus the dot product of its coefficients and `features`.

    Only the coefficients are sent to the tasks. `model.transform` would also send the training summary,
    which references the session, and Spark 4.1 cannot serialise that once `observe` has been used.
    """
    coefficients = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = unwrap_udt("features")
    terms = zip_with(
        features["indices"],
        features["values"],
        lambda index, value: get(coefficients, index) * value,
    )
    return aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
