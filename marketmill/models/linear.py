"""Linear models fitted with MLlib and returned as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, when

from marketmill.functions.numbers import is_finite

# Enough L2 regularisation to keep the fit stable with constant or duplicated features.
_RIDGE_PENALTY = 1e-3


def with_missing_flags(features: Mapping[str, Column]) -> dict[str, Column]:
    """Impute null or non-finite values with 0 and add a missing-value indicator per feature."""
    imputed = {}
    for name, value in features.items():
        imputed[name] = when(is_finite(value), value).otherwise(0.0)
        imputed[f"{name}_missing"] = when(is_finite(value), 0.0).otherwise(1.0)
    return imputed


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the `features` vector that MLlib expects."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a ridge regression in one pass and return its prediction. Requires at least one row."""
    estimator = LinearRegression(
        labelCol=label, solver="normal", regParam=_RIDGE_PENALTY
    )
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return lit(min_label)
    return _linear_predictor(
        estimator.fit(assemble_features(train_df, features)), features
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a logistic regression on a boolean label and return the positive-class probability.

    If either class is absent, no classifier can be fitted, so return the smoothed positive rate.
    """
    positives, total = train_df.agg(count_if(label), count("*")).first()
    if positives in (0, total):
        return lit((positives + 1) / (total + 2))
    examples = assemble_features(
        train_df.withColumn("label", col(label).cast("double")), features
    )
    model = LogisticRegression(regParam=_RIDGE_PENALTY / 10, maxIter=25, tol=1e-5).fit(
        examples
    )
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def _linear_predictor(model, features: Sequence[str]) -> Column:
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((col(name) * weight for name, weight in terms), lit(model.intercept))
