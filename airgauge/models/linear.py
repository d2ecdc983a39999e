"""Linear models fitted on the cluster with MLlib and applied as native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.functions.columns import ColumnOrName, as_column, sum_columns


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature. Features must be non-null numeric or boolean columns."""

    intercept: float = 0.0
    coefficients: Sequence[float] = ()
    features: Sequence[ColumnOrName] = ()

    def value(self) -> Column:
        """Return the linear predictor: the prediction for a regression, or the log odds for a classifier."""
        terms = (
            _as_double(feature) * coefficient
            for coefficient, feature in zip(self.coefficients, self.features)
        )
        return sum_columns([F.lit(self.intercept), *terms])

    def probability(self) -> Column:
        """Return a classifier's predicted probability of the positive class."""
        return 1 / (1 + F.exp(-self.value()))


def daily_cycle_features(timestamp_column: str) -> list[Column]:
    """Return Fourier features for the hour of day, using the first two harmonics."""
    return [
        trig_func(F.hour(timestamp_column) * (harmonic * math.tau / 24))
        for harmonic in (1, 2)
        for trig_func in (F.sin, F.cos)
    ]


def _as_double(value: ColumnOrName) -> Column:
    return as_column(value).cast("double")


def _build_training_data(
    df: DataFrame,
    features: Sequence[ColumnOrName],
    label: ColumnOrName,
    *extra_columns: Column
) -> DataFrame:
    feature_vector = array_to_vector(F.array(*map(_as_double, features)))
    return df.select(
        feature_vector.alias("features"),
        _as_double(label).alias("label"),
        *extra_columns
    )


def fit_regression(
    df: DataFrame,
    features: Sequence[ColumnOrName],
    label: Column,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit weighted least squares in one pass with a small ridge penalty. For empty input, the model predicts 0."""
    if df.isEmpty():
        return LinearModel()
    train_df = _build_training_data(df, features, label, F.lit(weight).alias("weight"))
    model = GeneralizedLinearRegression(
        family="gaussian", regParam=1e-3, weightCol="weight"
    ).fit(train_df)
    return LinearModel(model.intercept, model.coefficients.toArray().tolist(), features)


def fit_classifier(
    df: DataFrame, features: Sequence[ColumnOrName], label: str
) -> LinearModel:
    """Fit a logistic regression. If either class is missing, the model predicts the Laplace-smoothed positive rate."""
    positive_count, negative_count = df.agg(
        F.count_if(label), F.count_if(~F.col(label))
    ).first()
    if not positive_count or not negative_count:
        return LinearModel(math.log((positive_count + 1) / (negative_count + 1)))
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        _build_training_data(df, features, label)
    )
    return LinearModel(model.intercept, model.coefficients.toArray().tolist(), features)
