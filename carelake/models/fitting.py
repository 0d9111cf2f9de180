"""Fit linear models with MLlib and score them as native column expressions.

Features are the names of non-null double columns. Fitting returns a fallback expression when there
is no usable training data, as in the first weeks of a new store.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from carelake.concurrency import run_concurrently
from carelake.functions.measures import as_double

# Just enough L2 regularization to stabilize the fit with constant or collinear features.
_RIDGE_PENALTY = 1e-4
# For relative errors: beds added to each row's scale, and the label cap as a multiple of the scale.
_SMALL_LEVEL = 10.0
_OUTLIER_FACTOR = 3.0


def fit_linear(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    untrained: Column,
    relative: bool = False,
) -> Column:
    """Return the least-squares prediction of `label`, or `untrained` if no row has a label.

    Set `relative` when the label and the features are all bed counts. Errors are then measured
    relative to each row's scale and outlier labels are clipped, so that neither the largest
    hospitals nor a few misplaced decimal points dominate the fit.
    """
    train_df = _prepare_training_examples(rows, features, label).withColumn(
        "weight", lit(1.0)
    )
    if relative:
        scale = array_max(array(*map(F.abs, features))) + _SMALL_LEVEL
        clipped_label = clamp(
            col("label"), -_OUTLIER_FACTOR * scale, _OUTLIER_FACTOR * scale
        )
        train_df = train_df.withColumns({"label": clipped_label, "weight": scale**-2})
    if train_df.isEmpty():
        return untrained
    model = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    ).fit(train_df)
    return weighted_sum(features, model.coefficients, model.intercept)


def with_out_of_fold_predictions(
    rows: DataFrame, num_folds: int, fit: Callable[[DataFrame], Column], output_col: str
) -> DataFrame:
    """Add predictions for each zero-based `fold` from a model trained on the other folds."""

    def score_fold(fold: int) -> DataFrame:
        prediction = fit(rows.filter(col("fold") != fold))
        return rows.filter(col("fold") == fold).withColumn(output_col, prediction)

    fold_dfs = run_concurrently(
        rows.sparkSession, *(partial(score_fold, fold) for fold in range(num_folds))
    )
    return reduce(DataFrame.union, fold_dfs)


def assign_fold(key: str, num_folds: int) -> Column:
    return pmod(xxhash64(key), num_folds)


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: str, untrained: Column
) -> Column:
    """Return the probability that `label` is true, or `untrained` if either class is missing."""
    train_df = _prepare_training_examples(rows, features, label)
    if train_df.select("label").distinct().count() < 2:
        return untrained
    model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(train_df)
    return 1 / (1 + exp(-weighted_sum(features, model.coefficients, model.intercept)))


def weighted_sum(
    columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    terms = (f"{float(weight)}D * {column}" for column, weight in zip(columns, weights))
    return expr(" + ".join([f"{float(intercept)}D", *terms]))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _prepare_training_examples(
    rows: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    training_cols = {
        "features": array_to_vector(array(*features)),
        "label": as_double(label),
    }
    return rows.filter(isnotnull(label)).withColumns(training_cols)
