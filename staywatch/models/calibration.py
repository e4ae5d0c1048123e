"""Calibrate stored probabilities against observed churn rates using Platt scaling."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.operators.evaluation import get_labeled_scores
from staywatch.sources.workspace import checkpoint_df

# Probabilities are clamped this far from 0 and 1, where the log-odds are infinite.
_PROBABILITY_EPSILON = 0.000001

# Relative changes in the loss below this tolerance are treated as floating-point noise.
_NUMERICAL_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200


def log_odds(probability_column: str = "p_leave") -> Column:
    """Return the natural log-odds of a clamped probability."""
    clamped = F.least(
        F.greatest(probability_column, F.lit(_PROBABILITY_EPSILON)),
        F.lit(1 - _PROBABILITY_EPSILON),
    )
    return F.log(clamped / (1 - clamped))


def recalibration(predictions: DataFrame) -> DataFrame:
    """Return one row with the fitted ``intercept`` and ``slope`` on the log-odds, and the log loss before and after.

    The coefficients are null if a threshold separates the classes, since no finite maximum-likelihood estimate exists.
    Rows are first aggregated by score and label, so each iteration scans the distinct pairs rather than every row.
    """
    counts_df = (
        get_labeled_scores(predictions)
        .groupBy(log_odds().alias("x"), "left")
        .agg(F.count("*").alias("total"))
    )
    checkpointed_df = checkpoint_df(counts_df)
    intercept, slope = (
        F.lit(value).cast("double") for value in _fit_platt_scaling(checkpointed_df)
    )
    loss_before = _log_loss(F.col("x"))
    loss_after = _log_loss(intercept + slope * F.col("x"))
    return checkpointed_df.agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("judged"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        loss_before.alias("loss_before"),
        # The identity mapping is a valid calibration, so only rounding error could make the fitted loss higher.
        F.when(slope.isNotNull(), F.least(loss_after, loss_before)).alias("loss_after"),
    )


def _fit_platt_scaling(counts_df: DataFrame) -> tuple[float | None, float | None]:
    """Fit the intercept and slope using Newton's method, halving any step that increases the loss.

    This converges in about seven passes. Spark ML's solvers can stop short of the optimum or diverge on extreme scores.
    """
    class_ranges = (
        counts_df.groupBy("left")
        .agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .collect()
    )
    if (
        len(class_ranges) < 2
        or class_ranges[0].hi <= class_ranges[1].lo
        or class_ranges[1].hi <= class_ranges[0].lo
    ):
        return None, None
    # Centre on the midpoint of the class overlap to decorrelate the two parameters, even for a narrow score range.
    centre = (
        max(bounds.lo for bounds in class_ranges)
        + min(bounds.hi for bounds in class_ranges)
    ) / 2
    centred_df = counts_df.withColumn("x", F.col("x") - centre)
    best_params = np.zeros(2)
    best_loss = np.inf
    step = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        loss, neg_gradient, hessian = _compute_loss_and_derivatives(
            centred_df, *(best_params + step).tolist()
        )
        if loss > best_loss * (1 + _NUMERICAL_TOLERANCE):
            step /= 2
            continue
        best_params = best_params + step
        best_loss = loss
        step = np.linalg.solve(hessian, neg_gradient)
        if neg_gradient @ step < loss * _NUMERICAL_TOLERANCE:
            centred_intercept, slope = (best_params + step).tolist()
            return centred_intercept - slope * centre, slope
    raise ArithmeticError(f"the correction did not settle in {_MAX_ITERATIONS} passes")


def _compute_loss_and_derivatives(
    counts_df: DataFrame, intercept: float, slope: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the log loss, negative gradient and Hessian for the given coefficients in a single pass."""
    x = F.col("x")
    logit = intercept + slope * x
    calibrated = 1 / (1 + F.exp(-logit))
    residual = F.col("left") - calibrated
    variance = calibrated * (1 - calibrated)
    terms = (residual, residual * x, variance, variance * x, variance * x * x)
    loss, *means = counts_df.agg(_log_loss(logit), *map(_mean, terms)).first()
    return loss, np.array(means[:2]), np.array([means[2:4], means[3:]])


def _log_loss(logit: Column) -> Column:
    """Return an aggregate expression for the mean log loss of the logits, in a form that cannot overflow."""
    neg_margin = F.when(F.col("left") == 1, -logit).otherwise(logit)
    return _mean(
        F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    )


def _mean(value: Column) -> Column:
    return F.try_divide(F.sum(value * F.col("total")), F.sum("total"))
