"""Univariate logistic regression with standard errors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starsift.functions.labels import logistic
from starsift.operators.evaluation import CONFUSION_CELLS, confusion_counts
from starsift.sources.scratch import checkpoint
from starsift.sources.tables import create_local_dataframe

_TREND_SCHEMA = "n_rows bigint, intercept double, slope double, intercept_se double, slope_se double"
_MAX_PASSES = 200
# Relative step size at which Newton's method stops. Convergence is quadratic, so the next step
# would be negligible.
_STEP_TOLERANCE = 1e-9


def prediction_trend(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Fit a logistic regression of ``prediction`` on ``label`` per group, with both fitted rates.

    With a binary predictor, the coefficients follow from the log odds of the confusion counts.
    If any count is 0, the fit is undefined and all estimates are null.
    """
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    estimates = {
        "intercept": F.log(fp / tn),
        "slope": F.log((tp / fp) * (tn / fn)),
        "intercept_se": F.sqrt(1 / fp + 1 / tn),
        "slope_se": F.sqrt(1 / tp + 1 / fn + 1 / fp + 1 / tn),
        "rate_0": fp / (fp + tn),
        "rate_1": tp / (tp + fn),
    }
    is_defined = F.least(tn, fp, fn, tp) > 0
    return confusion_counts(scored, group_by).select(
        *group_by,
        (tn + fp + fn + tp).alias("n_rows"),
        *[F.when(is_defined, value).alias(name) for name, value in estimates.items()],
    )


def logistic_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """Fit an unpenalised logistic regression of the 0/1 column ``y`` on the numeric column ``x``.

    Returns one row. The estimates are null unless the classes overlap in ``x``, as the likelihood
    otherwise has no unique finite maximum. The input is scanned once; the fit uses value counts.
    """
    grouped = df.groupBy(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    counts = checkpoint(grouped.agg(F.count("*").alias("n"))).dropna()
    stats = _shape(counts)
    estimates = _fit_logistic(counts, stats) if stats.overlaps else [None] * 4
    return create_local_dataframe(
        df.sparkSession, [(stats.n_rows, *estimates)], _TREND_SCHEMA
    )


@dataclass(frozen=True)
class _Likelihood:
    """The log likelihood at a given estimate, with its gradient and Fisher information."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def _shape(counts: DataFrame) -> Row:
    x, y, n = F.col("x"), F.col("y"), F.col("n")
    negative_x = F.when(y == 0, x)
    positive_x = F.when(y == 1, x)
    overlaps = (F.max(negative_x) > F.min(positive_x)) & (
        F.max(positive_x) > F.min(negative_x)
    )
    return counts.agg(
        F.zeroifnull(F.sum(n)).alias("n_rows"),
        (F.sum(n * y) / F.sum(n)).alias("positive_share"),
        (F.sum(n * x) / F.sum(n)).alias("centre"),
        (F.max(x) - F.min(x)).alias("width"),
        overlaps.alias("overlaps"),
    ).first()


def _fit_logistic(counts: DataFrame, stats: Row) -> list[float]:
    """Fit on centred, scaled ``x``; return coefficients and standard errors in original units."""
    scaled = counts.withColumn("x", (F.col("x") - stats.centre) / stats.width)
    initial_estimate = np.array(
        [np.log(stats.positive_share / (1 - stats.positive_share)), 0.0]
    )
    estimate, information = _maximise_likelihood(scaled, initial_estimate)
    unscale_matrix = np.array(
        [[1.0, -stats.centre / stats.width], [0.0, 1.0 / stats.width]]
    )
    covariance = unscale_matrix @ np.linalg.inv(information) @ unscale_matrix.T
    return [
        *(unscale_matrix @ estimate).tolist(),
        *np.sqrt(np.diag(covariance)).tolist(),
    ]


def _maximise_likelihood(
    counts: DataFrame, estimate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Newton's method, halving any step that lowers the likelihood (e.g. due to outliers)."""
    current = _compute_likelihood(counts, estimate)
    step = np.linalg.solve(current.information, current.gradient)
    for _ in range(_MAX_PASSES):
        trial = _compute_likelihood(counts, estimate + step)
        if np.all(np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(estimate))):
            return estimate + step, trial.information
        if trial.value >= current.value or np.isclose(
            trial.value, current.value, 1e-12, 0
        ):
            estimate, current = estimate + step, trial
            step = np.linalg.solve(current.information, current.gradient)
        else:
            step = step / 2
    raise ArithmeticError(
        f"the logistic trend did not converge in {_MAX_PASSES} passes"
    )


def _compute_likelihood(counts: DataFrame, estimate: np.ndarray) -> _Likelihood:
    x, y, n = F.col("x"), F.col("y"), F.col("n")
    margin = float(estimate[0]) + float(estimate[1]) * x
    log_normaliser = F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    residual = n * (y - logistic(margin))
    weight = n * logistic(margin) * logistic(-margin)
    log_likelihood = n * (y * margin - log_normaliser)
    terms = [log_likelihood, residual, residual * x, weight, weight * x, weight * x * x]
    value, *gradient, w, wx, wxx = counts.agg(*map(F.sum, terms)).first()
    return _Likelihood(value, np.array(gradient), np.array([[w, wx], [wx, wxx]]))
