"""Fitting logistic regression, with feature state learned from the fitted rows alone."""

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame

from starsift.ml.features import (
    REVIEW_FEATURES,
    FeatureCounts,
    FeatureSpace,
    FeatureSpec,
    count_features,
)
from starsift.ml.model import LinearModel
from starsift.operators.sampling import SplitConfig
from starsift.sources.scratch import temporary_table

# Every iteration is a job, so a fit gets a few tasks and then one more for so many rows.
_BASE_TASKS = 4
_ROWS_PER_EXTRA_TASK = 50_000
# About this many hashed reviews fill an input split of the default size.
_ROWS_PER_FULL_TASK = 1_000_000
# The margin given when only one class was seen: finite, yet within 1e-13 of certainty.
_SATURATED_MARGIN = 30.0

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Penalty:
    """A penalty on the standardised weights. ``elastic_net`` is 0 for L2 and 1 for L1."""

    reg_param: float = 0.0
    elastic_net: float = 0.0

    @property
    def l1_strength(self) -> float:
        return self.reg_param * self.elastic_net


UNPENALISED = Penalty()
RIDGE = Penalty(0.4)
PENALTY_GRID = tuple(
    Penalty(*setting) for setting in product((0.2, 0.4, 0.6, 0.8), (0.0, 1.0))
)


@dataclass(frozen=True)
class TrainingConfig:
    """Everything that training depends on besides the rows.

    ``parallelism`` is the number of fits that run at once. Each caches its own copy of its rows.
    """

    features: FeatureSpec = REVIEW_FEATURES
    split: SplitConfig = SplitConfig()
    grid: tuple[Penalty, ...] = PENALTY_GRID
    max_iterations: int = 100
    tolerance: float = 1e-6
    parallelism: int = 8

    def estimator(self, penalty: Penalty, n_rows: int) -> LogisticRegression:
        # Gradients are summed in a tree, deep enough that no task merges more than about 100.
        likely_tasks = max(n_rows // _ROWS_PER_FULL_TASK, 1)
        return LogisticRegression(
            regParam=penalty.reg_param,
            elasticNetParam=penalty.elastic_net,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            aggregationDepth=max(2, math.ceil(math.log(likely_tasks, 100))),
        )


DEFAULT_CONFIG = TrainingConfig()


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, encoded and stored once for any number of fits. See ``training_set``."""

    rows: DataFrame
    n_rows: int
    space: FeatureSpace
    config: TrainingConfig

    def fit(self, penalty: Penalty) -> LinearModel:
        """Fit one model. Rows that lack a class give a constant model instead of an error."""
        estimator = self.config.estimator(penalty, self.n_rows)
        parameters = get_effective_params(estimator)
        if self.n_rows == 0:
            return LinearModel(
                self.space, np.zeros(self.space.width), 0.0, parameters, False
            )
        fitted = estimator.fit(self.rows)
        weights = fitted.coefficients.toArray()
        intercept = fitted.intercept
        if math.isinf(intercept):
            certain = math.copysign(_SATURATED_MARGIN, intercept)
            return LinearModel(self.space, weights, certain, parameters, False)
        return LinearModel(
            self.space,
            weights,
            intercept,
            parameters,
            True,
            get_iteration_count(fitted),
        )

    def fit_path(self, penalties: Sequence[Penalty]) -> dict[Penalty, LinearModel]:
        """Fit one model after another, by rising L1 strength.

        Once an L1 penalty holds every weight at 0, so does each stronger one, and the remaining
        models are known without fitting them.
        """
        models, flat = {}, None
        for penalty in sorted(penalties, key=lambda penalty: penalty.l1_strength):
            if flat is None:
                models[penalty] = self.fit(penalty)
                flat = None if models[penalty].weights.any() else models[penalty]
            else:
                own = {
                    "regParam": penalty.reg_param,
                    "elasticNetParam": penalty.elastic_net,
                }
                models[penalty] = replace(flat, parameters={**flat.parameters, **own})
        return models


def get_effective_params(estimator: LogisticRegression) -> dict[str, object]:
    """Every setting of a fit by name, defaults included."""
    return {param.name: value for param, value in estimator.extractParamMap().items()}


def get_iteration_count(fitted: LogisticRegressionModel) -> int:
    """How many iterations a fit took. One that was cut off by its limit is warned of."""
    iterations = fitted.summary.totalIterations
    penalty = fitted.getRegParam()
    if iterations >= fitted.getMaxIter():
        _log.warning(
            "a fit (penalty %s) had not converged in %d iterations", penalty, iterations
        )
    return iterations


def fit_classifier(
    rows: DataFrame, penalty: Penalty = RIDGE, config: TrainingConfig = DEFAULT_CONFIG
) -> LinearModel:
    """Learn feature state and weights from all the rows, which hold a 0/1 ``label``."""
    spec = config.features
    inputs = spec.hash_text(rows).select("label", *spec.inputs)
    with temporary_table(inputs) as hashed, training_set(hashed, config) as training:
        return training.fit(penalty)


@contextmanager
def training_set(
    rows: DataFrame, config: TrainingConfig, counts: FeatureCounts | None = None
) -> Iterator[TrainingSet]:
    """Learn the rows' feature state, and keep them encoded for the length of a ``with`` block.

    Pass the rows' ``counts`` if they are known, to save a scan.
    """
    counts = counts or count_features(rows, config.features)
    space = FeatureSpace.from_counts(counts, config.features)
    encoded = space.encode(rows).select("label", "features")
    with stored_for_fitting(encoded, counts.n_rows) as stored:
        yield TrainingSet(stored, counts.n_rows, space, config)


@contextmanager
def stored_for_fitting(encoded: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """A temporary table of encoded rows, in no more partitions than their number warrants.

    Every task of every iteration carries the rows' lineage, so cutting it makes a fit several
    times faster, and a lost executor costs only a re-read.
    """
    with temporary_table(encoded) as stored:
        yield stored.coalesce(_BASE_TASKS + n_rows // _ROWS_PER_EXTRA_TASK)
