"""Holdout evaluation, cross-validation and regularization tuning on a train/test split.

Wrapping a pipeline in MLlib's ``CrossValidator`` would tokenize the text and refit the feature
stages for every fold and grid point. This module hashes the text once, computes the feature
statistics for all folds in one aggregation, and the ROC AUC for all grid points in another.
"""

import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.draws import TEST, TRAIN
from starsift.ml.features import FeatureCounts, FeatureSpace, count_features_by
from starsift.ml.model import LinearModel, with_margins
from starsift.ml.training import DEFAULT_CONFIG, Penalty, TrainingConfig, training_set
from starsift.operators.roc import area_under_roc
from starsift.operators.sampling import sample_rows
from starsift.session import run_concurrently
from starsift.sources.scratch import temporary_table
from starsift.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class CrossValidation:
    """Fold sizes and per-fold ROC AUC for each penalty. AUC is None if a fold is missing a class."""

    fold_sizes: Sequence[int]
    areas: Mapping[Penalty, Sequence[float | None]]

    def mean_auc(self, penalty: Penalty) -> float | None:
        """Return the mean AUC over the folds where it is defined."""
        aucs = [auc for auc in self.areas[penalty] if auc is not None]
        return statistics.fmean(aucs) if aucs else None

    @property
    def best(self) -> Penalty:
        """The penalty with the highest mean AUC. Ties go to the first in the grid."""
        return max(self.areas, key=lambda penalty: self.mean_auc(penalty) or 0.0)

    def only(self, penalties: Sequence[Penalty]) -> "CrossValidation":
        return CrossValidation(
            self.fold_sizes, {penalty: self.areas[penalty] for penalty in penalties}
        )

    def fold_table(self, spark: SparkSession) -> DataFrame:
        """Return the results with one row per penalty and fold."""
        rows = [
            (
                penalty.reg_param,
                penalty.elastic_net,
                fold,
                size,
                aucs[fold],
                self.mean_auc(penalty),
            )
            for penalty, aucs in self.areas.items()
            for fold, size in enumerate(self.fold_sizes)
        ]
        columns_ddl = "fold int, n_rows bigint, auc double, mean_auc double"
        return create_local_dataframe(
            spark, rows, f"reg_param double, elastic_net double, {columns_ddl}"
        )

    def grid_table(self, spark: SparkSession) -> DataFrame:
        """Return the results with one row per penalty, flagging the best one."""
        rows = [
            (
                index,
                penalty.reg_param,
                penalty.elastic_net,
                self.mean_auc(penalty),
                penalty == self.best,
            )
            for index, penalty in enumerate(self.areas)
        ]
        columns_ddl = (
            "reg_param double, elastic_net double, mean_auc double, is_best boolean"
        )
        return create_local_dataframe(spark, rows, f"grid_index int, {columns_ddl}")


class Experiment:
    """Fit and compare models on a labelled dataset that is split and hashed once.

    Evaluation data never leaks into training, not even through IDF weights or category counts.
    ``examples`` is a temporary table of the key, ``label``, ``split``, ``fold`` and model inputs.
    Use the experiment as a context manager so that the table is deleted on exit.
    """

    def __init__(self, df: DataFrame, config: TrainingConfig = DEFAULT_CONFIG):
        self.config = config
        self._tables = ExitStack()
        self.examples = self._tables.enter_context(prepare_examples(df, config))
        self.train_rows = self.examples.filter(F.col("split") == TRAIN)
        self.test_rows = self.examples.filter(F.col("split") == TEST)
        self._spark = df.sparkSession
        self._folds = range(config.split.folds)
        counts = count_features_by(
            self.train_rows, config.features, "fold", len(self._folds)
        )
        self._fold_counts = [counts[fold] for fold in self._folds]

    def __enter__(self) -> "Experiment":
        return self

    def __exit__(self, *_: object) -> None:
        self._tables.close()

    @property
    def space(self) -> FeatureSpace:
        """The feature space fitted on the full training set, as used by models from ``fit``."""
        return FeatureSpace.from_counts(
            self._counts_without(None), self.config.features
        )

    def fit(self, penalty: Penalty) -> LinearModel:
        """Fit a model on the full training set."""
        with training_set(
            self.train_rows, self.config, self._counts_without(None)
        ) as train_set:
            return train_set.fit(penalty)

    def cross_validate(self, penalties: Sequence[Penalty]) -> CrossValidation:
        """Run k-fold cross-validation on the training set for each penalty."""
        penalties = list(dict.fromkeys(penalties))
        margin_dfs = [
            self._held_out_margins(fold, self._fit_without(fold, penalties))
            for fold in self._folds
        ]
        auc_df = area_under_roc(
            reduce(DataFrame.union, margin_dfs), ["setting", "fold"], "margin"
        )
        aucs = {(row.setting, row.fold): row.auc for row in auc_df.collect()}
        return CrossValidation(
            [counts.n_rows for counts in self._fold_counts],
            {
                penalty: [aucs.get((grid_index, fold)) for fold in self._folds]
                for grid_index, penalty in enumerate(penalties)
            },
        )

    def tune(self) -> LinearModel:
        """Select the best penalty by grid search and refit on the full training set."""
        return self.fit(self.cross_validate(self.config.grid).best)

    def test_auc(self, model: LinearModel) -> float | None:
        """Return the test ROC AUC, or None if the test or training data is missing a class."""
        if not model.saw_both_classes:
            return None
        return area_under_roc(model.score(self.test_rows), score="margin").first().auc

    def learning_curve(self, percents: Sequence[int], penalty: Penalty) -> DataFrame:
        """Return the ``test_auc`` of models fitted on nested random samples of the training set."""
        split = self.config.split
        n_test = self.test_rows.count()
        n_rows = n_test + sum(counts.n_rows for counts in self._fold_counts)

        def run_trial(percent: int) -> tuple:
            sample_df = sample_rows(
                self.train_rows, percent / 100, split.seed, split.key
            )
            precomputed_counts = self._counts_without(None) if percent == 100 else None
            with training_set(sample_df, self.config, precomputed_counts) as train_set:
                model = train_set.fit(penalty)
            return percent, n_rows, train_set.n_rows, n_test, self.test_auc(model)

        results = self._concurrently(
            partial(run_trial, percent) for percent in percents
        )
        schema = (
            "percent int, n_rows bigint, n_train bigint, n_test bigint, test_auc double"
        )
        return create_local_dataframe(self._spark, results, schema)

    def _counts_without(self, fold: int | None) -> FeatureCounts:
        other_counts = [
            self._fold_counts[other] for other in self._folds if other != fold
        ]
        return sum(other_counts, FeatureCounts())

    def _fit_without(
        self, fold: int, penalties: Sequence[Penalty]
    ) -> list[LinearModel]:
        """Fit one model per penalty with ``fold`` held out.

        L1 penalties share a regularization path, since one solution can determine the next.
        """
        paths = [[penalty] for penalty in penalties if not penalty.l1_strength]
        paths.append([penalty for penalty in penalties if penalty.l1_strength])
        train_df = self.train_rows.filter(F.col("fold") != fold)
        with training_set(
            train_df, self.config, self._counts_without(fold)
        ) as train_set:
            results = self._concurrently(
                partial(train_set.fit_path, path) for path in paths
            )
        models = {
            penalty: model for result in results for penalty, model in result.items()
        }
        return [models[penalty] for penalty in penalties]

    def _held_out_margins(self, fold: int, models: Sequence[LinearModel]) -> DataFrame:
        models_by_col = {
            f"margin_{grid_index}": model for grid_index, model in enumerate(models)
        }
        scored_df = with_margins(
            self.train_rows.filter(F.col("fold") == fold), models_by_col
        )
        exploded_margins = F.posexplode(F.array(*models_by_col)).alias(
            "setting", "margin"
        )
        return scored_df.select("fold", "label", exploded_margins)

    def _concurrently(self, actions: Iterable[Callable]) -> list:
        return run_concurrently(self._spark, actions, self.config.parallelism)


def prepare_examples(
    df: DataFrame, config: TrainingConfig, keep: Sequence[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Split and hash the data into a temporary table of the training columns plus ``keep``."""
    spec, split = config.features, config.split
    columns = dict.fromkeys([split.key, "label", "split", "fold", *spec.inputs, *keep])
    return temporary_table(split.assign(spec.hash_text(df)).select(*columns))
