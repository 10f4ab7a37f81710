"""Training job: fit a baseline, tune hyperparameters, evaluate and save the best model."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.draws import TEST, TRAIN
from starsift.functions.slots import category_feature_name
from starsift.ml.experiment import CrossValidation, Experiment
from starsift.ml.model import LinearModel, with_margins, with_predictions
from starsift.ml.per_group import fit_per_group
from starsift.ml.training import (
    DEFAULT_CONFIG,
    RIDGE,
    UNPENALISED,
    Penalty,
    TrainingConfig,
)
from starsift.operators.evaluation import (
    CONFUSION_CELLS,
    classification_metrics,
    confusion_counts,
    confusion_matrix,
)
from starsift.operators.roc import area_under_roc
from starsift.plans.features import read_modelling_rows
from starsift.session import run_concurrently
from starsift.sources.filesystem import join
from starsift.sources.scratch import materialize, temporary_table
from starsift.sources.tables import publish_tables

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The selected penalty, its model, and that model's scores for all train and test rows."""

    penalty: Penalty
    model: LinearModel
    scores: DataFrame


def train_from_cleaned(
    spark: SparkSession,
    cleaned_path: str,
    features_path: str,
    model: str,
    reports: str,
    fraction: float = 1.0,
    config: TrainingConfig = DEFAULT_CONFIG,
) -> TrainingResult:
    """Run ``train_and_save`` on the stored cleaned reviews and publish their feature table.

    The table is encoded with the saved model's feature state and includes each row's split and
    fold. Rerunning the job replaces all three outputs.
    """
    df = config.features.hash_text(read_modelling_rows(spark, cleaned_path, fraction))
    with temporary_table(df) as hashed, Experiment(hashed, config) as experiment:
        encoded = config.split.assign(experiment.space.encode(hashed))
        result, _ = run_concurrently(
            spark,
            [
                partial(train_and_save, experiment, model, reports),
                partial(publish_tables, spark, features_path, {"features": encoded}),
            ],
        )
    return result


def train_and_save(experiment: Experiment, model: str, reports: str) -> TrainingResult:
    """Tune the classifier, save the best one to the ``model`` directory and publish ``reports``.

    The reports compare the best model with an unpenalised baseline:

    - ``baseline_coefficients``, and ``baseline_folds`` with the AUC of each cross-validation fold
    - ``grid_search`` with the mean AUC of each parameter combination, and ``best_parameters``
    - ``confusion_matrix``, ``metrics`` and ``roc_areas``, each by model and split
    """
    spark = experiment.examples.sparkSession
    grid = experiment.config.grid

    def tune() -> tuple[CrossValidation, LinearModel]:
        cv_results = experiment.cross_validate([UNPENALISED, *grid])
        return cv_results, experiment.fit(cv_results.only(grid).best)

    fit_tasks = [partial(experiment.fit, UNPENALISED), tune]
    baseline, (cv_results, best) = run_concurrently(spark, fit_tasks)
    search = cv_results.only(grid)
    _log.info(
        "chose %s with a mean ROC area of %s", search.best, search.mean_auc(search.best)
    )
    if not best.saw_both_classes:
        _log.warning(
            "the train rows lack a class, so the model gives every review the same score"
        )
    best.save(spark, model)

    scores = _score_models(experiment, {"baseline": baseline, "best": best})
    group_by = ["model", "split"]
    tables = {
        "baseline_coefficients": baseline.coefficient_table(spark),
        "baseline_folds": cv_results.only([UNPENALISED]).fold_table(spark),
        "grid_search": search.grid_table(spark),
        "best_parameters": best.parameter_table(spark),
        "confusion_matrix": confusion_matrix(scores, group_by),
        "metrics": classification_metrics(scores, group_by),
        "roc_areas": area_under_roc(scores, group_by, "margin"),
    }
    publish_tables(spark, reports, tables)
    return TrainingResult(
        search.best, best, scores.filter(F.col("model") == "best").drop("model")
    )


def train_per_category(
    spark: SparkSession,
    cleaned_path: str,
    models_path: str,
    reports: str,
    fraction: float = 1.0,
    config: TrainingConfig = DEFAULT_CONFIG,
) -> None:
    """Train and save an L2-penalised model per category, and publish ``category_quality``.

    Each model is saved at the path given by ``category_model_folder``. No model is saved for a
    category whose training set is missing a class.
    """

    def save_model(category: str | None, model: LinearModel) -> None:
        model.save(spark, category_model_folder(models_path, category))

    df = read_modelling_rows(spark, cleaned_path, fraction)
    metrics = fit_per_group(df, "product_category", RIDGE, config, on_model=save_model)
    publish_tables(spark, reports, {"category_quality": metrics})


def category_model_folder(models_path: str, category: str | None) -> str:
    """Return the directory of a category's model, e.g. ``<models_path>/category=Toys``."""
    return join(
        models_path, quote(category_feature_name("category", category), safe="=")
    )


def summarise_model(model: LinearModel, examples: DataFrame) -> DataFrame:
    """Return one row with the model's parameters, test confusion counts, and train and test AUC."""
    scores = materialize(
        model.score(examples).select("split", "label", "margin", "prediction")
    )
    is_train = F.col("split") == TRAIN
    is_test = F.col("split") == TEST
    n_rows = F.col("n_positive") + F.col("n_negative")
    param_keys = {
        "reg_param": "regParam",
        "elastic_net": "elasticNetParam",
        "max_iterations": "maxIter",
        "convergence_tolerance": "tol",
        "threshold": "threshold",
        "has_intercept": "fitIntercept",
        "standardised": "standardization",
    }
    return (
        area_under_roc(scores, ["split"], "margin")
        .unionByName(confusion_counts(scores.filter(is_test)), allowMissingColumns=True)
        .agg(
            *[
                F.lit(model.parameters[key]).alias(name)
                for name, key in param_keys.items()
            ],
            F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(is_train, n_rows))).alias("n_train"),
            *[F.sum(cell).alias(cell) for cell in CONFUSION_CELLS],
            F.max(F.when(is_train, F.col("auc"))).alias("train_auc"),
            F.max(F.when(is_test, F.col("auc"))).alias("test_auc"),
        )
    )


def _score_models(
    experiment: Experiment, models: Mapping[str, LinearModel]
) -> DataFrame:
    """Materialize one score per example and model so that all reports share one narrow table."""
    id_cols = [experiment.config.split.key, "label", "split"]
    margins = with_margins(experiment.examples, models)
    return with_predictions(
        materialize(margins.unpivot(id_cols, list(models), "model", "margin"))
    )
