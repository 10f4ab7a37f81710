"""Training, tuning and evaluating the classifier that predicts ratings of four stars or more.

Unless stated otherwise, usable reviews are split 70/30 into train and test sets by review id, and
feature transformations are fitted only on the model's training rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.draws import TRAIN
from starsift.ml.experiment import Experiment
from starsift.ml.model import LinearModel
from starsift.ml.per_group import fit_per_group
from starsift.ml.training import PENALTY_GRID, RIDGE, UNPENALISED, fit_classifier
from starsift.operators.evaluation import classification_metrics
from starsift.operators.sampling import SplitConfig
from starsift.plans.promotion import retrain
from starsift.plans.reporting import report_model
from starsift.plans.training import summarise_model, train_from_cleaned
from starsift.queries.inputs import read_labelled_reviews, write_cleaned_reviews
from starsift.session import run_concurrently
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_published, read_table
from starsift.sources.zones import Zones


def fit_baseline_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unpenalised classifier and score the train and test sets."""
    columns = "review_id", "label", "split", "margin", "probability", "prediction"
    with Experiment(read_labelled_reviews(spark, data_dir)) as experiment:
        return materialize(
            experiment.fit(UNPENALISED).score(experiment.examples).select(*columns)
        )


def baseline_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpenalised classifier's intercept and coefficients by feature name."""
    return fit_classifier(
        _read_train_rows(spark, data_dir), UNPENALISED
    ).coefficient_table(spark)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the unpenalised classifier per split. A train/test gap indicates overfitting."""
    return classification_metrics(fit_baseline_classifier(spark, data_dir), ["split"])


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the L2-penalised classifier on all usable reviews and return coefficients by feature."""
    return fit_classifier(
        read_labelled_reviews(spark, data_dir), RIDGE
    ).coefficient_table(spark)


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unpenalised classifier's ROC AUC per fold, and on the test set after a refit."""
    with Experiment(read_labelled_reviews(spark, data_dir)) as experiment:
        cv_result, test_auc, n_test = run_concurrently(
            spark,
            [
                partial(experiment.cross_validate, [UNPENALISED]),
                lambda: experiment.test_auc(experiment.fit(UNPENALISED)),
                experiment.test_rows.count,
            ],
        )
    return cv_result.fold_table(spark).select(
        "fold",
        "n_rows",
        "auc",
        "mean_auc",
        F.lit(n_test).cast("long").alias("n_test"),
        F.lit(test_auc).cast("double").alias("test_auc"),
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated ROC AUC of eight penalty settings, flagging the best one."""
    with Experiment(_read_train_rows(spark, data_dir)) as experiment:
        return experiment.cross_validate(PENALTY_GRID).grid_table(spark)


def best_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the tuned classifier in one row: parameters, test confusion matrix and ROC AUCs."""
    with Experiment(read_labelled_reviews(spark, data_dir)) as experiment:
        return summarise_model(experiment.tune(), experiment.examples)


def classifier_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one L2-penalised classifier per category and return each model's test ROC AUC."""
    return fit_per_group(
        read_labelled_reviews(spark, data_dir), "product_category", RIDGE
    )


def sampled_versus_full_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test ROC AUC when fitting on 10% and 100% of the training set."""
    with Experiment(read_labelled_reviews(spark, data_dir)) as experiment:
        return experiment.learning_curve([10, 100], RIDGE)


def train_tune_and_save(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run the full training job and return the best model's score for every usable review."""
    zones = write_cleaned_reviews(spark, data_dir, root)
    report_path = zones.report("training")
    result = train_from_cleaned(
        spark, zones.cleaned, zones.features, zones.model, report_path
    )
    return result.scores.select(
        "review_id",
        "label",
        "split",
        F.lit(result.penalty.reg_param).alias("reg_param"),
        F.lit(result.penalty.elastic_net).alias("elastic_net"),
        "probability",
        "prediction",
    )


def report_model_quality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the L2-penalised classifier's report and return its ROC curves."""
    report_path = Zones.under(spark, root).report("model")
    with Experiment(read_labelled_reviews(spark, data_dir)) as experiment:
        report_model(experiment.fit(RIDGE), experiment.examples, report_path)
    return read_published(spark, report_path, "roc_curves")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the feed into the reviews, retrain, and promote the new model if it performs better.

    Returns one row per test review. ``probability`` comes from whichever model is active afterwards.
    """
    zones = Zones.under(spark, root)
    LinearModel.from_table(read_table(spark, data_dir, "saved_model")).save(
        spark, zones.model
    )
    reviews, feed = (
        read_table(spark, data_dir, name) for name in ("reviews", "review_feed")
    )
    result = retrain(reviews, feed, zones.cleaned, zones.model)
    active_model = LinearModel.load(spark, zones.model)
    return active_model.score(result.held_out).select(
        "review_id",
        "label",
        "stored_margin",
        "new_margin",
        F.lit(result.stored_auc).cast("double").alias("stored_auc"),
        F.lit(result.new_auc).cast("double").alias("new_auc"),
        F.lit(result.promoted).alias("promoted"),
        "probability",
    )


def _read_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the training split, to avoid hashing test rows in queries that don't use them."""
    return (
        SplitConfig()
        .assign(read_labelled_reviews(spark, data_dir))
        .filter(F.col("split") == TRAIN)
    )
