"""Retraining job: promote a new classifier only if it outperforms the current one."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.draws import TEST, TRAIN
from starsift.ml.features import prepare_training_data
from starsift.ml.model import LinearModel, with_margins
from starsift.ml.training import (
    DEFAULT_CONFIG,
    RIDGE,
    Penalty,
    TrainingConfig,
    fit_classifier,
)
from starsift.operators.roc import area_under_roc
from starsift.plans.upsert import ReviewTable
from starsift.sources.scratch import materialize

_MARGINS = ("stored_margin", "new_margin")

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelComparison:
    """The held-out rows with their inputs and both models' margins, plus each model's AUC."""

    held_out: DataFrame
    stored_auc: float | None
    new_auc: float | None

    @property
    def promoted(self) -> bool:
        return (
            None not in (self.stored_auc, self.new_auc)
            and self.new_auc > self.stored_auc
        )


def retrain(
    reviews: DataFrame,
    feed: DataFrame,
    cleaned_path: str,
    model: str,
    penalty: Penalty = RIDGE,
    config: TrainingConfig = DEFAULT_CONFIG,
) -> ModelComparison:
    """Upsert the feed into the cleaned reviews, then train and evaluate a challenger model.

    The table at ``cleaned_path`` is created from ``reviews`` if it doesn't exist. The challenger
    replaces the champion saved at ``model`` if its held-out AUC is higher. If the training set is
    missing a class, the challenger's margins are null and it is not promoted. An interrupted run
    is safe to retry.
    """
    spark = reviews.sparkSession
    table = ReviewTable(reviews.sparkSession, cleaned_path)
    champion = LinearModel.load(spark, model)
    if not table.exists():
        table.create(reviews)
    table.merge(feed)

    df = config.split.assign(prepare_training_data(table.read()))
    challenger = fit_classifier(df.filter(F.col("split") == TRAIN), penalty, config)
    held_out = config.features.hash_text(df.filter(F.col("split") == TEST)).drop(
        "tokens"
    )
    for margin_col, classifier in zip(_MARGINS, (champion, challenger), strict=True):
        held_out = with_margins(held_out, {margin_col: classifier})
    if not challenger.saw_both_classes:
        held_out = held_out.withColumn("new_margin", F.lit(None).cast("double"))
    held_out = materialize(held_out)

    margins = held_out.unpivot("label", list(_MARGINS), "model", "margin").dropna()
    aucs = dict(
        area_under_roc(margins, ["model"], "margin").select("model", "auc").collect()
    )
    comparison = ModelComparison(held_out, *map(aucs.get, _MARGINS))
    _log.info(
        "held-out ROC area: %s in use, %s new",
        comparison.stored_auc,
        comparison.new_auc,
    )
    if comparison.promoted:
        challenger.save(spark, model)
    return comparison
