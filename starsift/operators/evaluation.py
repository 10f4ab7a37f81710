"""Confusion matrices and classification metrics.

These operators expect scored rows with a ``label`` and a ``prediction`` (each 0.0 or 1.0) and a
``probability``. ``group_by`` lists the columns that identify a model or segment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import binary_label, predicted_label
from starsift.functions.text import strip_non_ascii
from starsift.operators.ordering import top_n_per_group
from starsift.sources.scratch import materialize
from starsift.sources.tables import broadcast_if_small

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def get_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Keep rated rows with a probability in [0, 1], and add ``label`` and ``prediction``."""
    rating = F.col("star_rating")
    probability = F.col("probability")
    return score_log.filter(
        rating.isNotNull() & probability.between(0.0, 1.0)
    ).withColumns(
        {"label": binary_label(rating), "prediction": predicted_label(probability)}
    )


def confusion_matrix(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``pred_0`` and ``pred_1`` counts for each observed label. Empty cells are 0."""
    return df.groupBy(*group_by, F.col("label").cast("int").alias("label")).agg(
        *[
            F.count_if(F.col("prediction") == value).alias(f"pred_{value}")
            for value in (0, 1)
        ]
    )


def confusion_counts(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Supports streaming DataFrames."""
    return df.groupBy(*group_by).agg(
        *[
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in CONFUSION_CELLS.items()
        ]
    )


def accuracy() -> Column:
    """Return the fraction of correct predictions, using the columns from ``confusion_counts``."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    return F.try_divide(tp + tn, tn + fp + fn + tp)


def classification_metrics(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts, accuracy, and the positive class's precision, recall and F1.

    A metric is null if its denominator is 0.
    """
    _, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    precision = F.try_divide(tp, tp + fp)
    recall = F.try_divide(tp, tp + fn)
    return confusion_counts(df, group_by).withColumns(
        {
            "accuracy": accuracy(),
            "precision": precision,
            "recall": recall,
            "f1_score": F.try_divide(2 * precision * recall, precision + recall),
        }
    )


def calibration_curve(
    df: DataFrame, group_by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean probability and the fraction of positives per group and probability bin.

    Each row also includes its group's Brier score and expected calibration error
    (``calibration_error``): the mean absolute difference between the mean probability and the
    fraction of positives, weighted by bin size.
    """
    probability = F.col("probability")
    n_rows = F.col("n_rows")
    bin_index = (
        F.least(F.floor(probability * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("bin")
    )
    binned_df = df.groupBy(*group_by, bin_index).agg(
        F.count("*").alias("n_rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg("label").alias("positive_share"),
        F.avg((probability - F.col("label")) ** 2).alias("brier_score"),
    )
    group_window = Window.partitionBy(*group_by)

    def weighted_avg(value: Column) -> Column:
        return F.sum(n_rows * value).over(group_window) / F.sum(n_rows).over(
            group_window
        )

    gap = F.abs(F.col("mean_probability") - F.col("positive_share"))
    return binned_df.withColumns(
        {
            "brier_score": weighted_avg(F.col("brier_score")),
            "calibration_error": weighted_avg(gap),
        }
    )


def get_worst_predictions(
    scored_df: DataFrame, reviews: DataFrame, group_by: Sequence[str], count: int = 20
) -> DataFrame:
    """Return the reviews with the largest absolute error per group, with their cleaned text.

    If a review has multiple bodies, the lexicographically smallest cleaned body is used.
    """
    errors = scored_df.groupBy(*group_by, "review_id").agg(
        F.max(F.abs(F.col("label") - F.col("probability"))).alias("error")
    )
    # Materialize so the size is known and a broadcast join can avoid shuffling the reviews.
    worst_df = materialize(
        top_n_per_group(errors, group_by, [F.desc("error"), "review_id"], count)
    )
    text_df = (
        reviews.join(broadcast_if_small(worst_df), "review_id", "left_semi")
        .groupBy("review_id")
        .agg(F.min(strip_non_ascii(F.col("review_body"))).alias("clean_review_body"))
    )
    return worst_df.join(text_df, "review_id", "left").select(
        *group_by, "position", "review_id", "error", "clean_review_body"
    )
