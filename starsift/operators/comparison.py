"""Compare classifiers on their shared rows using DeLong's method for paired ROC AUCs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.labels import predicted_label
from starsift.operators.ordering import with_running_totals
from starsift.sources.scratch import materialize, temporary_table

_MODEL_PAIR_COLUMNS = ("model_a", "model_b")


def compare_models(df: DataFrame, model: str, key: str) -> DataFrame:
    """Compare every pair of models on the rows that both have scored.

    Returns the number of rows that only one model predicts correctly, for each of the two, along
    with both AUCs and the standard error of their difference.

    ``df`` must have at most one row per model and key, with a ``label`` and a ``probability``.
    Rows are joined on both key and label. The AUCs are null unless both classes are present, and
    the standard error is null unless each class has at least two rows.

    A row's *placement value* is the fraction of the opposite class that a model ranks correctly
    relative to it. These are computed from running totals over the distinct scores, which avoids
    a cross join of positive and negative rows.
    """
    df_a, df_b = (
        df.select(key, "label", model, "probability").toDF(
            key, "label", f"model_{side}", side
        )
        for side in "ab"
    )
    pairs = df_a.join(df_b, [key, "label"]).filter("model_a < model_b").drop(key)
    with temporary_table(pairs) as paired_df, temporary_table(
        _compute_placement_values(paired_df)
    ) as placements:
        for side in "ab":
            side_df = placements.filter(F.col("side") == side).drop("side")
            side_df = side_df.withColumnsRenamed(
                {"score": side, "placement": f"placement_{side}"}
            )
            paired_df = paired_df.join(side_df, [*_MODEL_PAIR_COLUMNS, side])
        return materialize(
            paired_df.groupBy(*_MODEL_PAIR_COLUMNS).agg(*_comparison_aggregates())
        )


def _compute_placement_values(paired_df: DataFrame) -> DataFrame:
    """Return a ``[negative, positive]`` placement value array per model pair, side and score."""
    group_by = [*_MODEL_PAIR_COLUMNS, "side"]
    classes = {"negatives": 0, "positives": 1}
    counts = (
        paired_df.unpivot([*_MODEL_PAIR_COLUMNS, "label"], ["a", "b"], "side", "score")
        .groupBy(*group_by, "score")
        .agg(
            *[
                F.count_if(F.col("label") == label).alias(name)
                for name, label in classes.items()
            ]
        )
    )

    def midrank_cdf(name: str) -> Column:
        return F.try_divide(
            F.col(f"{name}_through") - F.col(name) / 2, F.col(f"{name}_total")
        )

    placement = F.array(1 - midrank_cdf("positives"), midrank_cdf("negatives")).alias(
        "placement"
    )
    cumulative_counts = with_running_totals(counts, group_by, ["score"], list(classes))
    return cumulative_counts.select(*group_by, "score", placement)


def _comparison_aggregates() -> list[Column]:
    label = F.col("label")
    a, b = (F.get(f"placement_{side}", label.cast("int")) for side in "ab")
    a_correct, b_correct = (predicted_label(F.col(side)) == label for side in "ab")
    variances = (
        F.try_divide(
            F.var_samp(F.when(label == class_id, a - b)), F.count_if(label == class_id)
        )
        for class_id in (0, 1)
    )
    return [
        F.count("*").alias("n_shared"),
        F.count_if(a_correct & ~b_correct).alias("only_a_right"),
        F.count_if(b_correct & ~a_correct).alias("only_b_right"),
        F.avg(F.when(label == 1, a)).alias("auc_a"),
        F.avg(F.when(label == 1, b)).alias("auc_b"),
        F.sqrt(sum(variances)).alias("difference_se"),
    ]
