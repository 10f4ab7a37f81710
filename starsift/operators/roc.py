"""Ranking metrics for binary classifiers: ROC AUC, ROC curves and the best F1 threshold.

The operators take rows with a ``label`` of 0.0 or 1.0 and a score. Equal scores are pre-aggregated
before any shuffle, and no step needs all of a model's scores in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import THRESHOLD
from starsift.operators.distribution import aggregate_in_lanes, sketched_quantiles
from starsift.operators.ordering import (
    SLICE_COLUMN,
    repartition_by_slice,
    with_running_totals,
    assign_range_slices,
    top_n_per_group,
)
from starsift.sources.scratch import materialize
from starsift.sources.tables import broadcast_if_small

# ROC curves use probability steps of 0.001.
ROC_STEPS = 1_000
_MAX_SKETCH_SIZE = 65_535


def area_under_roc(
    scored: DataFrame, group_by: Sequence[str] = (), score: str = "probability"
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group.

    AUC is the fraction of (positive, negative) pairs that are concordant, with ties counted as
    half. It is computed from counts without generating the pairs, and is null if a class is empty.
    """
    return _exact_auc(_class_counts(scored, group_by, F.col(score)), group_by)


def segment_metrics(scored: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute row count, positive share, accuracy and exact AUC per group in a single scan."""
    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    counts = _class_counts(scored, group_by, F.col("probability")).withColumn(
        "n_right", F.when(F.col("score") > THRESHOLD, positives).otherwise(negatives)
    )
    n_rows = positives + negatives
    return _exact_auc(counts, group_by, also_sum=["n_right"]).select(
        *group_by,
        n_rows.alias("n_rows"),
        F.try_divide(positives, n_rows).alias("positive_share"),
        F.try_divide("n_right", n_rows).alias("accuracy"),
        "auc",
    )


def binned_area_under_roc(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    score: str = "probability",
    bins: int = 1_000,
) -> DataFrame:
    """Approximate ``area_under_roc`` to within about ``1 / bins`` without shuffling the scores.

    Bin edges are quantiles of each group's scores, so bins are narrow where scores are dense.
    A score that equals an edge gets its own bin, which separates heavily tied scores from
    neighbouring values.
    """
    n_edges = max((bins - 1) // 2, 1)
    quantile_levels = [edge / (n_edges + 1) for edge in range(1, n_edges + 1)]
    quantiles = sketched_quantiles(
        F.col(score), quantile_levels, min(8 * bins, _MAX_SKETCH_SIZE)
    )
    edges = aggregate_in_lanes(scored, group_by, {"edges": quantiles})
    edges = edges.withColumn("edges", F.array_distinct("edges"))
    if group_by:
        keyed = scored.withColumn("group", F.struct(*group_by))
        edges = materialize(edges.select(F.struct(*group_by).alias("group"), "edges"))
        df = keyed.join(broadcast_if_small(edges), "group")
    else:
        df = scored.withColumn("edges", edges.scalar())

    # Binary search for the number of edges below the score, using one projection per iteration.
    n_below, value = F.col("below"), F.col(score)
    df = df.withColumn("below", F.lit(0))
    for power in reversed(range(n_edges.bit_length())):
        candidate = n_below + 2**power
        df = df.withColumn(
            "below",
            F.when(F.get("edges", candidate - 1) < value, candidate).otherwise(n_below),
        )
    bin_number = 2 * n_below + F.get("edges", n_below).eqNullSafe(value).cast("int")
    counts = _class_counts(df, group_by, bin_number)
    return _with_auc(_merge_ranges(_with_tied_pairs(counts), group_by, "score"))


def roc_curve(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``(step, fpr, tpr)`` for each observed probability, rounded to the nearest 0.001.

    Each rate is the fraction of its class at or above that step, or null if the class is empty.
    Step 1001 closes the curve at (0, 0).
    """
    step = F.floor(F.col("probability") * ROC_STEPS + 0.5).cast("int")
    points = _roc_rates(_class_counts(scored, group_by, step), group_by)

    # Emit the origin together with each group's highest step to avoid a second scan.
    point = F.struct("step", "fpr", "tpr")
    origin = F.struct(
        F.lit(ROC_STEPS + 1).alias("step"),
        *[(F.col(rate) * 0).alias(rate) for rate in ("fpr", "tpr")],
    )
    is_max_step = F.col("step") == F.max("step").over(Window.partitionBy(*group_by))
    point_array = F.when(is_max_step, F.array(origin, point)).otherwise(F.array(point))
    return points.withColumn("closed", point_array).select(
        *group_by, F.inline("closed")
    )


def roc_grid(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(step, fpr, tpr, n_rows, auc)`` at threshold ``step / 1000`` for steps 0 to 1001.

    ``groups`` lists the expected groups, so that a group with no rows still gets every step.
    ``auc`` is computed from the group's points with the trapezoidal rule.
    """
    group_by = groups.columns
    probability = F.col("probability")
    nearest_step = F.round(probability * ROC_STEPS).cast("int")
    step = nearest_step - (probability < nearest_step / ROC_STEPS).cast("int")
    steps = groups.withColumn(
        "score", F.explode(F.sequence(F.lit(0), F.lit(ROC_STEPS + 1)))
    )
    points = _roc_rates(
        _fill_missing_steps(_class_counts(scored, group_by, step), steps), group_by
    )

    group_window = Window.partitionBy(*group_by)
    fpr, tpr = F.col("fpr"), F.col("tpr")
    next_fpr, next_tpr = (
        F.lead(rate).over(group_window.orderBy("step")) for rate in (fpr, tpr)
    )
    trapezoids = points.withColumn("strip", (fpr - next_fpr) * (tpr + next_tpr) / 2)
    return trapezoids.select(
        *group_by,
        "step",
        "fpr",
        "tpr",
        "n_rows",
        F.sum("strip").over(group_window).alias("auc"),
    )


def best_f1_threshold(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Find the inclusive probability threshold that maximises F1 for each group with positives.

    Every distinct probability is evaluated. Ties are broken by the highest threshold.
    """
    counts = _class_counts(scored, group_by, F.col("probability"))
    totals = with_running_totals(
        counts, group_by, [F.desc("score")], ["n_positive", "n_negative"]
    )
    tp = F.col("n_positive_through")
    fp = F.col("n_negative_through")
    fn = F.col("n_positive_total") - tp
    candidates = totals.filter(F.col("n_positive_total") > 0).select(
        *group_by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        (2 * tp / (2 * tp + fp + fn)).alias("f1_score"),
    )
    best = top_n_per_group(
        candidates, group_by, [F.desc("f1_score"), F.desc("threshold")], 1
    )
    return best.drop("position")


def _class_counts(
    scored: DataFrame, group_by: Sequence[str], score: Column
) -> DataFrame:
    return scored.groupBy(*group_by, score.alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_if(F.col("label") == 0).alias("n_negative"),
    )


def _exact_auc(
    counts: DataFrame, group_by: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute AUC in two stages: aggregate range slices in parallel, then merge them per group."""
    scores = _with_tied_pairs(
        repartition_by_slice(assign_range_slices(counts, group_by, ["score"]))
    )
    slices = _merge_ranges(scores, [*group_by, SLICE_COLUMN], "score", also_sum)
    return _with_auc(_merge_ranges(slices, group_by, SLICE_COLUMN, also_sum))


def _with_tied_pairs(counts: DataFrame) -> DataFrame:
    # Count pairs as doubles: a few billion rows per class would overflow a long.
    tied_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return counts.withColumn("right_pairs", tied_pairs / 2)


def _merge_ranges(
    ranges: DataFrame, keys: Sequence[str], order_by: str, also_sum: Sequence[str] = ()
) -> DataFrame:
    """Merge adjacent score ranges. A range's positives outrank all negatives in lower ranges."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_pairs = F.col("n_positive").cast("double") * F.zeroifnull(
        F.sum("n_negative").over(window)
    )
    sum_cols = ["n_positive", "n_negative", "right_pairs", *also_sum]
    return (
        ranges.withColumn("right_pairs", F.col("right_pairs") + cross_pairs)
        .groupBy(*keys)
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols])
    )


def _with_auc(merged: DataFrame) -> DataFrame:
    total_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return merged.withColumn("auc", F.try_divide("right_pairs", total_pairs)).drop(
        "right_pairs"
    )


def _fill_missing_steps(counts: DataFrame, steps: DataFrame) -> DataFrame:
    """Add zero counts for the ``(group, score)`` rows of ``steps`` missing from ``counts``."""
    return (
        counts.unionByName(steps, allowMissingColumns=True)
        .groupBy(*steps.columns)
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_positive", "n_negative")
            ]
        )
    )


def _roc_rates(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute FPR and TPR from per-step counts. Each window partition has at most 1,002 rows."""
    group_window = Window.partitionBy(*group_by)
    running_window = group_window.orderBy(F.desc("score"))

    def cumulative_rate(name: str) -> Column:
        return F.try_divide(
            F.sum(name).over(running_window), F.sum(name).over(group_window)
        )

    return counts.select(
        *group_by,
        F.col("score").alias("step"),
        cumulative_rate("n_negative").alias("fpr"),
        cumulative_rate("n_positive").alias("tpr"),
        F.sum(F.col("n_positive") + F.col("n_negative"))
        .over(group_window)
        .alias("n_rows"),
    )
