"""Tests for order-dependent operators on groups that span multiple partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsift.ml.categories import build_category_index
from starsift.ml.features import FeatureSpec, fit_categories
from starsift.operators import roc
from starsift.operators.ordering import (
    SLICE_COLUMN,
    with_running_totals,
    assign_range_slices,
    top_n_per_group,
)
from starsift.sources.tables import create_local_dataframe
from tests.brute_force import pairwise_auc
from tests.comparison import physical_plan

pytestmark = pytest.mark.usefixtures("many_slices")


def make_scored_df(spark, groups):
    rows = [
        (name, float(label), float(score))
        for name, (labels, scores) in groups.items()
        for label, score in zip(labels, scores, strict=True)
    ]
    return create_local_dataframe(
        spark, rows, "model string, label double, probability double"
    )


def make_noisy_scores(
    size, transform=lambda margin: 1 / (1 + np.exp(-margin)), positive_share=0.7
):
    rng = np.random.default_rng(size)
    labels = rng.random(size) < positive_share
    return labels, transform(rng.normal(labels, 1))


@pytest.fixture
def groups():
    labels, scores = make_noisy_scores(300)
    return {
        "hot": make_noisy_scores(2_000),
        None: (labels, scores.round(1)),
        "constant": (labels, np.full(300, 0.5)),
        "one class": ([1, 1], [0.2, 0.9]),
    }


def test_skewed_group_is_split_into_balanced_slices(spark):
    df = spark.range(8_000).withColumn("group", F.when(F.col("id") >= 100, "hot"))
    slice_sizes = (
        assign_range_slices(df, ["group"], ["id"])
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(row["count"] for row in slice_sizes) < 8_000 / 4


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_totals_accumulate_across_slices(spark, group_by):
    df = spark.range(500).select(
        "id", F.when(F.col("id") % 5 > 0, "hot").alias("group")
    )
    df = df.withColumn("amount", F.col("id") * 7 % 11)
    totals = with_running_totals(df, group_by, [F.desc("id")], ["amount"]).collect()
    assert len(totals) == 500
    for row in totals:
        group_rows = [
            other for other in totals if not group_by or other.group == row.group
        ]
        assert row.amount_through == sum(
            other.amount for other in group_rows if other.id >= row.id
        )
        assert row.amount_total == sum(other.amount for other in group_rows)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1_000).withColumn("group", F.col("id") < 990)
    top_df = top_n_per_group(df, ["group"], [F.desc("id")], 2)
    assert sorted(row.id for row in top_df.collect()) == [988, 989, 998, 999]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_high_cardinality_category_index_matches_fit_categories(spark):
    df = spark.range(3_000).select(
        F.pmod(F.xxhash64("id"), F.lit(700)).cast("string").alias("c")
    )
    category_index = sorted(
        (row[1], row[2]) for row in build_category_index(df, ["c"]).collect()
    )
    categories = fit_categories(df, FeatureSpec(categorical=("c",)))
    assert category_index == list(enumerate([*categories["c"], None]))


def test_exact_auc_matches_pairwise_auc(spark, groups):
    auc_rows = roc.area_under_roc(make_scored_df(spark, groups), ["model"]).collect()
    expected = {name: pairwise_auc(*group) for name, group in groups.items()}
    assert {row.model: row.auc for row in auc_rows} == pytest.approx(
        expected, abs=1e-12
    )


def test_auc_without_grouping_columns(spark, groups):
    scored_df = make_scored_df(spark, {"hot": groups["hot"]})
    expected = pairwise_auc(*groups["hot"])
    assert roc.area_under_roc(scored_df).first().auc == pytest.approx(
        expected, abs=1e-12
    )
    assert roc.binned_area_under_roc(scored_df).first().auc == pytest.approx(
        expected, abs=0.002
    )
    assert roc.area_under_roc(scored_df.limit(0)).collect() == [(0, 0, None)]


def test_binned_auc_adapts_to_skewed_score_distributions(spark):
    groups = {
        "near one": make_noisy_scores(4_000, lambda margin: 1 - np.exp(-20 - margin)),
        "near zero": make_noisy_scores(4_001, lambda margin: np.exp(margin - 200)),
        "narrow": make_noisy_scores(4_002, lambda margin: 0.73 + margin * 1e-10),
        "half tied": make_noisy_scores(
            4_003, lambda margin: np.clip(margin, -9, 0.5) / 20 + 0.5
        ),
        "rare class": make_noisy_scores(4_004, positive_share=0.002),
    }
    auc_rows = roc.binned_area_under_roc(
        make_scored_df(spark, groups), ["model"]
    ).collect()
    expected = {name: pairwise_auc(*group) for name, group in groups.items()}
    assert {row.model: row.auc for row in auc_rows} == pytest.approx(
        expected, abs=0.002
    )


def test_best_threshold_maximises_f1(spark, groups):
    best_thresholds = roc.best_f1_threshold(
        make_scored_df(spark, groups), ["model"]
    ).collect()
    assert len(best_thresholds) == len(groups)
    for row in best_thresholds:
        labels, scores = map(np.asarray, groups[row.model])
        candidates = [
            (
                2
                * labels[scores >= threshold].sum()
                / ((scores >= threshold).sum() + labels.sum()),
                threshold,
            )
            for threshold in scores
        ]
        assert (row.f1_score, row.threshold) == max(candidates)


def test_roc_grid_thresholds_are_inclusive_lower_bounds(spark):
    thresholds = np.arange(1_002) / 1_000
    boundaries = thresholds[1:-1]
    labels = np.repeat([1, 0], len(boundaries))
    scores = np.append(boundaries, np.nextafter(boundaries, 0))
    models_df = create_local_dataframe(spark, [("a",), ("absent",)], "model string")
    grid = (
        roc.roc_grid(make_scored_df(spark, {"a": (labels, scores)}), models_df)
        .sort("step")
        .collect()
    )
    points = [row for row in grid if row.model == "a"]
    for rate, label in (("fpr", 0), ("tpr", 1)):
        expected = [
            np.mean(scores[labels == label] >= threshold) for threshold in thresholds
        ]
        assert [point[rate] for point in points] == expected
    steps = np.searchsorted(thresholds, scores, side="right")
    assert points[0].auc == pytest.approx(pairwise_auc(labels, steps))
    assert [row[2:] for row in grid if row.model == "absent"] == [
        (None, None, 0, None)
    ] * 1_002
