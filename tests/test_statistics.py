"""Tests for profiles, correlations, confusion metrics and trends against hand-computed or NumPy results."""

import math

import numpy as np
import pytest

from starsift.operators import evaluation
from starsift.operators.correlation import correlation_matrix, encoded_correlation
from starsift.operators.sampling import SplitConfig, sample_rows
from starsift.operators.trend import logistic_trend, prediction_trend
from starsift.queries import reporting, sql
from starsift.sources.tables import create_local_dataframe
from tests.comparison import physical_plan, run_sql


def make_confusion_df(spark, tn, fp, fn, tp):
    rows = [(0.0, 0.0)] * tn + [(0.0, 1.0)] * fp + [(1.0, 0.0)] * fn + [(1.0, 1.0)] * tp
    return create_local_dataframe(spark, rows, "label double, prediction double")


def test_metrics_and_trend_for_known_confusion_matrix(spark):
    scored_df = make_confusion_df(spark, tn=30, fp=10, fn=5, tp=55)
    metrics = evaluation.classification_metrics(scored_df).first()
    assert metrics == pytest.approx((30, 10, 5, 55, 0.85, 55 / 65, 55 / 60, 0.88))
    trend = prediction_trend(scored_df).first()
    assert (trend.intercept, trend.slope) == pytest.approx(
        (math.log(1 / 3), math.log(33))
    )
    assert trend[:5] == pytest.approx(
        tuple(logistic_trend(scored_df, "label", "prediction").first())
    )


def test_never_predicted_class_produces_zeros_and_nulls(spark):
    scored_df = make_confusion_df(spark, tn=3, fp=0, fn=2, tp=0)
    assert sorted(evaluation.confusion_matrix(scored_df).collect()) == [
        (0, 3, 0),
        (1, 2, 0),
    ]
    assert evaluation.classification_metrics(scored_df).first()[4:] == (
        0.6,
        None,
        0.0,
        None,
    )
    assert prediction_trend(scored_df).first() == (5, *[None] * 6)


def assert_is_maximum_likelihood(trend, x, y):
    design = np.column_stack([np.ones(len(x)), x])
    probability = np.exp(-np.logaddexp(0, -(trend.intercept + trend.slope * x)))
    covariance = np.linalg.inv((design.T * (probability * (1 - probability))) @ design)
    std_errors = np.sqrt(np.diag(covariance))
    assert trend.n_rows == len(x)
    assert np.all(np.abs(covariance @ design.T @ (y - probability)) < 1e-7 * std_errors)
    assert (trend.intercept_se, trend.slope_se) == pytest.approx(
        tuple(std_errors), rel=1e-7
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_length_trend_maximises_likelihood(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    x, y = np.array(
        run_sql(
            data_dir, f"SELECT {sql.WORD_COUNT}, {sql.LABEL} FROM {sql.USABLE_REVIEWS}"
        )
    ).T
    assert_is_maximum_likelihood(reporting.length_trend(spark, data_dir).first(), x, y)


def test_trend_converges_for_nearly_separable_classes(spark):
    x = np.array([*range(1, 41), 1_000_000], dtype=float)
    y = np.array([0] * 19 + [1, 0] + [1] * 20, dtype=float)
    df = create_local_dataframe(spark, zip(x, y, strict=True), "x double, y double")
    assert_is_maximum_likelihood(logistic_trend(df, "x", "y").first(), x, y)


@pytest.mark.parametrize(
    "points",
    [
        [],
        [(1, 1), (2, 1)],
        [(3, 0), (3, 1)],
        [(1, 0), (2, 0), (2, 1), (3, 1)],
        [(1, 1), (2, 0)],
    ],
    ids=["no rows", "one class", "constant", "touching", "separated"],
)
def test_trend_is_null_without_unique_finite_mle(spark, points):
    trend_df = logistic_trend(
        create_local_dataframe(spark, points, "x int, y int"), "x", "y"
    )
    assert trend_df.collect() == [(len(points), None, None, None, None)]


def test_correlations_use_complete_rows_and_are_null_for_constants(spark):
    complete_rows = [(1.0, 7.0, 0.1), (2.0, 3.0, 0.1), (4.0, 2.0, 0.1)] * 7
    rows = [*complete_rows, (None, 99.0, 5.0), (99.0, math.nan, 5.0)]
    df = create_local_dataframe(
        spark, rows, "a double, b double, flat double"
    ).repartition(5)
    matrix = {row[:2]: row.corr for row in correlation_matrix(df, df.columns).collect()}
    expected = np.corrcoef(np.array(complete_rows)[:, :2].T)[0, 1]
    assert matrix["a", "b"] == matrix["b", "a"] == pytest.approx(expected)
    assert (matrix["a", "a"], matrix["a", "flat"], matrix["flat", "flat"]) == (
        1.0,
        None,
        None,
    )


def test_encoded_correlations_match_one_hot_encoding(spark):
    rows = [("x", "same", 1), ("x", "same", None), ("", "same", 5), (None, "same", 2)]
    df = create_local_dataframe(spark, rows, "c string, d string, n int")
    matrix = {
        row[:2]: row.corr
        for row in encoded_correlation(df, ["c", "d"], ["n"]).collect()
    }
    features = {
        "c=x": [1, 1, 0, 0],
        "c=": [0, 0, 1, 0],
        "c:unknown": [0, 0, 0, 1],
        "n": [1, 0, 5, 2],
    }
    feature_names = [*features, "d=same", "d:unknown"]
    expected = {
        (a, b): (
            np.corrcoef(features[a], features[b])[0, 1]
            if a in features and b in features
            else None
        )
        for a in feature_names
        for b in feature_names
    }
    assert matrix == pytest.approx(expected)


@pytest.mark.parametrize("offset", [10**8, 2 * 10**9])
def test_encoded_correlations_are_numerically_stable_for_large_values(spark, offset):
    rng = np.random.default_rng(0)
    flags = rng.integers(0, 2, 5_000)
    a_values = flags + rng.integers(0, 2, 5_000)
    b_values = a_values + rng.integers(0, 3, 5_000)
    rows = zip(
        map(str, flags),
        (offset + a_values).tolist(),
        (offset + b_values).tolist(),
        strict=True,
    )
    df = create_local_dataframe(spark, rows, "c string, a int, b int").repartition(5)
    matrix = {
        row[:2]: row.corr
        for row in encoded_correlation(df, ["c"], ["a", "b"]).collect()
    }
    actual = [[matrix[a, b] for b in ("c=1", "a", "b")] for a in ("c=1", "a", "b")]
    assert actual == pytest.approx(np.corrcoef([flags, a_values, b_values]), abs=1e-6)


def test_yearly_volume_is_sorted_and_pushes_down_filters(spark, sample_dir):
    volume_df = reporting.reviews_per_year(spark, sample_dir)
    years = [row.review_year for row in volume_df.collect()]
    assert years == sorted(years)
    plan = physical_plan(volume_df)
    assert "GreaterThanOrEqual(review_date,2000-01-01)" in plan
    assert "IsNotNull(star_rating)" in plan
    assert "struct<star_rating:int,review_body:string,review_date:string>" in plan


def test_keyed_sampling_and_splits_are_independent_of_partitioning_and_other_rows(
    spark,
):
    small_df, large_df = (
        spark.range(size).toDF("review_id") for size in (1_000, 2_000)
    )
    small_sample = set(
        SplitConfig().assign(sample_rows(small_df, 0.3, key="review_id")).collect()
    )
    large_sample = set(
        SplitConfig()
        .assign(sample_rows(large_df.repartition(5), 0.3, key="review_id"))
        .collect()
    )
    assert small_sample == {row for row in large_sample if row.review_id < 1_000}
    assignments = {(row.split, row.fold) for row in small_sample}
    assert assignments == {("train", 0), ("train", 1), ("train", 2), ("test", None)}


def test_rejects_invalid_sampling_and_split_parameters(spark):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(spark.range(1), 10)
    with pytest.raises(ValueError, match="train_share"):
        SplitConfig(train_share=70)
    with pytest.raises(ValueError, match="folds"):
        SplitConfig(folds=1)
