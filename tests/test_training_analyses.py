"""Test row counts and held-out accuracy of the training analyses on the sample tables."""

import numpy as np
import pytest

from starsift.ml.model import LinearModel
from starsift.queries import features, preparation, scoring, training
from starsift.sources.tables import read_published, read_table
from starsift.sources.zones import Zones
from tests.brute_force import newton_fit, pairwise_auc, ridge_objective
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def split_rows(sample_dir):
    return run_sql(sample_dir, preparation.SPLIT_TRAIN_TEST_SQL)


@pytest.fixture(scope="module")
def sizes(split_rows):
    n_train = sum(split == "train" for _, _, split in split_rows)
    return {"train": n_train, "test": len(split_rows) - n_train}


def held_out_auc(rows):
    test_rows = [row for row in rows if row.split == "test"]
    return pairwise_auc(
        [row.label for row in test_rows], [row.probability for row in test_rows]
    )


def test_baseline_is_calibrated_and_generalises(spark, sample_dir, split_rows):
    rows = training.fit_baseline_classifier(spark, sample_dir).collect()
    assert_same_rows([row[:3] for row in rows], split_rows)
    errors = [row.probability - row.label for row in rows if row.split == "train"]
    assert abs(np.mean(errors)) < 0.01
    assert held_out_auc(rows) >= 0.75


def test_baseline_coefficients_map_to_feature_names(spark, awkward_dir):
    rows = training.baseline_coefficients(spark, awkward_dir).collect()
    assert [row.slot for row in rows] == list(range(-1, len(rows) - 1))
    assert (rows[0].name, rows[1].name) == ("intercept", "product_category=Kitchen")
    weights = {row.name: row.weight for row in rows}
    great_bucket = "bucket_7918"
    poor_bucket = "bucket_3815"
    assert weights[great_bucket] > 0 > weights[poor_bucket]


def test_baseline_metrics_cover_both_splits(spark, awkward_dir):
    query = f"SELECT split, count(*) FROM ({preparation.SPLIT_TRAIN_TEST_SQL}) GROUP BY split"
    rows = training.baseline_metrics(spark, awkward_dir).collect()
    assert {row.split: sum(row[1:5]) for row in rows} == dict(
        run_sql(awkward_dir, query)
    )
    assert all(row.accuracy > 0.75 for row in rows)


def test_ridge_coefficients_minimise_objective_on_feature_table(spark, awkward_dir):
    query = features.BUILD_FEATURE_TABLE_SQL.replace(
        "SELECT review_id,", "SELECT row_id,"
    )
    row_ids, labels, feature_indices, values = np.array(run_sql(awkward_dir, query)).T
    coefficients = training.ridge_coefficients(spark, awkward_dir).collect()
    intercept, *weights = (row.weight for row in coefficients)
    x = np.zeros((int(row_ids.max()), len(weights)))
    y = np.zeros(int(row_ids.max()))
    x[row_ids.astype(int) - 1, feature_indices.astype(int)] = values
    y[row_ids.astype(int) - 1] = labels
    min_loss = ridge_objective(x, y, *newton_fit(x, y, 0.4), 0.4)
    assert ridge_objective(x, y, np.array(weights), intercept, 0.4) == pytest.approx(
        min_loss
    )


def test_cross_validation_accounts_for_every_row(spark, sample_dir, sizes):
    rows = training.cross_validate_baseline(spark, sample_dir).collect()
    assert [row.fold for row in rows] == [0, 1, 2]
    assert (sum(row.n_rows for row in rows), rows[0].n_test) == (
        sizes["train"],
        sizes["test"],
    )
    assert rows[0].mean_auc == pytest.approx(np.mean([row.auc for row in rows]))
    assert min(rows[0].test_auc, *(row.auc for row in rows)) >= 0.7


def test_grid_search_flags_best_hyperparameters(spark, sample_dir):
    rows = training.grid_search(spark, sample_dir).collect()
    grid = [
        (reg_param, l1_ratio)
        for reg_param in (0.2, 0.4, 0.6, 0.8)
        for l1_ratio in (0.0, 1.0)
    ]
    assert [row[:3] for row in rows] == [
        (index, *params) for index, params in enumerate(grid)
    ]
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.mean_auc)
    ]
    assert all(row.mean_auc >= 0.82 for row in rows if row.elastic_net == 0)


def test_best_model_summary_reports_params_and_metrics(spark, sample_dir, sizes):
    (row,) = training.best_model_summary(spark, sample_dir).collect()
    assert row[1:7] == (0.0, 100, 1e-6, 0.5, True, True)
    assert (row.n_rows, row.n_train) == (sum(sizes.values()), sizes["train"])
    assert row.tn + row.fp + row.fn + row.tp == sizes["test"]
    assert min(row.train_auc, row.test_auc) >= 0.82


def test_all_categories_are_reported_and_large_categories_meet_min_auc(
    spark, sample_dir, sizes
):
    rows = training.classifier_per_category(spark, sample_dir).collect()
    assert None in {row.product_category for row in rows}
    assert sum(row.n_train for row in rows) == sizes["train"]
    assert all(row.n_train + row.n_test == row.n_rows for row in rows)
    assert min(row.test_auc for row in rows if row.n_rows >= 1_000) >= 0.7


def test_training_on_ten_percent_sample_lowers_auc(spark, sample_dir, sizes):
    sampled, full = training.sampled_versus_full_training(spark, sample_dir).collect()
    assert full[:4] == (100, sum(sizes.values()), sizes["train"], sizes["test"])
    assert sampled.n_train == pytest.approx(sizes["train"] / 10, rel=0.2)
    assert 0.65 <= sampled.test_auc < full.test_auc and full.test_auc >= 0.82


def test_training_job_saves_model_consistent_with_reports(
    spark, sample_dir, split_rows, tmp_path
):
    zones = Zones(str(tmp_path))
    rows = training.train_tune_and_save(spark, sample_dir, zones.root).collect()
    assert_same_rows([row[:3] for row in rows], split_rows)

    def read_report(name):
        return read_published(spark, zones.report("training"), name)

    (best_result,) = read_report("grid_search").filter("is_best").collect()
    assert {row[3:5] for row in rows} == {best_result[1:3]}
    aucs = {row[:2]: row.auc for row in read_report("roc_areas").collect()}
    assert aucs["best", "test"] == pytest.approx(held_out_auc(rows))
    assert aucs["best", "test"] >= max(0.82, aucs["baseline", "test"])
    counts = [
        read_report(name).count()
        for name in ("baseline_folds", "confusion_matrix", "metrics")
    ]
    assert counts == [3, 8, 4]
    assert read_published(spark, zones.features, "features").count() == len(rows)

    rated_df = read_table(spark, sample_dir, "reviews").dropna(subset="star_rating")
    rescored_df = LinearModel.load(spark, zones.model).score_reviews(rated_df)
    expected = [(row.review_id, row.probability) for row in rows]
    assert_same_rows(rescored_df.select("review_id", "probability").collect(), expected)


def test_model_report_has_monotonic_roc_curve_per_split(
    spark, sample_dir, sizes, tmp_path
):
    rows = (
        training.report_model_quality(spark, sample_dir, str(tmp_path))
        .sort("step")
        .collect()
    )
    for split, size in sizes.items():
        steps, fpr, tpr, n_rows, auc = np.array(
            [row[1:] for row in rows if row.split == split]
        ).T
        assert steps.tolist() == list(range(1_002)) and set(n_rows) == {size}
        assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (1, 1, 0, 0)
        assert np.all(np.diff(fpr) <= 0) and np.all(np.diff(tpr) <= 0)
        expected_auc = -np.diff(fpr) @ (tpr[1:] + tpr[:-1]) / 2
        assert auc == pytest.approx(expected_auc) and expected_auc >= 0.82
    report_dir = Zones(str(tmp_path)).report("model")
    assert (
        dict(read_published(spark, report_dir, "parameters").collect())["regParam"]
        == "0.4"
    )
    assert read_published(spark, report_dir, "prediction_trend").first().slope > 0


def test_reloaded_model_reproduces_feed_scores(spark, sample_dir):
    query = (
        "SELECT delivery_id, star_rating FROM review_feed WHERE review_body IS NOT NULL"
    )
    ratings = dict(run_sql(sample_dir, query))
    rows = scoring.save_reload_and_score(spark, sample_dir).collect()
    assert sorted(row.delivery_id for row in rows) == sorted(ratings)
    assert all(abs(row.probability - row.probability_before) <= 1e-9 for row in rows)
    rated_rows = [row for row in rows if ratings[row.delivery_id] is not None]
    labels = [ratings[row.delivery_id] >= 4 for row in rated_rows]
    assert pairwise_auc(labels, [row.probability for row in rated_rows]) >= 0.75
