"""Tests for features, training and model persistence, using NumPy and MLlib as references."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF
from pyspark.sql import functions as F

from starsift.ml.experiment import CrossValidation, Experiment
from starsift.ml.export import export_model
from starsift.ml.features import (
    FeatureSpace,
    FeatureSpec,
    build_idf_table,
    prepare_training_data,
)
from starsift.ml.model import LinearModel, with_margins
from starsift.ml.per_group import fit_per_group
from starsift.ml.training import (
    RIDGE,
    Penalty,
    TrainingConfig,
    fit_classifier,
    training_set,
)
from starsift.operators.cleaning import clean_reviews
from starsift.operators.sampling import SplitConfig
from starsift.sources import scratch
from starsift.sources.scratch import materialize
from starsift.sources.tables import TooLargeError, create_local_dataframe
from tests.brute_force import newton_fit, pairwise_auc, ridge_objective
from tests.made_up import make_df, make_learnable_reviews, make_review

SMALL_FEATURE_SPEC = FeatureSpec(num_buckets=64)
CONFIG = TrainingConfig(features=SMALL_FEATURE_SPEC)


def make_labelled_df(spark, reviews):
    return prepare_training_data(clean_reviews(make_df(spark, reviews)))


def to_dense_arrays(space, df):
    vectors, labels = zip(
        *space.encode(df).select("features", "label").collect(), strict=True
    )
    return np.array([vector.toArray() for vector in vectors]), np.array(labels)


def collect_column(df, col_name):
    return np.array([row[0] for row in df.select(col_name).collect()])


@pytest.fixture(scope="module")
def rows(spark, awkward_dir):
    reviews_df = spark.read.parquet(f"{awkward_dir}/reviews.parquet")
    return materialize(prepare_training_data(clean_reviews(reviews_df)))


@pytest.fixture(scope="module")
def model(rows):
    return fit_classifier(rows, RIDGE, CONFIG)


def test_tokens_hash_to_expected_buckets(spark):
    df = make_labelled_df(spark, [make_review(review_body="A great, GREAT fït... fit")])
    (row,) = FeatureSpec().hash_text(df).collect()
    assert row.tokens == ["a", "great", "great", "ft", "fit"]
    assert [row.term_counts[bucket] for bucket in (611, 4988, 7918)] == [1, 1, 2]


def test_idf_weights_match_mllib(rows):
    expected = (
        IDF(inputCol="term_counts", minDocFreq=5)
        .fit(SMALL_FEATURE_SPEC.hash_text(rows))
        .idf.toArray()
    )
    assert FeatureSpace.learn(rows, SMALL_FEATURE_SPEC).idf == pytest.approx(expected)
    assert collect_column(
        build_idf_table(rows, SMALL_FEATURE_SPEC).sort("bucket"), "idf"
    ) == pytest.approx(expected)


def test_categories_are_indexed_by_frequency_with_unknown_last(spark):
    spec = FeatureSpec(categorical=("vine",), numeric=("total_votes",), num_buckets=1)
    train_df = make_labelled_df(
        spark, [make_review(vine=value) for value in ("b", "", "c", "c", None)]
    )
    space = FeatureSpace.learn(train_df, spec)
    expected_names = [
        "vine=c",
        "vine=",
        "vine=b",
        "vine:unknown",
        "total_votes",
        "bucket_0",
    ]
    assert space.slot_names == expected_names
    new_reviews = [
        make_review(vine=""),
        make_review(vine="new"),
        make_review(vine=None, total_votes=None),
    ]
    features, _ = to_dense_arrays(space, make_labelled_df(spark, new_reviews))
    assert features.tolist() == [
        [0, 1, 0, 0, 2, 0],
        [0, 0, 0, 1, 2, 0],
        [0, 0, 0, 1, 0, 0],
    ]


def test_ridge_fit_minimises_objective(rows, model):
    x, y = to_dense_arrays(model.space, rows)
    min_loss = ridge_objective(x, y, *newton_fit(x, y, 0.4), 0.4)
    assert ridge_objective(x, y, model.weights, model.intercept, 0.4) == pytest.approx(
        min_loss
    )
    assert not model.weights[np.ptp(x, axis=0) == 0].any()


def test_scores_match_dot_product_of_features_and_weights(rows, model):
    x, _ = to_dense_arrays(model.space, rows)
    margins = x @ model.weights + model.intercept
    scored_df = model.score(rows)
    assert collect_column(scored_df, "margin") == pytest.approx(margins)
    assert collect_column(scored_df, "probability") == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert collect_column(scored_df, "prediction").tolist() == (margins > 0).tolist()


def test_latest_saved_model_round_trips(spark, tmp_path, model):
    replace(model, intercept=99.0).save(spark, str(tmp_path))
    model.save(spark, str(tmp_path))
    loaded = LinearModel.load(spark, str(tmp_path))
    assert (loaded.space.spec, loaded.parameters) == (
        SMALL_FEATURE_SPEC,
        model.parameters,
    )
    unseen = make_review(product_category="Drones", total_votes=None, star_rating=None)
    raw_df = make_df(
        spark,
        [
            make_review(),
            unseen,
            make_review(review_body=""),
            make_review(review_body=None),
        ],
    )
    expected, actual = (
        collect_column(m.score_reviews(raw_df), "margin") for m in (model, loaded)
    )
    assert len(actual) == 3 and actual.tolist() == expected.tolist()


def test_exported_pipeline_produces_same_features_and_scores(
    spark, tmp_path, rows, model
):
    export_dir = str(tmp_path / "exported")
    export_model(spark, model, export_dir)
    raw_df = rows.select("review_body", "total_votes", *SMALL_FEATURE_SPEC.categorical)
    scored_rows = PipelineModel.load(export_dir).transform(raw_df).collect()
    x, _ = to_dense_arrays(model.space, rows)
    assert np.array_equal([row.features.toArray() for row in scored_rows], x)
    margins = x @ model.weights + model.intercept
    assert [row.rawPrediction[1] for row in scored_rows] == pytest.approx(margins)
    with pytest.raises(FileExistsError):
        export_model(spark, model, export_dir)


@pytest.mark.parametrize(
    ("ratings", "probability"), [([5, 4], 1), ([1, 2], 0), ([], 0.5)]
)
def test_missing_class_produces_constant_model(spark, ratings, probability):
    df = make_labelled_df(
        spark, [make_review(star_rating=stars, total_votes=stars) for stars in ratings]
    )
    model = fit_classifier(df, RIDGE, CONFIG)
    scored_row = model.score_reviews(make_df(spark, [make_review()])).first()
    assert scored_row.probability == pytest.approx(
        probability, abs=1e-9
    ) and np.isfinite(scored_row.margin)
    assert set(collect_column(model.coefficient_table(spark), "weight")) == {None}


def test_skipped_l1_fits_match_full_fits(rows):
    with training_set(rows, CONFIG) as training:
        reg_path = training.fit_path(
            [Penalty(0.8, 1.0), Penalty(0.02, 1.0), Penalty(0.6, 0.9)]
        )
        skipped = reg_path[Penalty(0.8, 1.0)]
        fitted = training.fit(Penalty(0.8, 1.0))
    assert [model.weights.any() for model in reg_path.values()] == [True, False, False]
    assert not fitted.weights.any() and skipped.parameters == fitted.parameters
    assert skipped.intercept == pytest.approx(fitted.intercept)


def test_fold_auc_matches_model_trained_only_on_other_folds(rows):
    cv_result = Experiment(rows, CONFIG).cross_validate([RIDGE, Penalty(0.8, 1.0)])
    split_df = SplitConfig().assign(rows)
    for fold in range(3):
        train_df, validation_df = (
            split_df.filter(f"fold {op} {fold}") for op in ("<>", "=")
        )
        space = FeatureSpace.learn(train_df, SMALL_FEATURE_SPEC)
        weights, _ = newton_fit(*to_dense_arrays(space, train_df), 0.4)
        x, y = to_dense_arrays(space, validation_df)
        assert cv_result.fold_sizes[fold] == len(y)
        expected = pairwise_auc(y, x @ weights)
        assert cv_result.areas[RIDGE][fold] == pytest.approx(expected, abs=1e-3)
    assert cv_result.areas[Penalty(0.8, 1.0)] == [0.5] * 3


def test_experiment_cleans_up_temporary_tables(rows, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    with Experiment(
        rows, replace(CONFIG, grid=(RIDGE,), max_iterations=2)
    ) as experiment:
        assert experiment.tune().weights.any()
        assert len(list(tmp_path.iterdir())) == 1
    assert not list(tmp_path.iterdir())


def test_multi_partition_fit_minimises_objective(rows):
    with training_set(rows.repartition(7), CONFIG) as training:
        assert training.rows.rdd.getNumPartitions() > 1
        model = training.fit(RIDGE)
    x, y = to_dense_arrays(model.space, rows)
    min_loss = ridge_objective(x, y, *newton_fit(x, y, 0.4), 0.4)
    assert ridge_objective(x, y, model.weights, model.intercept, 0.4) == pytest.approx(
        min_loss
    )
    assert 2 < model.iterations < CONFIG.max_iterations


def test_fit_logs_non_convergence_at_max_iterations(rows, caplog):
    assert (
        fit_classifier(rows, RIDGE, replace(CONFIG, max_iterations=2)).iterations == 2
    )
    assert "had not converged in 2 iterations" in caplog.text


def test_max_slots_applies_per_model(rows, model):
    spec_at_limit = replace(SMALL_FEATURE_SPEC, max_slots=model.space.width)
    with Experiment(rows, TrainingConfig(spec_at_limit)) as experiment:
        assert experiment.space.width <= model.space.width
    with pytest.raises(TooLargeError):
        FeatureSpace.learn(
            rows, replace(SMALL_FEATURE_SPEC, max_slots=model.space.width - 1)
        )


def test_with_margins_rejects_mismatched_feature_spaces(rows, model):
    other_model = replace(model, space=replace(model.space, idf=model.space.idf + 1))
    with pytest.raises(ValueError, match="feature space"):
        with_margins(rows, {"first": model, "second": other_model})


def test_no_data_leakage_from_test_split(rows):
    is_test = F.col("split") == "test"
    overrides = {
        "label": 1 - F.col("label"),
        "clean_review_body": F.lit("poor"),
        "vine": F.lit("?"),
    }
    modified_df = (
        SplitConfig()
        .assign(rows)
        .withColumns(
            {
                name: F.when(is_test, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )
    )
    baseline, refitted = (
        Experiment(df, CONFIG).fit(RIDGE) for df in (rows, modified_df.repartition(3))
    )
    # Repartitioning changes the gradient summation order, so allow for floating-point error.
    assert baseline.weights == pytest.approx(refitted.weights, abs=1e-9)


def test_cross_validation_selects_first_penalty_on_tie():
    fold_aucs = {
        Penalty(1): [None, None],
        Penalty(2): [0.75, None],
        Penalty(3): [0.5, 1.0],
    }
    assert CrossValidation([1, 1], fold_aucs).best == Penalty(2)


def test_experiment_supports_custom_text_schema(spark):
    notes = [
        (f"n{n}", "late again" if n % 3 else "on time", float(n % 3 > 0))
        for n in range(90)
    ]
    spec = FeatureSpec(text="note", categorical=(), numeric=(), num_buckets=32)
    df = create_local_dataframe(spark, notes, "name string, note string, label double")
    experiment = Experiment(df, TrainingConfig(spec, SplitConfig(key="name")))
    assert experiment.test_auc(experiment.fit(RIDGE)) == 1.0


def test_groups_are_reported_when_all_are_single_class(spark):
    df = make_labelled_df(spark, [make_review(review_id=i) for i in range(5)])
    (row,) = fit_per_group(df, "product_category", RIDGE, CONFIG).collect()
    assert (row.product_category, row.n_rows, row.test_auc) == ("Kitchen", 5, None)


@pytest.mark.parametrize("slots_per_fit", [10_000, 160], ids=["one fit", "two waves"])
def test_joint_fit_matches_independent_per_group_fits(spark, slots_per_fit):
    reviews = make_learnable_reviews(600)
    for i, row in enumerate(reviews):
        if row["product_category"] == "Toys":
            row |= {
                "star_rating": 7 - row["star_rating"],
                "vine": ["Y", None, "y"][i % 3],
            }
        elif row["product_category"] == "Garden":
            row |= {
                "product_category": None,
                "review_body": row["review_body"] + " hose",
            }
    reviews += [make_review(review_id=i, product_category="Liked") for i in range(20)]
    df = materialize(SplitConfig().assign(make_labelled_df(spark, reviews)))
    # The most frequent value overall never appears in the Toys training split.
    vine = F.when(F.col("split") == "test", "N").otherwise(F.col("vine"))
    df = df.withColumn("vine", vine)

    models = {}
    store_model = models.setdefault
    metrics_df = fit_per_group(
        df, "product_category", RIDGE, CONFIG, store_model, slots_per_fit
    )
    aucs = {row.product_category: row.test_auc for row in metrics_df.collect()}
    assert set(models) == {"Kitchen", "Toys", None} and aucs["Liked"] is None
    for category, model in models.items():
        group_df = df.filter(F.col("product_category").eqNullSafe(category))
        train_df = group_df.filter("split = 'train'")
        test_df = group_df.filter("split = 'test'")
        space = FeatureSpace.learn(train_df, SMALL_FEATURE_SPEC)
        weights, intercept = newton_fit(*to_dense_arrays(space, train_df), 0.4)
        x, y = to_dense_arrays(space, test_df)
        margins = collect_column(model.score(test_df), "margin")
        assert margins == pytest.approx(x @ weights + intercept, abs=1e-3)
        assert aucs[category] == pytest.approx(pairwise_auc(y, margins))
        assert (model.parameters["regParam"], model.parameters["standardization"]) == (
            0.4,
            True,
        )
