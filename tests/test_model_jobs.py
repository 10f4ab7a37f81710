"""Tests for model jobs: batch scoring, retraining and single-pass text hashing."""

from dataclasses import replace

import numpy as np
import pytest

from starsift.cli import main
from starsift.ml import features
from starsift.ml.features import FeatureSpec
from starsift.ml.model import LinearModel
from starsift.ml.training import RIDGE, TrainingConfig
from starsift.operators.cleaning import clean_reviews
from starsift.plans.promotion import retrain
from starsift.plans.training import train_from_cleaned
from starsift.schema import FEED_SCHEMA
from starsift.sources.tables import create_local_dataframe, read_published
from tests.brute_force import pairwise_auc
from tests.made_up import (
    make_delivery,
    make_df,
    make_learnable_reviews,
    make_tsv_line,
    write_tsv,
)

FAST_CONFIG = TrainingConfig(FeatureSpec(num_buckets=64), grid=(RIDGE,))


@pytest.fixture
def flat_model(spark, tmp_path):
    """Write an intercept-only model table that gives every review the same score."""
    schema = "feature string, idf double, weight double"
    model_df = create_local_dataframe(spark, [("intercept", None, 1.0)], schema)
    model_df.write.parquet(str(tmp_path / "model"))
    return str(tmp_path / "model")


def test_scores_are_written_with_selected_input_columns(spark, tmp_path, flat_model):
    lines = [
        make_tsv_line(review_body="café"),
        make_tsv_line(star_rating=None),
        make_tsv_line(review_body=None),
    ]
    input_path = write_tsv(tmp_path / "a.tsv", lines)
    output_dir = str(tmp_path / "scores")
    main(
        [
            "score-files",
            input_path,
            flat_model,
            output_dir,
            "--keep",
            "clean_review_body",
            "label",
        ]
    )
    rows = sorted(row[:3] for row in spark.read.parquet(output_dir).collect())
    assert rows == [("caf", 1.0, 1.0), ("great fit", None, 1.0)]


def test_cleaning_and_profiling_parse_quoted_records_consistently(spark, tmp_path):
    lines = [
        make_tsv_line(product_title='"a\tb"', star_rating=2),
        make_tsv_line(review_body=None),
    ]
    input_path = write_tsv(tmp_path / "a.tsv", lines)
    reports_dir = str(tmp_path / "reports")
    main(
        [
            "clean-and-profile",
            input_path,
            str(tmp_path / "cleaned"),
            reports_dir,
            "--quoted",
        ]
    )
    rating_stats_df = read_published(spark, reports_dir, "stages").filter(
        "column_name = 'star_rating'"
    )
    actual = sorted(
        rating_stats_df.select("stage", "n_rows", "n_incomplete", "mean").collect()
    )
    assert actual == [("cleaned", 1, 0, 2.0), ("landed", 2, 1, 3.5)]


def test_only_a_better_model_is_promoted(spark, tmp_path, flat_model):
    reviews_df = make_df(spark, make_learnable_reviews(300))
    feed_df = make_df(spark, [make_delivery(1, 0)], FEED_SCHEMA)
    # Simulate the incomplete version directory left by a run interrupted while saving its model.
    (tmp_path / "model" / "version-000001").mkdir()
    result = retrain(
        reviews_df, feed_df, str(tmp_path / "cleaned"), flat_model, RIDGE, FAST_CONFIG
    )
    promoted_model = LinearModel.load(spark, flat_model)
    scored_rows = (
        promoted_model.score(result.held_out)
        .select("label", "new_margin", "margin")
        .collect()
    )
    labels, new_margins, margins = np.array(scored_rows).T
    assert (
        result.promoted
        and result.stored_auc == 0.5
        and margins == pytest.approx(new_margins)
    )
    assert result.new_auc == pytest.approx(pairwise_auc(labels, margins))

    strong_l1 = replace(RIDGE, reg_param=0.9, elastic_net=1.0)
    assert not retrain(
        reviews_df,
        feed_df,
        str(tmp_path / "cleaned"),
        flat_model,
        strong_l1,
        FAST_CONFIG,
    ).promoted
    assert (
        LinearModel.load(spark, flat_model).weights.tolist()
        == promoted_model.weights.tolist()
    )


def test_training_job_tokenizes_once(spark, tmp_path, monkeypatch):
    cleaned_dir, *output_dirs = (str(tmp_path / name) for name in "abcd")
    clean_reviews(make_df(spark, make_learnable_reviews(60))).write.parquet(cleaned_dir)
    tokenize, calls = features.with_word_tokens, []
    monkeypatch.setattr(
        features,
        "with_word_tokens",
        lambda *args: calls.append(args) or tokenize(*args),
    )
    train_from_cleaned(
        spark, cleaned_dir, *output_dirs, config=replace(FAST_CONFIG, max_iterations=1)
    )
    assert len(calls) == 1
