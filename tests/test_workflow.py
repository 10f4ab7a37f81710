"""End-to-end tests for the workflow and CLI on a small landing dataset."""

import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT

from starsift.cli import main
from starsift.ml.features import FeatureSpec
from starsift.ml.model import LinearModel
from starsift.ml.training import RIDGE, TrainingConfig
from starsift.plans import workflow
from starsift.plans.training import category_model_folder
from starsift.plans.workflow import STAGES, Workflow
from starsift.sources.tables import read_published
from starsift.sources.zones import Zones
from tests.made_up import (
    make_df,
    make_learnable_reviews,
    make_review,
    make_tsv_line,
    write_tsv,
)

FAST_CONFIG = TrainingConfig(
    FeatureSpec(num_buckets=64), grid=(RIDGE,), max_iterations=10
)
REVIEWS = make_learnable_reviews(300)


def write_landing_file(zones, filename, reviews):
    write_tsv(Path(zones.landing) / filename, [make_tsv_line(**row) for row in reviews])


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Return the zones of a workflow interrupted during training and resumed to completion."""
    zones = Zones(str(tmp_path_factory.mktemp("root")))
    write_landing_file(zones, "a.tsv", REVIEWS[:200])
    write_landing_file(
        zones, "b.tsv", [*REVIEWS[200:], REVIEWS[0] | {"star_rating": None}]
    )

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(workflow, "train_and_save", raise_interrupt)
        Workflow(spark, zones.root, config=FAST_CONFIG).run()
    assert Workflow(spark, zones.root, config=FAST_CONFIG).run() == ["train", "report"]
    return zones


def test_row_counts_reconcile_across_stages(spark, finished):
    completed_workflow = Workflow(spark, finished.root, config=FAST_CONFIG)
    assert completed_workflow.run() == []
    (row,) = completed_workflow.reconcile().collect()
    n_positive = sum(review["star_rating"] >= 4 for review in REVIEWS)
    n_recent = sum(review["review_date"] >= "2000" for review in REVIEWS)
    assert row[:6] == (2, 301, 300, 300, n_positive, n_recent)
    assert row.n_train + row.n_test == 300 and 180 < row.n_train < 240
    assert row.test_auc > 0.8


def test_new_files_and_config_changes_rerun_only_affected_stages(spark, tmp_path):
    zones = Zones(str(tmp_path))
    stages = ["features", "clean"]

    def run_workflow(fraction):
        executed_stages = Workflow(spark, zones.root, fraction, FAST_CONFIG).run(stages)
        return (
            executed_stages,
            read_published(spark, zones.features, "features").count(),
        )

    write_landing_file(zones, "a.tsv", REVIEWS[:20])
    assert run_workflow(1.0) == (["clean", "features"], 20)
    write_landing_file(zones, "b.tsv", REVIEWS[20:30])
    assert run_workflow(1.0) == (["clean", "features"], 30)
    assert run_workflow(0.0) == (["features"], 0)
    assert run_workflow(1.0) == (["features"], 30)


def test_unknown_stage_raises_value_error(spark, tmp_path):
    with pytest.raises(ValueError, match="polish"):
        Workflow(spark, str(tmp_path)).run([*STAGES, "polish"])


def test_cli_builds_feature_table_from_landing_files(spark, finished, tmp_path, capsys):
    zones = Zones(str(tmp_path))
    main(["profile", finished.landing, zones.report("landing")])
    assert "b.tsv" in capsys.readouterr().out
    main(["clean", f"{finished.landing}/a.tsv", zones.cleaned])
    main(["clean", finished.landing, zones.cleaned, "--resume"])
    main(["features", zones.cleaned, zones.features, "--fraction", "0.5"])
    features_df = spark.read.parquet(zones.features)
    assert 120 < features_df.count() < 180
    assert {"review_body", "label", "tokens", "vine_index"} <= set(features_df.columns)
    vector_columns = ["term_counts", "tf_idf", "product_category_vector", "features"]
    assert all(
        features_df.schema[name].dataType == VectorUDT() for name in vector_columns
    )
    with pytest.raises(SystemExit, match="exists already"):
        main(["features", zones.cleaned, zones.features])


def test_cli_imports_validates_and_exports(spark, finished, tmp_path):
    def path(name):
        return str(tmp_path / name)

    main(["import-tsv", finished.landing, path("raw"), path("long_lines")])
    main(["validate", path("raw"), path("passing"), path("faulty")])
    main(["export-by-date", path("passing"), path("by_date")])
    expected = {"raw": 301, "long_lines": 0, "faulty": 1, "by_date": 300}
    assert {
        name: spark.read.parquet(path(name)).count() for name in expected
    } == expected


def test_cli_trains_per_category_models_from_json(spark, tmp_path):
    def path(name):
        return str(tmp_path / name)

    category_map = {
        "Kitchen": "Kitchen",
        "Toys": "Toys & Games/50% [é]",
        "Garden": None,
    }
    rows = [
        row | {"product_category": category_map[row["product_category"]]}
        for row in REVIEWS
    ]
    Path(path("export.jsonl")).write_text("\n".join(map(json.dumps, rows)))
    main(["import-json", path("export.jsonl"), path("raw"), path("malformed")])
    main(["store-by-year", path("raw"), path("cleaned")])
    main(
        [
            "train-per-category",
            path("cleaned"),
            path("models"),
            path("report"),
            "--buckets",
            "64",
        ]
    )

    reviews_df = make_df(
        spark,
        [make_review(review_body="poor broke"), make_review(review_body="great love")],
    )
    for category in category_map.values():
        model = LinearModel.load(spark, category_model_folder(path("models"), category))
        negative_row, positive_row = model.score_reviews(reviews_df).collect()
        assert negative_row.probability < positive_row.probability


def test_cli_scores_exports_and_reports_with_saved_model(
    spark, finished, awkward_dir, tmp_path
):
    reviews_path = f"{awkward_dir}/reviews.parquet"
    scores_dir = tmp_path / "s"
    report_dir = str(tmp_path / "r")
    expected_count = (
        spark.read.parquet(reviews_path).dropna(subset="review_body").count()
    )
    model_paths = {"own": finished.model, "plain": f"{awkward_dir}/saved_model.parquet"}
    for name, model_path in model_paths.items():
        main(["score", reviews_path, model_path, str(scores_dir / name)])
        assert (
            spark.read.parquet(str(scores_dir / name)).dropna().count()
            == expected_count
        )
    main(["export-model", finished.model, str(tmp_path / "mllib")])
    exported_model = PipelineModel.load(str(tmp_path / "mllib"))
    assert (
        exported_model.transform(spark.read.parquet(reviews_path)).count()
        == expected_count
    )
    main(["report-model", finished.cleaned, finished.model, report_dir])
    cli_roc_df = read_published(spark, report_dir, "roc_curves")
    workflow_roc_df = read_published(spark, finished.report("model"), "roc_curves")
    assert sorted(cli_roc_df.collect()) == sorted(workflow_roc_df.collect())
