"""End-to-end pipeline from landing files to reports, under a single storage root."""

import hashlib
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.draws import TEST, TRAIN
from starsift.functions.labels import is_positive
from starsift.ml.experiment import Experiment
from starsift.ml.model import LinearModel
from starsift.ml.training import DEFAULT_CONFIG, TrainingConfig
from starsift.operators.roc import area_under_roc
from starsift.plans.cleaning import (
    clean_files,
    finished_batches,
    read_audit,
    read_cleaned,
)
from starsift.plans.features import build_features
from starsift.plans.profiling import store_profiles
from starsift.plans.reporting import report_model, report_reviews
from starsift.plans.training import train_and_save
from starsift.session import run_concurrently
from starsift.sources.filesystem import FileSystem, join
from starsift.sources.landing import (
    REVIEW_FILE_FORMAT,
    LandingFormat,
    file_names,
    read_lines,
)
from starsift.sources.tables import read_published
from starsift.sources.versions import VersionedFolder
from starsift.sources.zones import Zones

STAGES = ("profile", "clean", "features", "train", "report")
_RECONCILED = (
    "n_files",
    "n_records",
    "n_cleaned",
    "n_featured",
    "n_positive",
    "n_since_2000",
    "n_train",
    "n_test",
    "test_auc",
)

_log = logging.getLogger(__name__)


class Workflow:
    """Runs the pipeline stages in order and checkpoints their progress under the storage root.

    Each checkpoint holds a fingerprint of the stage's inputs and configuration. Stages with an
    unchanged fingerprint are skipped, so an interrupted run resumes where it stopped and new
    landing files rerun only the affected stages. ``fraction`` is the fraction of reviews sampled
    for modelling.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fraction: float = 1.0,
        config: TrainingConfig = DEFAULT_CONFIG,
        layout: LandingFormat = REVIEW_FILE_FORMAT,
    ):
        self._spark = spark
        self._zones = Zones(root)
        self._fraction = fraction
        self._config = config
        self._layout = layout

    def run(self, stages: Sequence[str] = STAGES) -> list[str]:
        """Run the requested stages that are out of date and return their names."""
        unknown_stages = sorted(set(stages) - set(STAGES))
        if unknown_stages:
            raise ValueError(
                f"unknown stages {unknown_stages}; choose from {list(STAGES)}"
            )
        actions = {
            "profile": self._profile,
            "clean": self._clean,
            "features": self._build_features,
            "train": self._train,
            "report": self._report,
        }
        fs = FileSystem(self._spark, self._zones.root)
        executed_stages = []
        for stage in (stage for stage in STAGES if stage in stages):
            history = VersionedFolder(
                self._spark, self._zones.progress(stage), label="run"
            )
            fingerprint = self._fingerprint(stage)
            last_run_dir = history.find_latest()
            if last_run_dir and fs.exists(join(last_run_dir, fingerprint)):
                _log.info("stage %s is up to date", stage)
                continue
            _log.info("running stage %s", stage)
            with history.publish() as run_dir:
                actions[stage]()
                fs.create_marker(join(run_dir, fingerprint))
            executed_stages.append(stage)
        return executed_stages

    def reconcile(self) -> DataFrame:
        """Return a single row with counts from the persisted stage outputs and the test ROC AUC."""
        spark, zones = self._spark, self._zones
        examples = self._examples()
        model = LinearModel.load(spark, zones.model)
        test_scores = model.score(examples.filter(F.col("split") == TEST))
        test_auc = area_under_roc(test_scores, score="margin")
        stage_metrics = [
            read_audit(spark, zones.cleaned).agg(
                F.count("*").alias("n_files"),
                F.zeroifnull(F.sum("n_records")).alias("n_records"),
            ),
            read_cleaned(spark, zones.cleaned).agg(
                F.count("*").alias("n_cleaned"),
                F.count_if(is_positive(F.col("star_rating"))).alias("n_positive"),
            ),
            examples.agg(
                F.count("*").alias("n_featured"),
                F.count_if(F.col("split") == TRAIN).alias("n_train"),
                F.count_if(F.col("split") == TEST).alias("n_test"),
            ),
            read_published(spark, zones.report("reviews"), "yearly_volume").agg(
                F.zeroifnull(F.sum("n_reviews")).alias("n_since_2000")
            ),
            test_auc.select(
                F.when(F.lit(model.saw_both_classes), F.col("auc")).alias("test_auc")
            ),
        ]
        all_metrics = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), stage_metrics
        )
        return all_metrics.agg(*[F.max(name).alias(name) for name in _RECONCILED])

    def _profile(self) -> None:
        zones = self._zones
        store_profiles(
            self._spark, zones.landing, zones.report("landing"), self._layout
        )

    def _clean(self) -> None:
        zones = self._zones
        clean_files(
            self._spark, zones.landing, zones.cleaned, resume=True, layout=self._layout
        )

    def _build_features(self) -> None:
        with VersionedFolder(
            self._spark, self._zones.features
        ).publish() as version_dir:
            output_path = join(version_dir, "features")
            spec = self._config.features
            build_features(
                self._spark, self._zones.cleaned, output_path, self._fraction, spec
            )

    def _train(self) -> None:
        # Reuse the persisted term counts, but refit the IDF weights on the training rows.
        with Experiment(self._examples(), self._config) as experiment:
            train_and_save(
                experiment, self._zones.model, self._zones.report("training")
            )

    def _report(self) -> None:
        spark, zones = self._spark, self._zones
        model = LinearModel.load(spark, zones.model)
        report_jobs = [
            partial(report_reviews, spark, zones.cleaned, zones.report("reviews")),
            partial(report_model, model, self._examples(), zones.report("model")),
        ]
        run_concurrently(spark, report_jobs)

    def _examples(self) -> DataFrame:
        features = read_published(self._spark, self._zones.features, "features")
        return self._config.split.assign(features)

    def _fingerprint(self, stage: str) -> str:
        """Hash all inputs and configuration that the stage's output depends on."""
        spark, zones = self._spark, self._zones

        def get_latest_version(folder: str) -> str:
            """Return the latest version's name, which, unlike the version count, survives pruning."""
            return VersionedFolder(spark, folder).latest().removeprefix(folder)

        cleaned_batches = finished_batches(spark, zones.cleaned)
        if stage in ("profile", "clean"):
            inputs = [file_names(read_lines(spark, zones.landing)), self._layout]
        elif stage == "features":
            inputs = [cleaned_batches, self._fraction, self._config.features]
        elif stage == "train":
            inputs = [
                get_latest_version(zones.features),
                replace(self._config, parallelism=1),
            ]
        else:
            inputs = [
                cleaned_batches,
                get_latest_version(zones.features),
                get_latest_version(zones.model),
            ]
        return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
