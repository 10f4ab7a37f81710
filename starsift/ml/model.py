"""Score, save and load a linear classifier together with its fitted feature space.

A model is stored as a plain ``(feature, idf, weight)`` table. Any engine can read it, and an
externally produced table with the same schema can be loaded for scoring.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import array_literal
from starsift.functions.labels import logistic
from starsift.functions.slots import BUCKET_PREFIX, INTERCEPT, category_feature_name
from starsift.functions.vectors import vector_sum
from starsift.ml.categories import with_category_indexes
from starsift.ml.features import (
    REVIEW_FEATURES,
    FeatureSpace,
    FeatureSpec,
    numeric_input,
    scale_vector,
    prepare_scoring_data,
)
from starsift.sources.filesystem import FileSystem, escape_glob, join
from starsift.sources.tables import collect_bounded, create_local_dataframe
from starsift.sources.versions import VersionedFolder

_WEIGHTS_SCHEMA = "feature string, idf double, weight double"
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with one weight per feature in ``space`` and an intercept.

    ``parameters`` holds the training parameters. ``saw_both_classes`` is false if a class was
    missing from the training data, in which case every row gets the same score. ``iterations``
    is the number of training iterations, if known.
    """

    space: FeatureSpace
    weights: np.ndarray
    intercept: float
    parameters: Mapping[str, object] = field(default_factory=dict)
    saw_both_classes: bool = True
    iterations: int | None = None

    @classmethod
    def from_table(
        cls, weights_df: DataFrame, spec: FeatureSpec = REVIEW_FEATURES
    ) -> "LinearModel":
        """Build a model from a ``(feature, idf, weight)`` table. Missing values default to 0."""
        data = collect_bounded(
            weights_df, spec.max_slots + 1, "features in the model"
        ).to_pydict()
        idf_map = dict(zip(data["feature"], data["idf"], strict=True))
        weight_map = dict(zip(data["feature"], data["weight"], strict=True))

        def get_category_values(column: str) -> list[str]:
            prefix = category_feature_name(column, "")
            return [
                name.removeprefix(prefix)
                for name in weight_map
                if name.startswith(prefix)
            ]

        space = FeatureSpace(
            spec,
            {column: get_category_values(column) for column in spec.categorical},
            np.array(
                [
                    idf_map.get(f"{BUCKET_PREFIX}{i}") or 0.0
                    for i in range(spec.num_buckets)
                ]
            ),
        )
        weights = np.array([weight_map.get(name) or 0.0 for name in space.slot_names])
        return cls(space, weights, weight_map.get(INTERCEPT) or 0.0)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearModel":
        """Load the latest model version in ``folder``, falling back to an unversioned table."""
        versions = VersionedFolder(spark, folder)
        if not versions.is_started():
            return cls.from_table(spark.read.parquet(folder))
        unversioned_files = FileSystem(spark, folder).glob(
            join(escape_glob(folder), "*.parquet")
        )
        if unversioned_files and not versions.find_latest():
            return cls.from_table(
                spark.read.parquet(*map(escape_glob, unversioned_files))
            )
        version = versions.latest()
        settings = json.loads(
            FileSystem(spark, version).read_text(join(version, _SETTINGS_FILE))
        )
        spec_items = settings.pop("features").items()
        spec = FeatureSpec(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in spec_items}
        )
        weights_df = spark.read.schema(_WEIGHTS_SCHEMA).parquet(
            join(version, "weights")
        )
        model = cls.from_table(weights_df, spec)
        return cls(model.space, model.weights, model.intercept, **settings)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save a new model version. Readers see the previous one until the write completes."""
        settings = {
            "features": asdict(self.space.spec),
            "parameters": dict(self.parameters),
            "saw_both_classes": self.saw_both_classes,
            "iterations": self.iterations,
        }
        with VersionedFolder(spark, folder).publish() as version:
            self.to_table(spark).write.parquet(join(version, "weights"))
            settings_json = json.dumps(settings, indent=2)
            FileSystem(spark, version).write_text(
                join(version, _SETTINGS_FILE), settings_json
            )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, idf, weight)`` rows: the intercept, then features in index order."""
        names = [INTERCEPT, *self.space.slot_names]
        idf = [None] * (len(names) - len(self.space.idf)) + self.space.idf.tolist()
        weights = [self.intercept, *self.weights.tolist()]
        return create_local_dataframe(
            spark, zip(names, idf, weights, strict=True), _WEIGHTS_SCHEMA
        )

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return ``(slot, name, weight)`` rows, with the intercept at slot -1.

        Weights are null if a class was missing from the training data, as no finite fit exists.
        """
        names = [INTERCEPT, *self.space.slot_names]
        weights = [self.intercept, *self.weights.tolist()]
        rows = [
            (slot, name, weight if self.saw_both_classes else None)
            for slot, (name, weight) in enumerate(
                zip(names, weights, strict=True), start=-1
            )
        ]
        return create_local_dataframe(
            spark, rows, "slot int, name string, weight double"
        )

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """Return a ``(name, value)`` row for each training parameter, including defaults."""
        rows = [(name, str(value)) for name, value in sorted(self.parameters.items())]
        return create_local_dataframe(spark, rows, "name string, value string")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction`` to a DataFrame of model inputs.

        Rows are scored independently, so this supports streaming and needs no shuffle.
        """
        return with_predictions(with_margins(df, {"margin": self}))

    def score_reviews(self, reviews: DataFrame) -> DataFrame:
        """Score raw reviews from their text, dropping reviews without a body."""
        return self.score(prepare_scoring_data(reviews))


def with_margins(df: DataFrame, models: Mapping[str, LinearModel]) -> DataFrame:
    """Add a column of linear scores for each of several models that share a feature space.

    The feature vector is never assembled: each input looks up its own share of the margin.
    """
    space, *other_spaces = (model.space for model in models.values())
    if any(other != space for other in other_spaces):
        raise ValueError(
            "models that are scored together must share their feature space"
        )
    spec, blocks = space.spec, space.blocks
    features_df = with_category_indexes(spec.hash_text(df), space.categories)
    indexes = {
        column: F.col(f"{column}_index").cast("int") for column in spec.categorical
    }
    numeric_inputs = {column: numeric_input(column) for column in spec.numeric}
    margins = []
    for name, model in models.items():
        margin = F.lit(model.intercept)
        for column, index in indexes.items():
            margin += array_literal(model.weights[blocks[column]].tolist(), "double")[
                index
            ]
        for column, value in numeric_inputs.items():
            margin += value * model.weights[blocks[column]].item()
        term_weights = model.weights[blocks["term_counts"]] * space.idf
        if term_weights.any():
            features_df = scale_vector(
                features_df, "term_counts", term_weights, f"_{name}_terms"
            )
            margin += vector_sum(F.col(f"_{name}_terms"))
        margins.append(margin.alias(name))
    return features_df.select(
        *[name for name in df.columns if name not in models], *margins
    )


def with_predictions(df: DataFrame) -> DataFrame:
    """Add ``probability`` and a 0/1 ``prediction``, both derived from ``margin``."""
    margin = F.col("margin")
    return df.withColumns(
        {"probability": logistic(margin), "prediction": (margin > 0).cast("double")}
    )
