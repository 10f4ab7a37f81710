"""The classifier's feature vector and the fitted state needed to build it.

The vector contains, in order: a one-hot block per categorical column, the numeric columns, and
the TF-IDF weights of the text's hash buckets. A slot is an index into this vector.
"""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from dataclasses import dataclass, field
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import binary_label
from starsift.functions.slots import BUCKET_PREFIX, category_feature_name
from starsift.functions.vectors import active_entries, active_indices
from starsift.ml.categories import (
    CATEGORICAL_COLUMNS,
    Categories,
    value_counts,
    with_one_hot_vectors,
)
from starsift.operators.cleaning import (
    CLEAN_TEXT_COLUMNS,
    WORD_COUNT,
    clean_reviews,
    with_word_count,
)
from starsift.operators.tokens import (
    NUM_BUCKETS,
    TEXT_COLUMN,
    with_term_counts,
    with_word_tokens,
)
from starsift.sources.tables import TooLargeError, collect_bounded

# Sentinel bucket added to every row, so that the same aggregation also yields the row count.
_EVERY_ROW = -1


@dataclass(frozen=True)
class FeatureSpec:
    """The columns to use as features. Rating, helpful votes and headline are excluded.

    During training, every task sends a dense, model-sized gradient in every iteration. Models with
    more than ``max_slots`` features are rejected, as the likely cause is an id column declared as
    categorical.
    """

    text: str = TEXT_COLUMN
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS
    numeric: tuple[str, ...] = ("total_votes", WORD_COUNT)
    num_buckets: int = NUM_BUCKETS
    min_doc_freq: int = 5
    max_slots: int = 5_000_000

    @property
    def inputs(self) -> list[str]:
        """The input columns required after the text is hashed."""
        return [*self.categorical, *self.numeric, "term_counts"]

    def hash_text(self, df: DataFrame) -> DataFrame:
        """Add ``tokens`` and ``term_counts``, unless ``df`` already has term counts for this spec.

        The column metadata, which Parquet preserves, records the vector size and source column.
        """
        metadata = {"ml_attr": {"num_attrs": self.num_buckets}, "text": self.text}
        if (
            "term_counts" in df.columns
            and df.schema["term_counts"].metadata == metadata
        ):
            return df
        hashed_df = with_term_counts(with_word_tokens(df, self.text), self.num_buckets)
        return hashed_df.withMetadata("term_counts", metadata)


REVIEW_FEATURES = FeatureSpec()


def prepare_training_data(cleaned: DataFrame) -> DataFrame:
    """Select the training columns, cast counts to double (filling nulls with 0) and add ``label``."""
    count_cols = ["helpful_votes", "total_votes", WORD_COUNT]
    return with_word_count(cleaned).select(
        "review_id",
        "star_rating",
        *CATEGORICAL_COLUMNS,
        "review_body",
        *CLEAN_TEXT_COLUMNS,
        *[numeric_input(name).alias(name) for name in count_cols],
        binary_label(F.col("star_rating")).alias("label"),
    )


def prepare_scoring_data(reviews: DataFrame) -> DataFrame:
    """Prepare raw reviews for scoring, keeping all that have a body, even if unrated."""
    return with_word_count(
        clean_reviews(reviews, required=["review_body"], text=["review_body"])
    )


def numeric_input(name: str) -> Column:
    """Cast a numeric column to double, replacing null and NaN with 0."""
    return F.nanvl(F.zeroifnull(F.col(name).cast("double")), F.lit(0.0))


def explode_nonzero_features(encoded_df: DataFrame, *keep: str) -> DataFrame:
    """Explode non-zero ``features`` entries into ``(slot, value)`` rows with the ``keep`` columns."""
    entries_df = encoded_df.select(*keep, F.inline(active_entries(F.col("features"))))
    return entries_df.filter(F.col("value") != 0)


def scale_vector(
    df: DataFrame, source: str, factors: np.ndarray, output_col: str
) -> DataFrame:
    """Add ``output_col``, the element-wise product of ``source`` and ``factors``. It stays sparse."""
    scaler = ElementwiseProduct(inputCol=source, outputCol=output_col)
    return scaler.setScalingVec(Vectors.dense(factors)).transform(df.drop(output_col))


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """Fitted feature state. Encoding data never modifies it and requires no shuffle."""

    spec: FeatureSpec
    categories: Categories
    idf: np.ndarray

    @classmethod
    def learn(
        cls, df: DataFrame, spec: FeatureSpec = REVIEW_FEATURES
    ) -> "FeatureSpace":
        """Fit the category indexes and IDF weights in one job."""
        return cls.from_counts(count_features(df, spec), spec)

    @classmethod
    def from_counts(cls, counts: "FeatureCounts", spec: FeatureSpec) -> "FeatureSpace":
        doc_freq = np.array(
            [counts.buckets[bucket] for bucket in range(spec.num_buckets)]
        )
        idf = np.log((counts.n_rows + 1) / (doc_freq + 1)) * (
            doc_freq >= spec.min_doc_freq
        )
        space = cls(spec, counts.categories(spec.categorical), idf)
        if space.width > spec.max_slots:
            raise TooLargeError(f"there are more than {spec.max_slots:,} feature slots")
        return space

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, FeatureSpace)
            and (self.spec, self.categories) == (other.spec, other.categories)
            and np.array_equal(self.idf, other.idf)
        )

    @property
    def slot_names(self) -> list[str]:
        one_hot_names = [
            category_feature_name(name, value)
            for name, values in self.categories.items()
            for value in [*values, None]
        ]
        bucket_names = [
            f"{BUCKET_PREFIX}{bucket}" for bucket in range(self.spec.num_buckets)
        ]
        return [*one_hot_names, *self.spec.numeric, *bucket_names]

    @property
    def blocks(self) -> dict[str, slice]:
        """The feature vector slice for each column in ``spec.inputs``."""
        sizes = [len(values) + 1 for values in self.categories.values()]
        sizes += [1] * len(self.spec.numeric) + [self.spec.num_buckets]
        offsets = [0, *accumulate(sizes)]
        return {
            name: slice(offsets[i], offsets[i + 1])
            for i, name in enumerate(self.spec.inputs)
        }

    @property
    def width(self) -> int:
        return self.blocks["term_counts"].stop

    def with_tf_idf(self, df: DataFrame) -> DataFrame:
        """Add ``tf_idf``: each bucket's term count times its IDF weight, not normalised."""
        return scale_vector(self.spec.hash_text(df), "term_counts", self.idf, "tf_idf")

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the sparse ``features`` vector and all intermediate columns used to build it."""
        inputs_df = with_one_hot_vectors(
            self.with_tf_idf(df.drop("features")), self.categories
        )
        inputs_df = inputs_df.withColumns(
            {name: numeric_input(name) for name in self.spec.numeric}
        )
        one_hot_cols = [f"{name}_vector" for name in self.categories]
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.spec.numeric, "tf_idf"],
            outputCol="features",
        )
        # Replace the assembler's per-feature metadata, which would be serialized with every task.
        size_metadata = {"ml_attr": {"num_attrs": self.width}}
        return assembler.transform(inputs_df).withMetadata("features", size_metadata)


@dataclass
class FeatureCounts:
    """Row counts per bucket and per ``(column, value)``, additive across disjoint subsets."""

    buckets: Counter = field(default_factory=Counter)
    values: Counter = field(default_factory=Counter)

    def __add__(self, other: "FeatureCounts") -> "FeatureCounts":
        return FeatureCounts(self.buckets + other.buckets, self.values + other.values)

    @property
    def n_rows(self) -> int:
        return self.buckets[_EVERY_ROW]

    def categories(self, columns: Iterable[str]) -> Categories:
        entries = [
            (-n, value, name)
            for (name, value), n in self.values.items()
            if value is not None
        ]
        values_by_col = {name: [] for name in columns}
        for _, value, name in sorted(entries):
            values_by_col[name].append(value)
        return values_by_col


def count_features(df: DataFrame, spec: FeatureSpec) -> FeatureCounts:
    """Compute the counts needed to fit a ``FeatureSpace``."""
    return count_features_by(df.withColumn("_part", F.lit(0)), spec, "_part", 1)[0]


def count_features_by(
    df: DataFrame, spec: FeatureSpec, group_col: str, n_groups: int
) -> dict[Hashable, FeatureCounts]:
    """Count features for each of the ``n_groups`` values of ``group_col`` (e.g. fold) in one job."""
    counts_df = _count_docs_per_bucket(df, spec, [group_col])
    if spec.categorical:
        value_counts_df = value_counts(df, spec.categorical, [group_col])
        counts_df = counts_df.unionByName(value_counts_df, allowMissingColumns=True)
    counts_by_group = defaultdict(FeatureCounts)
    max_rows = n_groups * (spec.max_slots + 1)
    for row in collect_bounded(
        counts_df, max_rows, "counts of feature slots"
    ).to_pylist():
        if row["bucket"] is None:
            counts_by_group[row[group_col]].values[row["column_name"], row["value"]] = (
                row["n_rows"]
            )
        else:
            counts_by_group[row[group_col]].buckets[row["bucket"]] = row["n_rows"]
    return counts_by_group


def fit_categories(df: DataFrame, spec: FeatureSpec = REVIEW_FEATURES) -> Categories:
    """Fit only the category indexes, without reading the text column."""
    counts = value_counts(df, spec.categorical)
    counts = collect_bounded(counts, spec.max_slots, "category values").to_pylist()
    frequencies = Counter(
        {(row["column_name"], row["value"]): row["n_rows"] for row in counts}
    )
    return FeatureCounts(values=frequencies).categories(spec.categorical)


def build_idf_table(df: DataFrame, spec: FeatureSpec = REVIEW_FEATURES) -> DataFrame:
    """Return ``(bucket, n_rows, idf)`` for every bucket, including unused ones.

    For N rows and document frequency d, ``idf`` is ln((N+1)/(d+1)), or 0 if d is below
    ``spec.min_doc_freq``.
    """
    bucket = F.col("bucket")
    doc_freq = F.col("n_rows")
    all_buckets_df = df.sparkSession.range(spec.num_buckets, numPartitions=1).toDF(
        "bucket"
    )
    counts_df = (
        _count_docs_per_bucket(df, spec, [])
        .unionByName(all_buckets_df, allowMissingColumns=True)
        .groupBy(bucket.cast("int").alias("bucket"))
        .agg(F.zeroifnull(F.sum(doc_freq)).alias("n_rows"))
    )
    # The unpartitioned window processes one row per bucket, regardless of the number of reviews.
    n_docs = F.max(F.when(bucket == _EVERY_ROW, doc_freq).otherwise(0)).over(
        Window.partitionBy()
    )
    idf = F.when(
        doc_freq >= spec.min_doc_freq, F.log((n_docs + 1) / (doc_freq + 1))
    ).otherwise(0.0)
    return counts_df.withColumn("idf", idf).filter(bucket != _EVERY_ROW)


def _count_docs_per_bucket(
    df: DataFrame, spec: FeatureSpec, group_by: list[str]
) -> DataFrame:
    active_buckets = F.concat(
        active_indices(F.col("term_counts")), F.array(F.lit(_EVERY_ROW))
    )
    return (
        spec.hash_text(df)
        .select(*group_by, F.explode(active_buckets).alias("bucket"))
        .groupBy(*group_by, "bucket")
        .agg(F.count("*").alias("n_rows"))
    )
