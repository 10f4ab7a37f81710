"""Feature job: build and write the feature table from cleaned reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.ml.features import (
    REVIEW_FEATURES,
    FeatureSpace,
    FeatureSpec,
    prepare_training_data,
)
from starsift.operators.sampling import sample_rows
from starsift.plans.cleaning import read_cleaned
from starsift.sources.filesystem import require_path_absent
from starsift.sources.tables import repartition_if_small, write_table


def read_modelling_rows(
    spark: SparkSession, cleaned_path: str, fraction: float = 1.0
) -> DataFrame:
    """Read the cleaned reviews, sample them by review ID and prepare them for training."""
    sample = sample_rows(read_cleaned(spark, cleaned_path), fraction, key="review_id")
    return prepare_training_data(repartition_if_small(sample))


def build_features(
    spark: SparkSession,
    cleaned_path: str,
    output_path: str,
    fraction: float = 1.0,
    spec: FeatureSpec = REVIEW_FEATURES,
) -> DataFrame:
    """Write the feature table and return it as stored. Fails if the output already exists.

    The table has one row per sampled review: the modelling columns, ``tokens``, ``term_counts``,
    ``tf_idf``, an index and a one-hot vector per categorical column, and ``features``. The
    vectors use MLlib's vector type, so any MLlib estimator can read the table.
    """
    require_path_absent(spark, output_path)
    df = read_modelling_rows(spark, cleaned_path, fraction)
    # Hashing the text twice is faster than materializing the result, and avoids a second copy.
    return write_table(FeatureSpace.learn(df, spec).encode(df), output_path)
