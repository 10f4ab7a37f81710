"""Shared analysis inputs derived from the ``reviews`` table."""

from pyspark.sql import DataFrame, SparkSession

from starsift.ml.features import prepare_training_data
from starsift.operators.cleaning import (
    clean_reviews,
    drop_incomplete_reviews,
    with_clean_text,
)
from starsift.sources.tables import read_table, repartition_if_small, write_table
from starsift.sources.zones import Zones


def read_usable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews with a non-null rating and body."""
    return drop_incomplete_reviews(read_table(spark, data_dir, "reviews"))


def read_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all usable reviews as training data.

    Small inputs are repartitioned to parallelize text processing.
    """
    return prepare_training_data(
        with_clean_text(repartition_if_small(read_usable_reviews(spark, data_dir)))
    )


def write_cleaned_reviews(
    spark: SparkSession, data_dir: str, root: str | None
) -> Zones:
    """Clean the reviews and write them to the raw zone for downstream jobs."""
    zones = Zones.under(spark, root)
    write_table(
        clean_reviews(repartition_if_small(read_table(spark, data_dir, "reviews"))),
        zones.cleaned,
    )
    return zones
