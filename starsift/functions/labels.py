"""Expressions that convert ratings to binary labels and classifier scores to predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_POSITIVE_RATING = 4
THRESHOLD = 0.5


def is_positive(rating: Column, min_rating: int = MIN_POSITIVE_RATING) -> Column:
    """Check whether a rating is in the positive class."""
    return rating >= min_rating


def binary_label(rating: Column, min_rating: int = MIN_POSITIVE_RATING) -> Column:
    """Return 1.0 for a positive rating, else 0.0. Drop unrated rows first: they would get 0.0."""
    return F.when(is_positive(rating, min_rating), 1.0).otherwise(0.0)


def logistic(margin: Column) -> Column:
    """Convert a linear score to a probability. Extreme scores saturate at 0 or 1 without error."""
    return 1.0 / (1.0 + F.exp(-margin))


def predicted_label(probability: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1.0 if the probability exceeds the threshold, else 0.0."""
    return (probability > threshold).cast("double")
