"""Feature names used in model tables and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERCEPT = "intercept"
BUCKET_PREFIX = "bucket_"


def category_feature_name(column: str, value: str | None) -> str:
    """Return ``<column>=<value>``, or ``<column>:unknown`` for the null/unseen category."""
    return f"{column}:unknown" if value is None else f"{column}={value}"


def category_slot_column(column: str) -> Column:
    """Return the ``category_feature_name`` of each row's value as a column expression."""
    feature_name = F.concat(F.lit(category_feature_name(column, "")), F.col(column))
    return F.coalesce(feature_name, F.lit(category_feature_name(column, None)))
