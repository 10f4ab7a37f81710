"""Input schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("marketplace", StringType()),
        StructField("customer_id", LongType()),
        StructField("product_id", StringType()),
        StructField("product_parent", LongType()),
        StructField("product_title", StringType()),
        StructField("product_category", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("helpful_votes", IntegerType()),
        StructField("total_votes", IntegerType()),
        StructField("vine", StringType()),
        StructField("verified_purchase", StringType()),
        StructField("review_headline", StringType()),
        StructField("review_body", StringType()),
        StructField("review_date", StringType()),
    ]
)

# One row per feed delivery of a new or updated review.
FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("received_at", TimestampType()),
        *REVIEW_SCHEMA.fields,
    ]
)

# One row per probability predicted by a classifier for a review.
SCORE_LOG_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("model_name", StringType()),
        StructField("product_category", StringType()),
        StructField("star_rating", IntegerType()),
        StructField("probability", DoubleType()),
        StructField("scored_at", TimestampType()),
    ]
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def validate_schema(df: DataFrame, expected_schema: StructType) -> None:
    """Raise ``SchemaError`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is absent")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
