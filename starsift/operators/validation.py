"""Data quality checks for values that would distort training and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import any_of
from starsift.functions.dates import parse_date
from starsift.schema import REVIEW_SCHEMA, validate_schema

ERROR_COLUMNS = ("bad_rating", "bad_body", "bad_votes", "bad_flag", "bad_date")


def split_by_validity(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reviews into valid and invalid rows. Invalid rows get a boolean column per check.

    Rating and body are required. Votes, flags and date are validated only when non-null.
    Raises ``SchemaError`` if the table doesn't have the declared columns and types.
    """
    validate_schema(reviews, REVIEW_SCHEMA)
    flagged = reviews.withColumns(
        {
            name: F.coalesce(cond, F.lit(False))
            for name, cond in _error_conditions().items()
        }
    )
    is_invalid = any_of(F.col(name) for name in ERROR_COLUMNS)
    return flagged.filter(~is_invalid).drop(*ERROR_COLUMNS), flagged.filter(is_invalid)


def _error_conditions() -> dict[str, Column]:
    rating = F.col("star_rating")
    body = F.col("review_body")
    date = F.col("review_date")
    helpful = F.col("helpful_votes")
    total = F.col("total_votes")
    return {
        "bad_rating": rating.isNull() | ~rating.between(1, 5),
        "bad_body": body.isNull() | (body == ""),
        "bad_votes": (helpful < 0) | (total < 0) | (helpful > total),
        "bad_flag": any_of(
            ~F.col(flag).isin("Y", "N") for flag in ("vine", "verified_purchase")
        ),
        "bad_date": date.isNotNull() & parse_date(date).isNull(),
    }
