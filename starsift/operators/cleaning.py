"""Drop incomplete reviews, strip non-ASCII characters, and report how much data is removed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import any_of, evaluate_once, is_missing
from starsift.functions.text import strip_non_ascii, word_count

# Reviews missing any of these columns can't be used for training or reporting.
REQUIRED_COLUMNS = ("star_rating", "review_body")
TEXT_COLUMNS = ("review_headline", "review_body")
CLEAN_TEXT_COLUMNS = tuple(f"clean_{name}" for name in TEXT_COLUMNS)
WORD_COUNT = "review_body_wordcount"


def has_required_values(
    reviews: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> Column:
    """Return a predicate that all required values are present. Empty strings count as present."""
    return ~any_of(is_missing(reviews.schema[name]) for name in required)


def drop_incomplete_reviews(
    reviews: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop reviews with a missing value in any required column."""
    return reviews.filter(has_required_values(reviews, required))


def with_clean_text(
    reviews: DataFrame, text: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Add an ASCII-only ``clean_<name>`` for each text column, preserving the original."""
    return reviews.withColumns(
        {f"clean_{name}": strip_non_ascii(F.col(name)) for name in text}
    )


def clean_reviews(
    reviews: DataFrame,
    required: Sequence[str] = REQUIRED_COLUMNS,
    text: Sequence[str] = TEXT_COLUMNS,
) -> DataFrame:
    """Drop incomplete reviews and add cleaned text, preserving duplicates and all other columns."""
    return with_clean_text(drop_incomplete_reviews(reviews, required), text)


def with_word_count(reviews: DataFrame) -> DataFrame:
    """Add ``review_body_wordcount``, computed from the raw review body."""
    return reviews.withColumn(WORD_COUNT, word_count(F.col("review_body")))


def filter_by_char_count(cleaned_df: DataFrame, threshold: int = 10) -> DataFrame:
    """Add the cleaned body length as ``n_chars`` and keep rows where it exceeds ``threshold``."""
    clean_body = F.col("clean_review_body")
    return (
        cleaned_df.withColumn("clean_review_body", evaluate_once(clean_body))
        .withColumn("n_chars", F.length(clean_body))
        .filter(F.col("n_chars") > threshold)
    )


def filter_by_word_count(reviews: DataFrame, threshold: int = 5) -> DataFrame:
    """Add the word count and keep rows where it exceeds ``threshold``."""
    counted_df = with_word_count(reviews).withColumn(
        WORD_COUNT, evaluate_once(F.col(WORD_COUNT))
    )
    return counted_df.filter(F.col(WORD_COUNT) > threshold)


def compute_cleaning_stats(reviews: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Count the rows dropped by cleaning and the characters removed from the rest, per group."""
    is_complete = has_required_values(reviews)
    body = F.when(is_complete, F.col("review_body"))
    row_stats = reviews.select(
        *group_by,
        F.col("star_rating").isNull().alias("no_rating"),
        F.col("review_body").isNull().alias("no_body"),
        F.length(body).alias("before"),
        F.coalesce(F.octet_length(strip_non_ascii(body)), F.lit(0)).alias("after"),
    )
    raw_length = F.col("before")
    clean_length = F.col("after")
    return row_stats.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.count_if("no_rating").alias("n_no_rating"),
        F.count_if("no_body").alias("n_no_body"),
        F.count(raw_length).alias("n_kept"),
        F.count_if(clean_length < raw_length).alias("n_changed"),
        F.count_if((raw_length > 0) & (clean_length == 0)).alias("n_emptied"),
        F.count_if(raw_length == 0).alias("n_empty"),
        F.zeroifnull(F.sum(raw_length)).alias("n_chars"),
        F.zeroifnull(F.sum(raw_length - clean_length)).alias("n_chars_removed"),
    )
