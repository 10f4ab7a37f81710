"""Calendar columns and time-based aggregations of review volume and sentiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starsift.functions.columns import evaluate_once
from starsift.functions.dates import parse_date, weekend_flag, year_month
from starsift.functions.labels import binary_label
from starsift.operators.cleaning import WORD_COUNT, with_word_count

# Earlier years have few reviews and include placeholder dates such as 1970-01-01.
FIRST_YEAR = 2000


def with_calendar_columns(reviews: DataFrame) -> DataFrame:
    """Parse ``review_date`` and add year, month, year-month, day name and weekend flag columns."""
    review_date = F.col("review_date")
    if reviews.schema["review_date"].dataType != DateType():
        reviews = reviews.withColumn(
            "review_date", evaluate_once(parse_date(review_date))
        )
    return reviews.withColumns(
        {
            "review_year": F.year(review_date),
            "review_month": F.month(review_date),
            "review_yearmonth": year_month(review_date),
            "review_dayofweek": F.dayname(review_date),
            "review_weekend": weekend_flag(review_date),
        }
    )


def yearly_volume(reviews: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return ``(review_year, n_reviews)`` sorted by year. Years without reviews are omitted."""
    by_year = _filter_since_year(reviews, first_year).groupBy("review_year")
    return by_year.agg(F.count("*").alias("n_reviews")).orderBy("review_year")


def weekday_volume(reviews: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Return review count, share of the year and positive share per year and day of the week."""
    weekday_stats = (
        _filter_since_year(reviews, first_year)
        .groupBy("review_year", "review_dayofweek", "review_weekend")
        .agg(F.count("*").alias("n_reviews"), _positive_share())
    )
    yearly_total = F.sum("n_reviews").over(Window.partitionBy("review_year"))
    return weekday_stats.select(
        "review_year",
        "review_dayofweek",
        "review_weekend",
        "n_reviews",
        (F.col("n_reviews") / yearly_total).alias("share_of_year"),
        "positive_share",
    )


def monthly_sentiment(
    reviews: DataFrame, group_col: str = "product_category"
) -> DataFrame:
    """Return review count, positive share, mean rating and mean word count per group and month."""
    df = reviews if WORD_COUNT in reviews.columns else with_word_count(reviews)
    return (
        with_calendar_columns(df)
        .filter(F.col("review_date").isNotNull())
        .groupBy(group_col, "review_yearmonth")
        .agg(
            F.count("*").alias("n_reviews"),
            _positive_share(),
            F.avg("star_rating").alias("mean_rating"),
            F.avg(WORD_COUNT).alias("mean_wordcount"),
        )
    )


def _filter_since_year(reviews: DataFrame, first_year: int) -> DataFrame:
    # Valid ISO dates sort lexicographically, and unlike a year() filter, this one is pushed down.
    recent = reviews.filter(F.col("review_date") >= f"{first_year:04d}-01-01")
    return with_calendar_columns(recent).filter(F.col("review_date").isNotNull())


def _positive_share() -> Column:
    return F.avg(binary_label(F.col("star_rating"))).alias("positive_share")
