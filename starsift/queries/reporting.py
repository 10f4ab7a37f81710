"""Review volume over time, correlations and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import binary_label
from starsift.ml.features import REVIEW_FEATURES
from starsift.operators import correlation, volume
from starsift.operators.cleaning import WORD_COUNT, with_word_count
from starsift.operators.sampling import sample_rows
from starsift.operators.trend import logistic_trend
from starsift.plans.reporting import (
    REVIEW_MEASURES,
    read_summary_metrics,
    report_reviews,
)
from starsift.queries import sql
from starsift.queries.inputs import read_usable_reviews, write_cleaned_reviews

_DATED = f"(SELECT *, {sql.REVIEW_DAY} AS day FROM {sql.USABLE_REVIEWS})"


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable review's date, year, month, year-month, day name and weekend flag."""
    return volume.with_calendar_columns(
        read_usable_reviews(spark, data_dir).select("review_id", "review_date")
    )


CALENDAR_COLUMNS_SQL = f"""
    SELECT review_id, day AS review_date, year(day)::INT AS review_year,
        month(day)::INT AS review_month, strftime(day, '%Y-%m') AS review_yearmonth,
        strftime(day, '%a') AS review_dayofweek, if(isodow(day) > 5, 1, 0)::DOUBLE AS review_weekend
    FROM {_DATED}"""


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable reviews per year since 2000."""
    return volume.yearly_volume(read_usable_reviews(spark, data_dir))


REVIEWS_PER_YEAR_SQL = f"""
    SELECT year(day)::INT AS review_year, count(*) AS n_reviews
    FROM {_DATED} WHERE review_year >= 2000 GROUP BY review_year ORDER BY review_year"""


def monthly_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review count, positive share, mean rating and mean length by category and month."""
    return volume.monthly_sentiment(read_usable_reviews(spark, data_dir))


MONTHLY_SENTIMENT_BY_CATEGORY_SQL = f"""
    SELECT product_category, strftime(day, '%Y-%m') AS review_yearmonth, count(*) AS n_reviews,
        avg({sql.LABEL}) AS positive_share, avg(star_rating) AS mean_rating,
        avg({sql.WORD_COUNT}) AS mean_wordcount
    FROM {_DATED} WHERE day IS NOT NULL GROUP BY ALL"""


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review count and positive share by year and day of week since 2000."""
    return volume.weekday_volume(read_usable_reviews(spark, data_dir))


WEEKDAY_VOLUME_SQL = f"""
    SELECT year(day)::INT AS review_year, strftime(day, '%a') AS review_dayofweek,
        (isodow(day) > 5)::DOUBLE AS review_weekend, count(*) AS n_reviews,
        count(*) / sum(count(*)) OVER (PARTITION BY review_year) AS share_of_year,
        avg({sql.LABEL}) AS positive_share
    FROM {_DATED} WHERE review_year >= 2000 GROUP BY 1, 2, 3"""


def numeric_correlation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of rating, votes and review length for each category."""
    reviews = with_word_count(read_usable_reviews(spark, data_dir))
    return correlation.correlation_matrix(
        reviews, REVIEW_MEASURES, ["product_category"]
    )


NUMERIC_CORRELATION_BY_CATEGORY_SQL = sql.correlation_matrix_sql(
    sql.USABLE_REVIEWS, "product_category"
)


def sampled_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the correlation matrix from a deterministic 10% sample of the reviews."""
    sample = sample_rows(read_usable_reviews(spark, data_dir), key="review_id")
    return correlation.correlation_matrix(with_word_count(sample), REVIEW_MEASURES)


SAMPLED_CORRELATION_SQL = sql.correlation_matrix_sql(
    f"(SELECT * FROM {sql.USABLE_REVIEWS} WHERE {sql.sampling_hash_sql('sample')} < 0.1)"
)


def encoded_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the one-hot encoded category, vine and verified columns, votes and word count."""
    reviews = with_word_count(read_usable_reviews(spark, data_dir))
    spec = REVIEW_FEATURES
    return correlation.encoded_correlation(reviews, spec.categorical, spec.numeric)


ENCODED_CORRELATION_SQL = f"""
    WITH usable AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, coalesce(total_votes, 0) AS votes,
            {sql.WORD_COUNT} AS words, [
                coalesce('product_category=' || product_category, 'product_category:unknown'),
                coalesce('vine=' || vine, 'vine:unknown'),
                coalesce('verified_purchase=' || verified_purchase, 'verified_purchase:unknown')
            ] AS indicators
        FROM {sql.USABLE_REVIEWS}),
    slots AS (
        SELECT unnest(indicators) AS name FROM usable
        UNION SELECT unnest(['product_category:unknown', 'vine:unknown',
            'verified_purchase:unknown', 'total_votes', 'review_body_wordcount'])),
    names AS (SELECT list(name) FROM slots),
    dense AS (
        SELECT row_id, name, CASE name WHEN 'total_votes' THEN votes
            WHEN 'review_body_wordcount' THEN words
            ELSE list_contains(indicators, name)::INT END AS x
        FROM (SELECT *, unnest((FROM names)) AS name FROM usable)),
    defined AS (
        SELECT a.name AS col_a, b.name AS col_b, corr(a.x, b.x) AS corr
        FROM dense a JOIN dense b USING (row_id) GROUP BY ALL
        HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x))
    SELECT * FROM (SELECT name AS col_a, unnest((FROM names)) AS col_b FROM slots)
    LEFT JOIN defined USING (col_a, col_b)"""


def length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of the binary rating label on word count, with standard errors."""
    reviews = with_word_count(read_usable_reviews(spark, data_dir))
    labelled = reviews.withColumn("label", binary_label(F.col("star_rating")))
    return logistic_trend(labelled, WORD_COUNT, "label")


def report_review_data(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the report tables for the review charts and return their summary metrics."""
    zones = write_cleaned_reviews(spark, data_dir, root)
    report_reviews(spark, zones.cleaned, zones.report("reviews"))
    return read_summary_metrics(spark, zones.report("reviews"))


REPORT_REVIEW_DATA_SQL = f"""
    SELECT 'rows' AS report, 'all' AS item, count(*)::DOUBLE AS value FROM {sql.USABLE_REVIEWS}
    UNION ALL SELECT 'year', review_year::VARCHAR, n_reviews FROM ({REVIEWS_PER_YEAR_SQL})
    UNION ALL SELECT 'correlation', col_a || ',' || col_b, corr
    FROM ({sql.correlation_matrix_sql(sql.USABLE_REVIEWS)})"""
