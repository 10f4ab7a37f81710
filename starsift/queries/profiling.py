"""Data profiling queries for the input tables, before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starsift.operators import profiling
from starsift.operators.cleaning import REQUIRED_COLUMNS, with_word_count
from starsift.operators.distribution import describe_approximate, describe_exact
from starsift.operators.line_profiling import audit_lines
from starsift.operators.ordering import top_n_per_group, top_n
from starsift.plans.reporting import REVIEW_MEASURES
from starsift.queries import sql
from starsift.queries.inputs import read_usable_reviews
from starsift.schema import REVIEW_SCHEMA, SCORE_LOG_SCHEMA
from starsift.sources.tables import read_table

_INTEGER_FIELDS = [
    field for field in REVIEW_SCHEMA if isinstance(field.dataType, IntegralType)
]
_TIE_BREAKERS = ("review_id", "star_rating", "review_headline")


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the review table's columns with their data type, kind and non-null count."""
    return profiling.column_overview(read_table(spark, data_dir, "reviews"))


COLUMN_INFO_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type,
        '{"integer" if field in _INTEGER_FIELDS else "text"}' AS kind, count(*) AS n_rows,
        count({field.name}) AS n_present, count({field.name}) < count(*) AS has_missing
    FROM reviews""" for position, field in enumerate(REVIEW_SCHEMA, start=1)
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each numeric review column."""
    return describe_exact(read_table(spark, data_dir, "reviews"))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
        quantile_cont(x, 0.75) AS q75, max(x) AS max
    FROM (SELECT {field.name}::DOUBLE AS x FROM reviews)"""
    for field in _INTEGER_FIELDS
)


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the review table: data type, missing values and summary statistics."""
    return profiling.profile_table(read_table(spark, data_dir, "reviews"))


PROFILE_REVIEWS_SQL = f"""
    SELECT * EXCLUDE (n), (
        SELECT count(*) FROM reviews
        WHERE {" OR ".join(f"{name} IS NULL" for name in REVIEW_SCHEMA.names)}) AS n_incomplete_rows
    FROM ({COLUMN_INFO_SQL}) LEFT JOIN ({DESCRIBE_NUMERIC_SQL}) USING (column_name)"""


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating, votes and word count per category in one scan, with approximate quartiles."""
    reviews = with_word_count(read_table(spark, data_dir, "reviews"))
    measures = reviews.withColumns(
        {name: F.col(name).cast("long") for name in REVIEW_MEASURES}
    )
    return describe_approximate(measures, REVIEW_MEASURES, ["product_category"])


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every column of the score log."""
    return profiling.missing_counts(read_table(spark, data_dir, "score_log"))


MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS n_null,
        count(*) FILTER ({"isnan(probability)" if name == "probability" else "false"}) AS n_nan,
        n_null + n_nan AS n_missing,
        count(*) FILTER (isnan(probability) OR
            {" OR ".join(f"{column} IS NULL" for column in SCORE_LOG_SCHEMA.names)}
        ) AS n_incomplete_rows
    FROM score_log""" for name in SCORE_LOG_SCHEMA.names
)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by missing-value pattern, to distinguish truncated records from isolated nulls."""
    return profiling.missing_patterns(
        read_table(spark, data_dir, "reviews"), REQUIRED_COLUMNS
    )


MISSING_PATTERNS_SQL = f"""
    SELECT coalesce(array_to_string(names, ','), '') AS missing_columns,
        len(names)::INT AS n_missing_columns, count(*) AS n_rows,
        list_has_any(names, ['star_rating', 'review_body']) AS dropped
    FROM (
        SELECT list_filter(
            [{", ".join(f"if({name} IS NULL, '{name}', '')" for name in REVIEW_SCHEMA.names)}],
            lambda name: name <> '') AS names
        FROM reviews)
    GROUP BY names"""


def audit_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines per landing file, which readers will skip, pad, truncate or null out."""
    return audit_lines(read_table(spark, data_dir, "landing_lines"))


_BAD_INTEGER = " OR ".join(
    f"""(f[{position}] <> '' AND NOT (regexp_full_match(f[{position}], '[+-]?[0-9]+')
        AND try_cast(f[{position}] AS {field.dataType.simpleString()}) IS NOT NULL))"""
    for position, field in enumerate(REVIEW_SCHEMA, start=1)
    if field in _INTEGER_FIELDS
)
AUDIT_LANDING_LINES_SQL = f"""
    SELECT file_name, count(*) AS n_lines,
        count(*) FILTER (shape = 'header') AS n_header,
        count(*) FILTER (shape = 'blank') AS n_blank,
        count(*) FILTER (shape = 'record' AND len(f) < 15) AS n_short,
        count(*) FILTER (shape = 'record' AND len(f) = 15) AS n_whole,
        count(*) FILTER (shape = 'record' AND len(f) > 15) AS n_long,
        count(*) FILTER (shape = 'record' AND ({_BAD_INTEGER})) AS n_bad_integer,
        count(*) FILTER (len(list_filter(f, lambda x: regexp_full_match(x, '"[^"]*'))) > 0)
            AS n_open_quote
    FROM (
        SELECT file_name, string_split(line, chr(9)) AS f, CASE
            WHEN f = {REVIEW_SCHEMA.names} THEN 'header'
            WHEN trim(line, ' ' || chr(9)) = '' THEN 'blank'
            ELSE 'record' END AS shape
        FROM landing_lines)
    GROUP BY file_name"""


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 reviews by total votes as a deterministic preview of the table."""
    reviews = read_table(spark, data_dir, "reviews")
    projected = reviews.select(
        "review_id", "total_votes", "star_rating", "review_headline"
    )
    sort_keys = [
        F.desc_nulls_last("total_votes"),
        *map(F.asc_nulls_last, _TIE_BREAKERS),
    ]
    return top_n(projected, sort_keys, 20)


PREVIEW_REVIEWS_SQL = """
    SELECT row_number() OVER (
            ORDER BY total_votes DESC, review_id, star_rating, review_headline)::INT AS position,
        review_id, total_votes, star_rating, review_headline
    FROM reviews QUALIFY position <= 20"""


def top_reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five usable reviews per product by helpful votes."""
    output_columns = ["review_id", "helpful_votes", "star_rating", "review_headline"]
    sort_keys = [
        F.desc_nulls_last("helpful_votes"),
        *map(F.asc_nulls_last, _TIE_BREAKERS),
    ]
    reviews = read_usable_reviews(spark, data_dir).select("product_id", *output_columns)
    return top_n_per_group(reviews, ["product_id"], sort_keys, 5).select(
        "product_id", "position", *output_columns
    )


TOP_REVIEWS_PER_PRODUCT_SQL = f"""
    SELECT product_id, row_number() OVER (PARTITION BY product_id
            ORDER BY helpful_votes DESC, review_id, star_rating, review_headline)::INT AS position,
        review_id, helpful_votes, star_rating, review_headline
    FROM {sql.USABLE_REVIEWS} QUALIFY position <= 5"""
