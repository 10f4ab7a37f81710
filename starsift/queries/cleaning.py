"""Queries that clean, validate and write reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.cleaning import (
    CLEAN_TEXT_COLUMNS,
    WORD_COUNT,
    clean_reviews,
    compute_cleaning_stats,
    with_word_count,
)
from starsift.operators.profiling import value_ranges
from starsift.operators.validation import ERROR_COLUMNS, split_by_validity
from starsift.plans.exports import export_in_date_order, write_partitioned_by_year
from starsift.plans.upsert import ReviewTable
from starsift.queries import sql
from starsift.schema import REVIEW_SCHEMA
from starsift.sources.tables import read_table, write_table
from starsift.sources.zones import Zones

_MERGED_COLUMNS = (*REVIEW_SCHEMA.names, *CLEAN_TEXT_COLUMNS, "delivery_id")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows dropped and non-ASCII text removed by cleaning, per category."""
    return compute_cleaning_stats(
        read_table(spark, data_dir, "reviews"), ["product_category"]
    )


CLEANING_AUDIT_SQL = f"""
    SELECT product_category, count(*) AS n_rows,
        count(*) - count(star_rating) AS n_no_rating, count(*) - count(review_body) AS n_no_body,
        count(*) FILTER (kept) AS n_kept,
        count(*) FILTER (kept AND ascii_body <> review_body) AS n_changed,
        count(*) FILTER (kept AND ascii_body = '' AND review_body <> '') AS n_emptied,
        count(*) FILTER (kept AND review_body = '') AS n_empty,
        sum(if(kept, length(review_body), 0))::BIGINT AS n_chars,
        sum(if(kept, length(review_body) - length(ascii_body), 0))::BIGINT AS n_chars_removed
    FROM (
        SELECT *, star_rating IS NOT NULL AND review_body IS NOT NULL AS kept,
            {sql.ASCII_BODY} AS ascii_body
        FROM reviews)
    GROUP BY product_category"""


def clean_text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, min and max of the cleaned headline, cleaned body and word count."""
    cleaned = with_word_count(clean_reviews(read_table(spark, data_dir, "reviews")))
    return value_ranges(cleaned, [*CLEAN_TEXT_COLUMNS, WORD_COUNT])


CLEAN_TEXT_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n,
        min({name})::VARCHAR AS min, max({name})::VARCHAR AS max
    FROM (SELECT {sql.CLEAN_TEXT}, {sql.WORD_COUNT} AS review_body_wordcount FROM {sql.USABLE_REVIEWS})"""
    for name in (*CLEAN_TEXT_COLUMNS, WORD_COUNT)
)


def validate_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine reviews with an invalid rating, body, votes, flag or date; return their errors."""
    _, invalid_reviews = split_by_validity(read_table(spark, data_dir, "reviews"))
    quarantined = write_table(
        invalid_reviews, Zones.under(spark, root).quarantine("faulty_reviews")
    )
    return quarantined.select("review_id", *ERROR_COLUMNS)


VALIDATE_REVIEWS_SQL = f"""
    SELECT review_id,
        coalesce(star_rating NOT BETWEEN 1 AND 5, true) AS bad_rating,
        coalesce(review_body = '', true) AS bad_body,
        (least(helpful_votes, total_votes) < 0 OR helpful_votes > total_votes) IS TRUE AS bad_votes,
        (vine NOT IN ('Y', 'N') OR verified_purchase NOT IN ('Y', 'N')) IS TRUE AS bad_flag,
        review_date IS NOT NULL AND {sql.REVIEW_DAY} IS NULL AS bad_date
    FROM reviews
    WHERE bad_rating OR bad_body OR bad_votes OR bad_flag OR bad_date"""


def write_cleaned_by_year(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cleaned reviews partitioned by year and return the written rows."""
    return write_partitioned_by_year(
        read_table(spark, data_dir, "reviews"), Zones.under(spark, root).cleaned
    )


WRITE_CLEANED_BY_YEAR_SQL = f"""
    SELECT *, {sql.CLEAN_TEXT}, year({sql.REVIEW_DAY})::INT AS review_year FROM {sql.USABLE_REVIEWS}"""


def sort_reviews_by_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export all reviews sorted by date and return each review's position in the export."""
    output_path = Zones.under(spark, root).export("reviews_by_date")
    exported = export_in_date_order(read_table(spark, data_dir, "reviews"), output_path)
    return exported.select("position", "review_day", "review_id")


SORT_REVIEWS_BY_DATE_SQL = f"""
    SELECT row_number() OVER (ORDER BY review_day NULLS FIRST, review_id) AS position, *
    FROM (SELECT {sql.REVIEW_DAY} AS review_day, review_id FROM reviews)"""


def upsert_cleaned_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the cleaned reviews, upsert the feed in four batches, and return the merged table."""
    return _build_merged_table(spark, data_dir, root).read().select(*_MERGED_COLUMNS)


UPSERT_CLEANED_REVIEWS_SQL = f"""
    WITH winners AS (
        SELECT * EXCLUDE (submitted_at, received_at) FROM review_feed
        WHERE star_rating IS NOT NULL AND review_body IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY submitted_at DESC NULLS LAST, delivery_id DESC) = 1)
    SELECT * EXCLUDE (delivery_id), {sql.CLEAN_TEXT}, delivery_id
    FROM (
        SELECT * FROM {sql.USABLE_REVIEWS} ANTI JOIN winners USING (review_id)
        UNION ALL BY NAME SELECT * FROM winners)"""


def compact_cleaned_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the feed and compact the table into a new snapshot that can be read without a join."""
    table = _build_merged_table(spark, data_dir, root)
    table.compact()
    return table.read().select(*_MERGED_COLUMNS)


COMPACT_CLEANED_REVIEWS_SQL = UPSERT_CLEANED_REVIEWS_SQL


def _build_merged_table(
    spark: SparkSession, data_dir: str, root: str | None
) -> ReviewTable:
    table = ReviewTable(spark, Zones.under(spark, root).cleaned)
    table.create(read_table(spark, data_dir, "reviews"))
    table.merge_backlog(read_table(spark, data_dir, "review_feed"), batches=4)
    return table
