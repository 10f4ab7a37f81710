"""Streaming jobs that maintain small count tables. Read them with ``runner.read_counts``.

Late rows are always counted, so there is no watermark. The aggregates need one state row per day
and group. Detecting duplicates and edits needs a few dozen bytes of on-disk state per submission
or review; each micro-batch writes only the state for its own rows.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.dates import parse_date, utc_date
from starsift.functions.labels import is_positive
from starsift.operators.cleaning import has_required_values, drop_incomplete_reviews
from starsift.operators.evaluation import (
    accuracy,
    confusion_counts,
    get_labelled_scores,
)
from starsift.operators.volume import FIRST_YEAR
from starsift.schema import FEED_SCHEMA, SCORE_LOG_SCHEMA
from starsift.streaming.runner import (
    StreamOptions,
    write_counts_stream,
    write_deduplicated_counts_stream,
    stream_table,
)
from starsift.streaming.state import deduplicate_stream


def monitor_daily_volume(
    spark: SparkSession, feed_path: str, table: str, options: StreamOptions
) -> StreamingQuery:
    """Count deliveries, distinct submissions, unusable and late rows per UTC day and category.

    A delivery is late if it arrived on a later day than it was submitted. Deliveries with a null
    ``submitted_at`` are excluded.
    """
    group_cols = ["submitted_day", "product_category"]
    day = utc_date(F.col("submitted_at"))
    deliveries = stream_table(spark, feed_path, FEED_SCHEMA, options).dropna(
        subset=["submitted_at"]
    )
    delivery_events = deliveries.select(
        day.alias("submitted_day"),
        "product_category",
        F.lit(True).alias("is_delivery"),
        (~has_required_values(deliveries)).alias("is_unusable"),
        (utc_date(F.col("received_at")) > day).alias("is_late"),
    )
    # Streaming doesn't support distinct counts, so union in one extra row per distinct submission.
    submissions = deliveries.select("review_id", "submitted_at", "product_category")
    submission_events = deduplicate_stream(submissions).select(
        day.alias("submitted_day"),
        "product_category",
        F.lit(False).alias("is_delivery"),
    )
    counts = (
        delivery_events.unionByName(submission_events, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.count_if("is_delivery").alias("n_deliveries"),
            F.count_if(~F.col("is_delivery")).alias("n_submissions"),
            F.count_if("is_unusable").alias("n_unusable"),
            F.count_if("is_late").alias("n_late"),
        )
    )
    return write_counts_stream(counts, table, options, large_state=True)


def monitor_yearly_volume(
    spark: SparkSession, feed_path: str, table: str, options: StreamOptions
) -> StreamingQuery:
    """Count total and positive reviews per year since 2000, using each one's latest usable version.

    An edit retracts the previous version's contribution to the counts. A late-arriving older
    version is ignored. Null timestamps sort first, and the later delivery wins ties.
    """
    deliveries = drop_incomplete_reviews(
        stream_table(spark, feed_path, FEED_SCHEMA, options)
    )
    year = F.year(parse_date(F.col("review_date")))
    contribution = F.struct(
        year.alias("review_year"),
        F.lit(1).cast("long").alias("n_reviews"),
        is_positive(F.col("star_rating")).cast("long").alias("n_positive"),
    )
    # A version without a valid date isn't counted, but still supersedes older versions.
    counted = F.when(year >= FIRST_YEAR, contribution).alias("counted")
    version = F.struct("submitted_at", "delivery_id", counted).alias("version")
    versions = deliveries.select(F.col("review_id").alias("key"), version)
    return write_deduplicated_counts_stream(versions, ["review_year"], table, options)


def monitor_model_quality(
    spark: SparkSession, score_log: str, table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain each classifier's confusion counts and accuracy per UTC scoring day."""
    log_df = stream_table(spark, score_log, SCORE_LOG_SCHEMA, options).dropna(
        subset=["scored_at"]
    )
    scores = get_labelled_scores(log_df).withColumn(
        "scored_day", utc_date(F.col("scored_at"))
    )
    counts = confusion_counts(scores, ["model_name", "scored_day"])
    return write_counts_stream(
        counts.withColumn("accuracy", accuracy()), table, options
    )
