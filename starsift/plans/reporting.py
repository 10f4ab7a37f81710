"""Reporting jobs: publish chart data as small Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.draws import TEST, TRAIN
from starsift.ml.features import REVIEW_FEATURES
from starsift.ml.model import LinearModel
from starsift.operators.cleaning import CLEAN_TEXT_COLUMNS, WORD_COUNT, with_word_count
from starsift.operators.correlation import correlation_matrix, encoded_correlation
from starsift.operators.profiling import value_ranges
from starsift.operators.roc import roc_grid
from starsift.operators.trend import prediction_trend
from starsift.operators.volume import (
    monthly_sentiment,
    weekday_volume,
    with_calendar_columns,
    yearly_volume,
)
from starsift.plans.cleaning import read_cleaned
from starsift.sources.scratch import temporary_table
from starsift.sources.tables import (
    create_local_dataframe,
    publish_tables,
    read_published,
)

# Numeric review columns used for profiling and pairwise correlation.
REVIEW_MEASURES = ("star_rating", "helpful_votes", "total_votes", WORD_COUNT)


def report_reviews(spark: SparkSession, cleaned: str, output: str) -> None:
    """Publish the row count, text ranges, volume over time and correlations of cleaned reviews."""
    reviews = read_cleaned(spark, cleaned)
    spec = REVIEW_FEATURES
    # Text dominates the data size, so count words once and run the reports on this narrow table.
    measures = with_word_count(reviews).select(
        "review_date", *spec.categorical, *REVIEW_MEASURES
    )
    text_ranges = value_ranges(reviews, CLEAN_TEXT_COLUMNS)
    with temporary_table(with_calendar_columns(measures)) as facts:
        tables = {
            "row_count": facts.agg(F.count("*").alias("n_rows")),
            "text_summary": text_ranges.union(value_ranges(facts, [WORD_COUNT])),
            "yearly_volume": yearly_volume(facts),
            "monthly_sentiment": monthly_sentiment(facts),
            "weekday_volume": weekday_volume(facts),
            "correlation": correlation_matrix(facts, REVIEW_MEASURES),
            "encoded_correlation": encoded_correlation(
                facts, spec.categorical, spec.numeric
            ),
        }
        publish_tables(spark, output, tables)


def read_summary_metrics(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the published row count, yearly volume and correlations as ``(report, item, value)``."""
    metric_specs = [
        ("rows", "row_count", F.lit("all"), "n_rows"),
        ("year", "yearly_volume", F.col("review_year").cast("string"), "n_reviews"),
        ("correlation", "correlation", F.concat_ws(",", "col_a", "col_b"), "corr"),
    ]
    row_count, yearly_counts, correlations = (
        read_published(spark, report_path, table).select(
            F.lit(name).alias("report"),
            item.alias("item"),
            F.col(value_col).cast("double").alias("value"),
        )
        for name, table, item, value_col in metric_specs
    )
    return row_count.union(yearly_counts).union(correlations)


def report_model(model: LinearModel, examples: DataFrame, output: str) -> None:
    """Publish a model's ``roc_curves`` per split, its ``parameters`` and its ``prediction_trend``.

    ``examples`` must contain the model inputs, ``label`` and ``split``. The trend uses test rows.
    """
    spark = examples.sparkSession
    scored = model.score(examples).select("split", "label", "probability", "prediction")
    with temporary_table(scored) as scores:
        tables = {
            "roc_curves": roc_grid(
                scores,
                create_local_dataframe(spark, [(TRAIN,), (TEST,)], "split string"),
            ),
            "parameters": model.parameter_table(spark),
            "prediction_trend": prediction_trend(scores.filter(F.col("split") == TEST)),
        }
        publish_tables(spark, output, tables)
