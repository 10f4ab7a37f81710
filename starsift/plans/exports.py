"""Export jobs: write reviews partitioned by year or sorted by date for downstream consumers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import parse_date
from starsift.operators.cleaning import drop_incomplete_reviews, with_clean_text
from starsift.sources.scratch import materialize
from starsift.sources.tables import broadcast_if_small, write_table


def write_partitioned_by_year(reviews: DataFrame, output_path: str) -> DataFrame:
    """Clean reviews, write them partitioned by ``review_year`` and return the written table.

    Reviews without a valid date go to the null partition. Fails if the output already exists.
    """
    year = F.year(parse_date(F.col("review_date")))
    with_year = drop_incomplete_reviews(reviews).withColumn("review_year", year)
    # Rebalancing avoids a small file per task and year, and splits skewed years across tasks.
    # Clean the text afterwards so that only one copy of it is shuffled.
    rebalanced = with_year.hint("rebalance", "review_year")
    return write_table(
        with_clean_text(rebalanced), output_path, partition_by=["review_year"]
    )


def export_in_date_order(reviews: DataFrame, output_path: str) -> DataFrame:
    """Write reviews globally sorted by ``review_day`` (nulls first), then ``review_id``.

    Returns the written rows with a 1-based ``position``. Fails if the output already exists.
    """
    with_date = reviews.withColumn("review_day", parse_date(F.col("review_date")))
    # A unique tiebreaker lets the sort spread even duplicates of a single review across tasks.
    with_tiebreaker = with_date.withColumn("_tie", F.monotonically_increasing_id())
    ordered = with_tiebreaker.orderBy("review_day", "review_id", "_tie").drop("_tie")
    return _with_stored_position(write_table(ordered, output_path))


def _with_stored_position(stored: DataFrame) -> DataFrame:
    """Number rows in file order: the row's index in its file plus the row count of earlier files.

    This avoids a second sort, and the window only processes one row per file.
    """
    with_metadata = stored.withColumns(
        {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    )
    partition_id, file_index = (
        F.regexp_extract("_file", r"^part-([0-9]+)-.*-c([0-9]+)\.", group).cast("long")
        for group in (1, 2)
    )
    window = Window.orderBy(partition_id, file_index).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_counts = with_metadata.groupBy("_file").count()
    offsets = row_counts.select(
        "_file", F.zeroifnull(F.sum("count").over(window)).alias("_before")
    )
    position = (F.col("_before") + F.col("_row") + 1).alias("position")
    with_offsets = with_metadata.join(broadcast_if_small(materialize(offsets)), "_file")
    return with_offsets.select(position, *stored.columns)
