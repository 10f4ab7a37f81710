"""Ranking and running totals that avoid shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"
_IS_CARRY = "_is_carry"

Order = Sequence[str | Column]


def top_n(df: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, with a 1-based ``position``."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order_by``, with a 1-based ``position``.

    Spark applies the limit in each task before the shuffle (for counts below
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups aren't shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= count)


def assign_range_slices(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Range-partition rows into similarly sized slices, with the partition ID in ``SLICE_COLUMN``.

    A skewed group spans multiple slices. Range boundaries are sampled and can change between
    evaluations, so checkpoint the result if it is read more than once.
    """
    return df.repartitionByRange(*group_by, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID for a per-slice window, avoiding hash partitioning collisions."""
    n_partitions = int(sliced_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced_df.repartitionById(n_partitions, SLICE_COLUMN)


def with_running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive running sum ``<col>_through`` and the group total ``<col>_total``.

    Rows should be unique on ``group_by`` and ``order_by``, so aggregate ties first. Each slice is
    summed independently, starting from an extra carry row that holds the sum of the group's
    preceding slices. The only window over an entire group processes one row per slice.
    """
    sliced_df = checkpoint(assign_range_slices(df, group_by, order_by))

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = sliced_df.groupBy(*group_by, SLICE_COLUMN).agg(
        *[F.sum(c).alias(c) for c in sum_cols]
    )
    carry_df = subtotals.select(
        *group_by,
        SLICE_COLUMN,
        F.lit(True).alias(_IS_CARRY),
        *[F.sum(col).over(group_window).alias(f"{col}_total") for col in sum_cols],
        *[F.sum(col).over(preceding_window).alias(col) for col in sum_cols],
    )

    running_window = (
        Window.partitionBy(*group_by, SLICE_COLUMN)
        .orderBy(F.col(_IS_CARRY).asc_nulls_last(), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{col}_through": F.sum(col).over(running_window) for col in sum_cols
    }
    totals = {
        f"{col}_total": F.first(f"{col}_total").over(running_window) for col in sum_cols
    }
    return (
        repartition_by_slice(sliced_df.unionByName(carry_df, allowMissingColumns=True))
        .withColumns(running_sums | totals)
        .filter(F.col(_IS_CARRY).isNull())
        .drop(SLICE_COLUMN, _IS_CARRY)
    )
