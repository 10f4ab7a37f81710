"""Pearson correlation matrices as ``(col_a, col_b, corr)`` rows, each computed in a single scan.

Correlations involving a constant column are undefined and returned as null, even on the diagonal.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import evaluate_once
from starsift.functions.slots import category_feature_name, category_slot_column
from starsift.sources.scratch import checkpoint
from starsift.sources.tables import create_local_dataframe

# Number of blocks per axis of the encoded matrix. Block pairs are distributed across tasks.
_BLOCKS_PER_SIDE = 16


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Correlate every ordered pair of ``columns`` per group, skipping rows where any is missing."""
    measures_df = df.select(
        *group_by, evaluate_once(F.struct(*columns)).alias("measures")
    )
    complete_df = measures_df.select(*group_by, "measures.*").dropna(
        subset=list(columns)
    )
    # Detect constant columns with min/max, since rounding can leave their merged variance nonzero.
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in columns
    ]
    covariances = {
        frozenset(pair): F.covar_pop(*pair) for pair in combinations(columns, 2)
    }
    cells = [
        covariances.get(frozenset(pair), F.lit(None))
        for pair in product(columns, repeat=2)
    ]
    moments = complete_df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.array(*stddevs).alias("deviations"),
        F.array(*cells).alias("cells"),
    )

    names = F.lit(list(columns))
    a, b = _unravel_index(F.col("cell"), len(columns))
    scale = F.get("deviations", a) * F.get("deviations", b)
    return moments.select(
        "*", F.posexplode("cells").alias("cell", "covariance")
    ).select(
        *group_by,
        names[a].alias("col_a"),
        names[b].alias("col_b"),
        "n_rows",
        _clamped_correlation(F.col("covariance"), scale, on_diagonal=a == b).alias(
            "corr"
        ),
    )


def encoded_correlation(
    df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute the correlation matrix of one-hot encoded categories and numeric columns (null as 0).

    The one-hot columns are never built. A single scan computes the count, means and centred
    co-moments for each combination of category values, and these are merged into overall moments.
    """
    values = [F.zeroifnull(F.col(name).cast("double")) for name in numeric]
    moments = checkpoint(
        df.groupBy(*categorical).agg(
            F.count("*").alias("n_rows"),
            F.array(*map(F.avg, values)).alias("means"),
            F.array(*map(F.min, values)).alias("least"),
            F.array(*map(F.max, values)).alias("greatest"),
            F.array(*[F.covar_pop(a, b) for a, b in product(values, repeat=2)]).alias(
                "within"
            ),
        )
    )
    n, indices = F.col("n_rows"), range(len(numeric))
    n_rows, global_means, has_variance = moments.agg(
        F.sum(n),
        F.array(*[F.sum(n * F.get("means", i)) / F.sum(n) for i in indices]),
        F.array(
            *[F.min(F.get("least", i)) < F.max(F.get("greatest", i)) for i in indices]
        ),
    ).first()
    products = _sum_feature_products(moments, categorical, numeric, global_means)

    required_features = [
        (name,)
        for name in [
            *(category_feature_name(col, None) for col in categorical),
            *numeric,
        ]
    ]
    constant_cols = [
        name for name, varies in zip(numeric, has_variance, strict=True) if not varies
    ]
    total = F.zeroifnull(F.sum("total"))
    centred_norm = F.sqrt(
        F.greatest(F.sum("product") - total * (total / n_rows), F.lit(0.0))
    )
    stats_df = (
        products.filter("col_a = col_b")
        .unionByName(
            create_local_dataframe(df.sparkSession, required_features, "col_a string"),
            True,
        )
        .groupBy("col_a")
        .agg(total, F.when(~F.col("col_a").isin(constant_cols), centred_norm))
    )
    cells = _replicate_across_blocks(stats_df, "a", "b").join(
        _replicate_across_blocks(stats_df, "b", "a"), ["block_a", "block_b"]
    )
    covariance = F.zeroifnull("product") - F.col("total_a") * F.col("total_b") / n_rows
    scale = F.col("spread_a") * F.col("spread_b")
    on_diagonal = F.col("col_a") == F.col("col_b")
    return cells.join(products, ["col_a", "col_b"], "left").select(
        "col_a",
        "col_b",
        _clamped_correlation(covariance, scale, on_diagonal).alias("corr"),
    )


def _sum_feature_products(
    moments: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    global_means: list[float],
) -> DataFrame:
    """Return the sum of products and the sum of the first feature for each co-occurring pair.

    Numeric features are centred on their global means to avoid catastrophic cancellation.
    """
    names = F.array(*map(category_slot_column, categorical), *map(F.lit, numeric))
    centred_means = [
        F.get("means", i) - global_mean for i, global_mean in enumerate(global_means)
    ]
    means = F.array(*[F.lit(1.0)] * len(categorical), *centred_means)
    offset = len(categorical)
    size, n = offset + len(numeric), F.col("n_rows")
    a, b = _unravel_index(F.col("cell"), size)
    cov = F.when(
        F.least(a, b) >= offset,
        F.get("within", (a - offset) * len(numeric) + b - offset),
    )
    return (
        moments.withColumn(
            "cell", F.explode(F.sequence(F.lit(0), F.lit(size * size - 1)))
        )
        .groupBy(names[a].alias("col_a"), names[b].alias("col_b"))
        .agg(
            F.sum(n * (means[a] * means[b] + F.zeroifnull(cov))).alias("product"),
            F.sum(n * means[a]).alias("total"),
        )
    )


def _replicate_across_blocks(
    stats_df: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash one axis's features into blocks and replicate them for each block of the other axis."""
    return stats_df.toDF(f"col_{side}", f"total_{side}", f"spread_{side}").select(
        "*",
        F.pmod(F.hash(f"col_{side}"), F.lit(_BLOCKS_PER_SIDE)).alias(f"block_{side}"),
        F.explode(F.sequence(F.lit(0), F.lit(_BLOCKS_PER_SIDE - 1))).alias(
            f"block_{other_side}"
        ),
    )


def _unravel_index(flat_index: Column, size: int) -> tuple[Column, Column]:
    """Convert a row-major flat index to the row and column indices of a square matrix."""
    return F.floor(flat_index / size).cast("int"), flat_index % size


def _clamped_correlation(
    covariance: Column, scale: Column, on_diagonal: Column
) -> Column:
    """Return the correlation, clamped to [-1, 1] against rounding and exactly 1 on the diagonal."""
    corr = F.try_divide(F.when(on_diagonal, scale).otherwise(covariance), scale)
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)
