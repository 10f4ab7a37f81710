"""Per-feature drift between new data and the baseline data that the features were fitted on."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.ml.features import (
    REVIEW_FEATURES,
    FeatureSpace,
    FeatureSpec,
    explode_nonzero_features,
)
from starsift.sources.scratch import materialize, temporary_table
from starsift.sources.tables import create_local_dataframe


def compute_feature_drift(
    baseline_df: DataFrame, new_df: DataFrame, spec: FeatureSpec = REVIEW_FEATURES
) -> DataFrame:
    """Return both means, the baseline standard deviation and the ``shift`` for each feature.

    ``shift`` is the change in the mean, measured in baseline standard deviations. The feature space
    is fitted on the baseline only. Undefined statistics are null: the mean of no rows, the standard
    deviation of fewer than two, and the shift of a feature that is constant in the baseline.
    """
    with temporary_table(spec.hash_text(baseline_df).select(*spec.inputs)) as hashed_df:
        space = FeatureSpace.learn(hashed_df, spec)
        slots_df = create_local_dataframe(
            new_df.sparkSession, enumerate(space.slot_names), "slot int, name string"
        )
        baseline_stats_df = materialize(
            _compute_moments(hashed_df, space, slots_df, "stored")
        )
    new_stats_df = _compute_moments(new_df, space, slots_df, "new").select(
        "slot", "new_mean"
    )
    shift = F.try_divide(F.col("new_mean") - F.col("stored_mean"), F.col("stored_std"))
    return baseline_stats_df.join(new_stats_df, "slot").withColumn("shift", shift)


def _compute_moments(
    df: DataFrame, space: FeatureSpace, slots_df: DataFrame, prefix: str
) -> DataFrame:
    """Compute each feature's mean and sample standard deviation.

    Only non-zero entries are aggregated; the results are then adjusted for the implicit zeros.
    """
    n_rows, value = df.count(), F.col("value")
    grouped = explode_nonzero_features(space.encode(df)).groupBy("slot")
    nonzero_stats_df = grouped.agg(
        F.count("*").alias("holding"),
        F.avg(value).alias("mean"),
        F.when(F.min(value) < F.max(value), F.var_pop(value)).alias("variance"),
    )
    n_nonzero, mean, variance = map(F.zeroifnull, ("holding", "mean", "variance"))
    density = F.try_divide(n_nonzero, F.lit(n_rows))
    sum_squared_deviations = n_nonzero * (variance + mean * mean * (1 - density))
    return slots_df.join(nonzero_stats_df, "slot", "left").select(
        "slot",
        "name",
        (mean * density).alias(f"{prefix}_mean"),
        F.sqrt(F.try_divide(sum_squared_deviations, F.lit(n_rows - 1))).alias(
            f"{prefix}_std"
        ),
    )
