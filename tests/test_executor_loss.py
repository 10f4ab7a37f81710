"""Check that results are unchanged after executors lose their shuffle files and cached blocks."""

import pytest
from pyspark.ml.classification import LogisticRegression

from starsift.queries.catalog import discover_analyses
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark):
    """Invalidate all shuffle output and cached blocks, as the scheduler does for a lost executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name",
    ["describe_numeric", "area_under_roc", "best_f1_threshold", "encoded_correlation"],
)
def test_result_is_recomputed_after_executor_loss(
    spark, awkward_dir, many_slices, name
):
    result_df = discover_analyses()[name](spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)


def test_fit_reads_from_shared_storage_after_executor_loss(
    spark, awkward_dir, monkeypatch
):
    analysis = discover_analyses()["ridge_coefficients"]
    original_fit = LogisticRegression.fit
    expected = analysis(spark, awkward_dir).collect()

    def fit_after_executor_loss(estimator, df):
        simulate_executor_loss(spark)
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", fit_after_executor_loss)
    assert_same_rows(analysis(spark, awkward_dir).collect(), expected)
