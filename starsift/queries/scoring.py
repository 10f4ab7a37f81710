"""Review scoring with a saved classifier."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.labels import is_positive
from starsift.ml.export import export_model
from starsift.ml.features import prepare_scoring_data
from starsift.ml.model import LinearModel
from starsift.ml.training import RIDGE, fit_classifier
from starsift.queries import sql
from starsift.queries.inputs import read_labelled_reviews, read_usable_reviews
from starsift.sources.tables import read_table, repartition_if_small
from starsift.sources.zones import Zones


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every review with a non-null body, rated or not, using the saved classifier."""
    model = LinearModel.from_table(read_table(spark, data_dir, "saved_model"))
    scored = model.score_reviews(
        repartition_if_small(read_table(spark, data_dir, "reviews"))
    )
    return scored.select("review_id", "margin", "probability", "prediction")


SCORE_WITH_SAVED_MODEL_SQL = f"""
    SELECT review_id, margin, probability, prediction
    FROM {sql.saved_model_scores_sql("(SELECT * FROM reviews WHERE review_body IS NOT NULL)")}"""


def score_with_exported_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the saved classifier to MLlib format and score the reviews using only MLlib."""
    export_path = Zones.under(spark, root).export("mllib_model")
    export_model(
        spark,
        LinearModel.from_table(read_table(spark, data_dir, "saved_model")),
        export_path,
    )
    scored = PipelineModel.load(export_path).transform(
        repartition_if_small(read_table(spark, data_dir, "reviews"))
    )
    return scored.select(
        "review_id",
        vector_to_array(F.col("rawPrediction"))[1].alias("margin"),
        vector_to_array(F.col("probability"))[1].alias("probability"),
        "prediction",
    )


SCORE_WITH_EXPORTED_MODEL_SQL = SCORE_WITH_SAVED_MODEL_SQL


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved classifier's predicted sentiment with star ratings for each product."""
    model = LinearModel.from_table(read_table(spark, data_dir, "saved_model"))
    scored = model.score_reviews(
        repartition_if_small(read_usable_reviews(spark, data_dir))
    )
    return scored.groupBy("product_id").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(is_positive(F.col("star_rating"))).alias("n_positive"),
        F.count_if(F.col("prediction") == 1).alias("n_predicted_positive"),
        F.avg("probability").alias("mean_probability"),
    )


PRODUCT_SENTIMENT_SQL = f"""
    SELECT product_id, count(*) AS n_reviews, count(*) FILTER (star_rating >= 4) AS n_positive,
        count(*) FILTER (margin > 0) AS n_predicted_positive, avg(probability) AS mean_probability
    FROM {sql.saved_model_scores_sql(sql.USABLE_REVIEWS)} GROUP BY product_id"""


def save_reload_and_score(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Train, save and reload a classifier, then score the feed from its raw text.

    ``probability_before`` is the score from the in-memory model, before serialization.
    """
    model_path = Zones.under(spark, root).model
    trained_model = fit_classifier(read_labelled_reviews(spark, data_dir), RIDGE)
    trained_model.save(spark, model_path)
    reloaded_model = LinearModel.load(spark, model_path)

    feed = prepare_scoring_data(
        repartition_if_small(read_table(spark, data_dir, "review_feed"))
    )
    hashed = reloaded_model.space.spec.hash_text(feed)
    original_scores = trained_model.score(hashed).withColumnRenamed(
        "probability", "probability_before"
    )
    scored = reloaded_model.score(original_scores)
    return scored.select(
        "delivery_id", "probability", "probability_before", "prediction"
    )
