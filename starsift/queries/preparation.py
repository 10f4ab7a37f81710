"""Training data preparation: column selection, filtering, sampling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.draws import in_sample
from starsift.ml import features
from starsift.operators.cleaning import (
    filter_by_char_count,
    filter_by_word_count,
    with_clean_text,
)
from starsift.operators.sampling import SplitConfig, sample_rows
from starsift.queries import sql
from starsift.queries.inputs import read_usable_reviews


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select training columns from usable reviews, with cleaned text, counts as doubles and a label."""
    return features.prepare_training_data(
        with_clean_text(read_usable_reviews(spark, data_dir))
    )


MODELLING_ROWS_SQL = f"""
    SELECT review_id, star_rating, product_category, vine, verified_purchase, review_body,
        {sql.CLEAN_TEXT},
        coalesce(helpful_votes, 0)::DOUBLE AS helpful_votes,
        coalesce(total_votes, 0)::DOUBLE AS total_votes,
        {sql.WORD_COUNT}::DOUBLE AS review_body_wordcount, {sql.LABEL} AS label
    FROM {sql.USABLE_REVIEWS}"""


def filter_min_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable reviews whose cleaned body is longer than 10 characters."""
    filtered = filter_by_char_count(
        with_clean_text(read_usable_reviews(spark, data_dir))
    )
    return filtered.select("review_id", "clean_review_body", "n_chars")


FILTER_MIN_CHARS_SQL = f"""
    SELECT review_id, {sql.ASCII_BODY} AS clean_review_body,
        length(clean_review_body)::INT AS n_chars
    FROM {sql.USABLE_REVIEWS} WHERE n_chars > 10"""


def filter_min_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usable reviews whose body has more than five words."""
    filtered = filter_by_word_count(read_usable_reviews(spark, data_dir))
    return filtered.select("review_id", "review_body", "review_body_wordcount")


FILTER_MIN_WORDS_SQL = f"""
    SELECT review_id, review_body, {sql.WORD_COUNT}::INT AS review_body_wordcount
    FROM {sql.USABLE_REVIEWS} WHERE review_body_wordcount > 5"""


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% Bernoulli sample of the usable reviews."""
    return sample_rows(read_usable_reviews(spark, data_dir))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the usable reviews 70/30 into train and test sets with disjoint review IDs."""
    return (
        SplitConfig()
        .assign(modelling_rows(spark, data_dir))
        .select("review_id", "label", "split")
    )


SPLIT_TRAIN_TEST_SQL = f"""
    SELECT review_id, {sql.LABEL} AS label, if({sql.sampling_hash_sql("split")} < 0.7, 'train', 'test') AS split
    FROM {sql.USABLE_REVIEWS}"""


def keyed_sample_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable review a sample flag, split and fold, determined only by its ID."""
    is_sampled = in_sample(F.col("review_id")).alias("in_sample")
    split_reviews = SplitConfig().assign(read_usable_reviews(spark, data_dir))
    return split_reviews.select("review_id", is_sampled, "split", "fold")


KEYED_SAMPLE_SPLIT_FOLDS_SQL = f"""
    SELECT review_id, {sql.sampling_hash_sql("sample")} < 0.1 AS in_sample,
        if({sql.sampling_hash_sql("split")} < 0.7, 'train', 'test') AS split,
        if(split = 'train', floor(3 * ({sql.sampling_hash_sql("fold")}))::INT, NULL) AS fold
    FROM {sql.USABLE_REVIEWS}"""
