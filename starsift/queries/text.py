"""Tokenization, hashed term counts, TF-IDF and vocabulary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.vectors import active_indices, active_values
from starsift.ml.features import FeatureSpace, FeatureSpec, build_idf_table
from starsift.operators import vocabulary
from starsift.operators.tokens import (
    with_term_counts,
    with_whitespace_tokens,
    with_word_tokens,
)
from starsift.queries import sql
from starsift.queries.inputs import read_labelled_reviews
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each cleaned review body into lowercase words."""
    return _read_tokenized(spark, data_dir).select("review_id", "tokens")


WORD_TOKENS_SQL = f"SELECT review_id, {sql.TOKENS} AS tokens FROM {sql.USABLE_REVIEWS}"


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cleaned review body on whitespace, leaving punctuation attached."""
    return with_whitespace_tokens(read_labelled_reviews(spark, data_dir)).select(
        "review_id", "tokens"
    )


WHITESPACE_TOKENS_SQL = rf"""
    SELECT review_id,
        if(text <> '' AND rtrim(text) = '', [], string_split(rtrim(text), ' ')) AS tokens
    FROM (
        SELECT review_id, regexp_replace(lower({sql.ASCII_BODY}), '[\t-\r]', ' ', 'g') AS text
        FROM {sql.USABLE_REVIEWS})"""


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's hash buckets in ascending order, with their term counts."""
    counts = F.col("term_counts")
    return with_term_counts(_read_tokenized(spark, data_dir)).select(
        "review_id",
        active_indices(counts).alias("buckets"),
        active_values(counts).cast("array<int>").alias("counts"),
    )


HASHED_TERM_COUNTS_SQL = f"""
    WITH {sql.hashed_terms_ctes("usable", sql.USABLE_REVIEWS)}
    SELECT review_id, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts
    FROM usable LEFT JOIN (
        SELECT row_id, list(bucket ORDER BY bucket) AS buckets,
            list(term_count ORDER BY bucket) AS counts
        FROM usable_terms GROUP BY row_id) USING (row_id)"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inverse document frequency of every hash bucket over all usable reviews."""
    return build_idf_table(read_labelled_reviews(spark, data_dir))


IDF_WEIGHTS_SQL = f"""
    WITH {sql.hashed_terms_ctes("learned", sql.USABLE_REVIEWS)}
    SELECT bucket::INT AS bucket, count(row_id) AS n_rows,
        if(n_rows < 5, 0, ln(((SELECT count(*) FROM learned) + 1) / (n_rows + 1))) AS idf
    FROM range(8192) AS every(bucket) LEFT JOIN learned_terms USING (bucket) GROUP BY 1"""


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term count and TF-IDF weight per review and bucket, omitting zero weights."""
    text_spec = FeatureSpec(categorical=(), numeric=())
    # Fitting and applying IDF both read the counts; materializing is cheaper than hashing twice.
    hashed = text_spec.hash_text(read_labelled_reviews(spark, data_dir))
    counts = materialize(hashed.select("review_id", "term_counts"))
    entries = F.arrays_zip(
        active_indices(F.col("term_counts")).alias("bucket"),
        active_values(F.col("term_counts")).cast("array<int>").alias("term_count"),
        active_values(F.col("tf_idf")).alias("weight"),
    )
    weighted = FeatureSpace.learn(counts, text_spec).with_tf_idf(counts)
    return weighted.select("review_id", F.inline(entries)).filter(F.col("weight") != 0)


TF_IDF_WEIGHTS_SQL = f"""
    WITH {sql.hashed_terms_ctes("usable", sql.USABLE_REVIEWS)}
    SELECT review_id, bucket, term_count, term_count * idf AS weight
    FROM usable JOIN usable_terms USING (row_id) JOIN ({IDF_WEIGHTS_SQL}) USING (bucket)
    WHERE idf <> 0"""


def bucket_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent token and collision statistics for each hash bucket."""
    return vocabulary.bucket_vocabulary(_read_tokenized(spark, data_dir))


BUCKET_VOCABULARY_SQL = f"""
    WITH {sql.hashed_terms_ctes("usable", sql.USABLE_REVIEWS)}
    SELECT bucket, count(*) AS n_tokens, sum(n)::BIGINT AS n_occurrences,
        first(token ORDER BY n DESC, token) AS top_token, max(n) AS top_occurrences
    FROM (SELECT token, count(*) AS n FROM usable_tokens GROUP BY token)
    JOIN usable_buckets USING (token) GROUP BY bucket"""


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's vocabulary size to help choose the number of hash buckets."""
    return vocabulary.vocabulary_size(
        _read_tokenized(spark, data_dir), ["product_category"]
    )


def term_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each token's presence and the binary rating label."""
    return vocabulary.term_label_correlation(_read_tokenized(spark, data_dir))


TERM_LABEL_CORRELATION_SQL = f"""
    SELECT token, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
        (n_positive / n - n_rows / n * share)
            / nullif(sqrt(n_rows / n * (1 - n_rows / n) * share * (1 - share)), 0) AS corr
    FROM (
        SELECT unnest(tokens) AS token, label, n, share
        FROM (
            SELECT list_distinct({sql.TOKENS}) AS tokens, {sql.LABEL} AS label,
                count(*) OVER () AS n, avg({sql.LABEL}) OVER () AS share
            FROM {sql.USABLE_REVIEWS}))
    GROUP BY token, n, share HAVING n_rows >= 5"""


def influential_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's top 50 positive and negative buckets, each with its top token."""
    model_table = read_table(spark, data_dir, "saved_model")
    return vocabulary.influential_terms(bucket_vocabulary(spark, data_dir), model_table)


INFLUENTIAL_TERMS_SQL = f"""
    SELECT if(effect > 0, 'positive', 'negative') AS side,
        row_number() OVER (PARTITION BY effect > 0 ORDER BY abs(effect) DESC, bucket)::INT
            AS position,
        bucket, effect, top_token, top_occurrences
    FROM ({BUCKET_VOCABULARY_SQL})
    JOIN (SELECT feature, weight * idf AS effect FROM saved_model) ON feature = 'bucket_' || bucket
    WHERE effect <> 0 QUALIFY position <= 50"""


def _read_tokenized(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_word_tokens(read_labelled_reviews(spark, data_dir))
