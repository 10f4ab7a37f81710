"""Vocabulary statistics for tokenized reviews.

Token counts are partially aggregated in each task before the shuffle, so frequent words don't
cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.slots import BUCKET_PREFIX
from starsift.functions.vectors import active_indices
from starsift.operators.ordering import top_n_per_group
from starsift.operators.tokens import NUM_BUCKETS, with_term_counts

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def bucket_vocabulary(
    tokenized: DataFrame, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return distinct and total token counts and the most frequent token per used hash bucket."""
    # With a plain explode, Catalyst adds null and empty checks that tokenize the text twice more.
    vocabulary = (
        tokenized.select(F.explode_outer("tokens").alias("token"))
        .dropna()
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )
    # Hash each distinct token once, as a single-token document.
    hashed = with_term_counts(
        vocabulary.withColumn("tokens", F.array("token")), num_buckets
    )
    bucketed = hashed.withColumn(
        "bucket", F.explode(active_indices(F.col("term_counts")))
    )
    most_frequent = F.min(F.struct((-F.col("n")).alias("negated"), "token"))
    return bucketed.groupBy("bucket").agg(
        F.count("*").alias("n_tokens"),
        F.sum("n").alias("n_occurrences"),
        most_frequent["token"].alias("top_token"),
        (-most_frequent["negated"]).alias("top_occurrences"),
    )


def vocabulary_size(tokenized: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return exact row and token counts and an approximate distinct token count per group."""
    tokens = tokenized.select(
        *group_by, F.posexplode_outer("tokens").alias("offset", "token")
    )
    return tokens.groupBy(*group_by).agg(
        F.count_if(F.zeroifnull("offset") == 0).alias("n_rows"),
        F.count("token").alias("n_occurrences"),
        F.hll_sketch_estimate(F.hll_sketch_agg("token", _SKETCH_BITS)).alias(
            "n_distinct"
        ),
    )


def term_label_correlation(tokenized: DataFrame, min_doc_freq: int = 5) -> DataFrame:
    """Correlate each token's presence with the 0/1 ``label``.

    Tokens that appear in fewer than ``min_doc_freq`` rows are omitted.
    """
    counts = [
        F.count("*").alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    ]
    token_counts = (
        tokenized.select("label", F.explode(F.array_distinct("tokens")).alias("token"))
        .groupBy("token")
        .agg(*counts)
        .filter(F.col("n_rows") >= min_doc_freq)
        .withColumn("overall", tokenized.agg(F.struct(*counts)).scalar())
    )
    doc_freq, positive_doc_freq, n_total, n_positive = (
        F.col(name).cast("double")
        for name in ("n_rows", "n_positive", "overall.n_rows", "overall.n_positive")
    )
    corr = F.try_divide(
        n_total * positive_doc_freq - doc_freq * n_positive,
        F.sqrt(doc_freq * (n_total - doc_freq) * n_positive * (n_total - n_positive)),
    )
    return token_counts.select("token", "n_rows", "n_positive", corr.alias("corr"))


def influential_terms(
    vocabulary: DataFrame, model_table: DataFrame, count: int = 50
) -> DataFrame:
    """Return the buckets with the largest positive and negative effects, with their top tokens.

    ``vocabulary`` comes from ``bucket_vocabulary``. A bucket's ``effect`` is the change in the
    model's margin per additional token in that bucket.
    """
    effect = F.col("effect")
    effects = (
        vocabulary.withColumn(
            "feature", F.concat(F.lit(BUCKET_PREFIX), F.col("bucket"))
        )
        .join(model_table, "feature")
        .withColumn("effect", F.col("weight") * F.col("idf"))
        .filter(effect != 0)
        .withColumn("side", F.when(effect > 0, "positive").otherwise("negative"))
    )
    top_terms = top_n_per_group(
        effects, ["side"], [F.abs(effect).desc(), "bucket"], count
    )
    return top_terms.select(
        "side", "position", "bucket", "effect", "top_token", "top_occurrences"
    )
