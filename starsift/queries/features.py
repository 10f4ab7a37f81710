"""Categorical encoding and feature vector assembly."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.ml.categories import build_category_index, with_one_hot_vectors
from starsift.ml.drift import compute_feature_drift
from starsift.ml.features import (
    FeatureSpace,
    fit_categories,
    explode_nonzero_features,
    prepare_scoring_data,
)
from starsift.plans.features import build_features
from starsift.queries import sql
from starsift.queries.inputs import (
    read_labelled_reviews,
    read_usable_reviews,
    write_cleaned_reviews,
)
from starsift.queries.text import IDF_WEIGHTS_SQL
from starsift.sources.tables import read_table, repartition_if_small


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each categorical column's values by descending frequency."""
    return build_category_index(read_usable_reviews(spark, data_dir))


CATEGORY_INDEXES_SQL = f"""
    SELECT column_name, (row_number() OVER (
            PARTITION BY column_name ORDER BY value IS NULL, sum(n) DESC, value) - 1)::INT
            AS category_index,
        value, sum(n)::BIGINT AS n_rows
    FROM (
        SELECT column_name, value, 1 AS n FROM {sql.USABLE_REVIEWS}, {sql.CATEGORY_VALUES}
        UNION ALL SELECT unnest(['product_category', 'vine', 'verified_purchase']), NULL, 0)
    GROUP BY column_name, value"""


def one_hot_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed using category indexes fitted on the stored reviews.

    Unseen values map to a reserved index.
    """
    categories = fit_categories(read_usable_reviews(spark, data_dir))
    index_columns = [f"{name}_index" for name in categories]
    vector_columns = [f"{name}_vector" for name in categories]
    return with_one_hot_vectors(
        read_table(spark, data_dir, "review_feed"), categories
    ).select(
        "delivery_id",
        *[F.col(name).cast("int").alias(name) for name in index_columns],
        *[
            vector_to_array(F.col(name)).cast("array<int>").alias(name)
            for name in vector_columns
        ],
    )


def _indexed_sql(source: str) -> str:
    """Build SQL that returns one row per source row and categorical column.

    Each row has its category index (``number``) and the column's known category count (``k``).
    """
    return f"""(
        WITH numbering AS ({CATEGORY_INDEXES_SQL})
        SELECT given.*, coalesce(seen.category_index, other.category_index) AS number,
            other.category_index AS k
        FROM (SELECT * FROM {source}, {sql.CATEGORY_VALUES}) AS given
        JOIN numbering other ON other.column_name = given.column_name AND other.value IS NULL
        LEFT JOIN numbering seen
            ON seen.column_name = given.column_name AND seen.value = given.value)"""


ONE_HOT_NEW_REVIEWS_SQL = f"""
    SELECT delivery_id,
        first(number) FILTER (block = 0) AS product_category_index,
        first(number) FILTER (block = 1) AS vine_index,
        first(number) FILTER (block = 2) AS verified_purchase_index,
        first(vector) FILTER (block = 0) AS product_category_vector,
        first(vector) FILTER (block = 1) AS vine_vector,
        first(vector) FILTER (block = 2) AS verified_purchase_vector
    FROM (
        SELECT *, list_transform(range(k + 1), lambda slot: (slot = number)::INT) AS vector
        FROM {_indexed_sql("review_feed")})
    GROUP BY delivery_id"""


def _slots_sql(source: str, columns: str) -> str:
    """Build SQL that selects ``columns`` from ``source``, with one row per non-zero feature."""
    return f"""
        WITH {sql.hashed_terms_ctes("input", source)},
        layout AS (SELECT count(*) AS indicators FROM ({CATEGORY_INDEXES_SQL})),
        slots AS (
            SELECT row_id, number + sum(k + 1) OVER (PARTITION BY row_id ORDER BY block) - (k + 1)
                AS slot, 1::DOUBLE AS value
            FROM {_indexed_sql("input")}
            UNION ALL SELECT row_id, (FROM layout), total_votes FROM input
            UNION ALL SELECT row_id, (FROM layout) + 1, {sql.WORD_COUNT} FROM input
            UNION ALL SELECT row_id, (FROM layout) + 2 + bucket, term_count * idf
            FROM input_terms JOIN ({IDF_WEIGHTS_SQL}) USING (bucket))
        SELECT {columns}, slot::INT AS slot, value
        FROM input JOIN slots USING (row_id) WHERE value <> 0"""


def featurize_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's non-zero features, using the feature space fitted on the stored reviews."""
    feature_space = FeatureSpace.learn(read_labelled_reviews(spark, data_dir))
    new_reviews = prepare_scoring_data(
        repartition_if_small(read_table(spark, data_dir, "review_feed"))
    )
    return explode_nonzero_features(feature_space.encode(new_reviews), "delivery_id")


FEATURIZE_NEW_REVIEWS_SQL = _slots_sql(
    "(SELECT * FROM review_feed WHERE review_body IS NOT NULL)", "delivery_id"
)


def build_feature_table(
    spark: SparkSession, data_dir: str, root: str | None = None, fraction: float = 1.0
) -> DataFrame:
    """Write the cleaned reviews and their feature table, and return the non-zero features."""
    zones = write_cleaned_reviews(spark, data_dir, root)
    feature_table = build_features(spark, zones.cleaned, zones.features, fraction)
    return explode_nonzero_features(feature_table, "review_id", "label")


BUILD_FEATURE_TABLE_SQL = _slots_sql(
    sql.USABLE_REVIEWS, f"review_id, {sql.LABEL} AS label"
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift from the stored reviews to the feed, to decide when to retrain."""
    new_reviews = prepare_scoring_data(
        repartition_if_small(read_table(spark, data_dir, "review_feed"))
    )
    return compute_feature_drift(read_labelled_reviews(spark, data_dir), new_reviews)


FEATURE_DRIFT_SQL = f"""
    WITH names AS (
        SELECT (row_number() OVER (ORDER BY block, place) - 1)::INT AS slot, name FROM (
            SELECT list_position(['product_category', 'vine', 'verified_purchase'], column_name)
                    AS block, category_index AS place,
                column_name || coalesce('=' || value, ':unknown') AS name
            FROM ({CATEGORY_INDEXES_SQL})
            UNION ALL VALUES (4, 0, 'total_votes'), (4, 1, 'review_body_wordcount')
            UNION ALL SELECT 5, range, 'bucket_' || range FROM range(8192))),
    sizes AS (
        SELECT nullif((SELECT count(*) FROM {sql.USABLE_REVIEWS}), 0) AS n,
            nullif((SELECT count(review_body) FROM review_feed), 0) AS n_new),
    stored AS (
        SELECT slot, sum(value) AS total, sum(value * value) AS squares
        FROM ({BUILD_FEATURE_TABLE_SQL}) GROUP BY slot),
    arrived AS (
        SELECT slot, sum(value) AS new_total FROM ({FEATURIZE_NEW_REVIEWS_SQL}) GROUP BY slot)
    SELECT slot, name, coalesce(total, 0) / n AS stored_mean,
        sqrt(coalesce(squares - total * total / n, 0) / nullif(n - 1, 0)) AS stored_std,
        coalesce(new_total, 0) / n_new AS new_mean,
        (new_mean - stored_mean) / nullif(stored_std, 0) AS shift
    FROM names LEFT JOIN stored USING (slot) LEFT JOIN arrived USING (slot), sizes"""
