"""Evaluation metrics for the classifiers in the score log.

Only scores with a non-null rating and a probability in [0, 1] are evaluated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import comparison, evaluation, roc, trend
from starsift.queries import sql
from starsift.sources.tables import read_table

_BY_MODEL = ("model_name",)

_SCORES = """(
    SELECT *, star_rating >= 4 AS positive, probability > 0.5 AS predicted FROM score_log
    WHERE star_rating IS NOT NULL AND NOT isnan(probability) AND probability BETWEEN 0 AND 1)"""
_CELLS = f"""(
    SELECT model_name,
        count(*) FILTER (NOT positive AND NOT predicted) AS tn,
        count(*) FILTER (NOT positive AND predicted) AS fp,
        count(*) FILTER (positive AND NOT predicted) AS fn,
        count(*) FILTER (positive AND predicted) AS tp
    FROM {_SCORES} GROUP BY model_name)"""
# ROC AUC via the Mann-Whitney rank-sum formula, aggregated over the rows of ``_ranked_sql``.
_RANK_AUC = """(sum(mid_rank) FILTER (positive) - count_if(positive) * (count_if(positive) + 1) / 2)
    / nullif(count_if(positive) * count_if(NOT positive), 0)"""


def _ranked_sql(partition_by: str) -> str:
    return f"""(
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM {_SCORES}
        WINDOW rising AS (PARTITION BY {partition_by} ORDER BY probability))"""


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_labelled_scores(read_table(spark, data_dir, "score_log"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each classifier."""
    return evaluation.confusion_matrix(_read_scores(spark, data_dir), _BY_MODEL)


CONFUSION_MATRIX_SQL = f"""
    SELECT model_name, positive::INT AS label,
        count(*) FILTER (NOT predicted) AS pred_0, count(*) FILTER (predicted) AS pred_1
    FROM {_SCORES} GROUP BY ALL"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and positive-class precision, recall and F1 for each classifier."""
    return evaluation.classification_metrics(_read_scores(spark, data_dir), _BY_MODEL)


CLASSIFICATION_METRICS_SQL = f"""
    SELECT *, (tp + tn) / (tn + fp + fn + tp) AS accuracy,
        tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
        if(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f1_score
    FROM {_CELLS}"""


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each classifier."""
    return roc.area_under_roc(_read_scores(spark, data_dir), _BY_MODEL)


AREA_UNDER_ROC_SQL = f"""
    SELECT model_name, count(*) FILTER (positive) AS n_positive,
        count(*) FILTER (NOT positive) AS n_negative, {_RANK_AUC} AS auc
    FROM {_ranked_sql("model_name")} GROUP BY model_name"""


def area_under_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each classifier's ROC AUC from about 1,000 bins, without shuffling the scores."""
    return roc.binned_area_under_roc(_read_scores(spark, data_dir), _BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC curve, with thresholds rounded to three decimal places."""
    return roc.roc_curve(_read_scores(spark, data_dir), _BY_MODEL)


ROC_CURVE_SQL = f"""
    SELECT DISTINCT model_name, step,
        count(*) FILTER (NOT positive) OVER falling
            / nullif(count(*) FILTER (NOT positive) OVER whole, 0) AS fpr,
        count(*) FILTER (positive) OVER falling
            / nullif(count(*) FILTER (positive) OVER whole, 0) AS tpr
    FROM (
        SELECT model_name, floor(probability * 1000 + 0.5)::INT AS step, positive FROM {_SCORES}
        UNION ALL SELECT DISTINCT model_name, 1001, NULL::BOOLEAN FROM {_SCORES})
    WINDOW whole AS (PARTITION BY model_name),
        falling AS (PARTITION BY model_name ORDER BY step DESC)"""


def prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of prediction on label per classifier, with standard errors."""
    return trend.prediction_trend(_read_scores(spark, data_dir), _BY_MODEL)


PREDICTION_TREND_SQL = f"""
    SELECT * FROM (SELECT model_name, tn + fp + fn + tp AS n_rows FROM {_CELLS})
    LEFT JOIN (
        SELECT model_name, ln(fp / tn) AS intercept, ln(tp / fn) - ln(fp / tn) AS slope,
            sqrt(1 / fp + 1 / tn) AS intercept_se,
            sqrt(1 / tp + 1 / fn + 1 / fp + 1 / tn) AS slope_se,
            fp / (fp + tn) AS rate_0, tp / (tp + fn) AS rate_1
        FROM {_CELLS} WHERE least(tn, fp, fn, tp) > 0) USING (model_name)"""


def model_quality_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics per classifier and product category."""
    return roc.segment_metrics(
        _read_scores(spark, data_dir), [*_BY_MODEL, "product_category"]
    )


MODEL_QUALITY_BY_CATEGORY_SQL = f"""
    SELECT model_name, product_category, count(*) AS n_rows, avg(positive::INT) AS positive_share,
        avg((positive = predicted)::INT) AS accuracy, {_RANK_AUC} AS auc
    FROM {_ranked_sql("model_name, product_category")} GROUP BY ALL"""


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes F1 for each classifier."""
    return roc.best_f1_threshold(_read_scores(spark, data_dir), _BY_MODEL)


BEST_F1_THRESHOLD_SQL = f"""
    SELECT model_name, threshold, tp, fp, positives - tp AS fn,
        2 * tp / (tp + fp + positives) AS f1_score
    FROM (
        SELECT model_name, probability AS threshold,
            count(*) FILTER (positive) OVER falling AS tp,
            count(*) FILTER (NOT positive) OVER falling AS fp,
            count(*) FILTER (positive) OVER (PARTITION BY model_name) AS positives
        FROM {_SCORES} WINDOW falling AS (PARTITION BY model_name ORDER BY probability DESC))
    WHERE positives > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY f1_score DESC, threshold DESC) = 1"""


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's 20 highest-error reviews with cleaned text, for error analysis."""
    reviews = read_table(spark, data_dir, "reviews")
    return evaluation.get_worst_predictions(
        _read_scores(spark, data_dir), reviews, _BY_MODEL
    )


WORST_PREDICTIONS_SQL = f"""
    SELECT model_name,
        row_number() OVER (PARTITION BY model_name ORDER BY error DESC, review_id)::INT AS position,
        review_id, error, clean_review_body
    FROM (
        SELECT model_name, review_id, max(if(positive, 1 - probability, probability)) AS error
        FROM {_SCORES} GROUP BY ALL)
    LEFT JOIN (
        SELECT review_id, min({sql.ASCII_BODY}) AS clean_review_body
        FROM reviews WHERE review_body <> '' GROUP BY review_id) USING (review_id)
    QUALIFY position <= 20"""


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's calibration curve: predicted vs. observed positive rate."""
    return evaluation.calibration_curve(_read_scores(spark, data_dir), _BY_MODEL)


PROBABILITY_CALIBRATION_SQL = f"""
    SELECT * EXCLUDE (squares), sum(squares) OVER model / sum(n_rows) OVER model AS brier_score,
        sum(n_rows * abs(mean_probability - positive_share)) OVER model / sum(n_rows) OVER model
            AS calibration_error
    FROM (
        SELECT model_name, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_rows,
            avg(probability) AS mean_probability, avg(positive::INT) AS positive_share,
            sum((probability - positive::INT) ** 2) AS squares
        FROM {_SCORES} GROUP BY ALL)
    WINDOW model AS (PARTITION BY model_name)"""


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ROC AUC for each pair of classifiers on the reviews that both scored.

    Includes the standard error of the AUC difference.
    """
    latest_score = F.max(
        F.struct("scored_at", "probability", "star_rating", "label")
    ).alias("latest")
    scores = (
        _read_scores(spark, data_dir)
        .groupBy("model_name", "review_id")
        .agg(latest_score)
    )
    return comparison.compare_models(
        scores.select("*", "latest.*"), "model_name", "review_id"
    )


COMPARE_CLASSIFIERS_SQL = f"""
    WITH latest AS (
        SELECT * FROM {_SCORES} QUALIFY row_number() OVER (
            PARTITION BY model_name, review_id
            ORDER BY scored_at DESC NULLS LAST, probability DESC, star_rating DESC) = 1),
    shared AS MATERIALIZED (
        SELECT x.model_name AS model_a, y.model_name AS model_b, review_id, positive,
            x.probability AS a, y.probability AS b,
            x.predicted = positive AS a_right, y.predicted = positive AS b_right
        FROM latest x JOIN latest y USING (review_id, positive) WHERE x.model_name < y.model_name),
    placed AS (
        SELECT x.model_a, x.model_b, x.review_id, x.positive, x.a_right, x.b_right,
            avg(1 + sign(x.a - y.a) * if(x.positive, 1, -1)) / 2 AS a,
            avg(1 + sign(x.b - y.b) * if(x.positive, 1, -1)) / 2 AS b
        FROM shared x LEFT JOIN shared y
            ON x.model_a = y.model_a AND x.model_b = y.model_b AND x.positive = NOT y.positive
        GROUP BY ALL)
    SELECT model_a, model_b, count(*) AS n_shared,
        count(*) FILTER (a_right AND NOT b_right) AS only_a_right,
        count(*) FILTER (b_right AND NOT a_right) AS only_b_right,
        avg(a) FILTER (positive) AS auc_a, avg(b) FILTER (positive) AS auc_b,
        sqrt(var_samp(a - b) FILTER (positive) / count_if(positive)
            + var_samp(a - b) FILTER (NOT positive) / count_if(NOT positive)) AS difference_se
    FROM placed GROUP BY ALL"""
