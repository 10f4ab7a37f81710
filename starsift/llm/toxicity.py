"""Toxicity scoring based on the likelihood ratio of toxic and non-toxic language models."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import text_udf, with_struct_fields, workspace
from starsift.llm.kneser_ney import ClassModels, SmoothingConfig, fit_class_models

_RESULT_SCHEMA = (
    "n_words long, ordinary_log_likelihood double, toxic_log_likelihood double, "
    "log_ratio double, score double"
)
# Added to the word count when normalizing the log-likelihood ratio, to damp it for very short texts.
_DAMPING_WORDS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the logistic calibration that maps their ratio to a score."""

    classes: ClassModels
    slope: float = 0.0
    intercept: float = -1.0

    def judge(self, texts: pa.Array) -> pa.Array:
        n_words, log_likelihoods = self.classes.log_likelihoods(texts)
        non_toxic, toxic = log_likelihoods.T / np.maximum(n_words, 1)
        log_ratio = (log_likelihoods[:, 1] - log_likelihoods[:, 0]) / (
            n_words + _DAMPING_WORDS
        )
        fields = {
            "n_words": n_words,
            "ordinary_log_likelihood": non_toxic,
            "toxic_log_likelihood": toxic,
            "log_ratio": log_ratio,
            "score": _sigmoid(self.slope * log_ratio + self.intercept),
        }
        return pa.record_batch(fields).to_struct_array()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    max_labels_per_class: int = 10_000,
) -> ToxicityModel:
    """Train on the full text of the documents that ``labels`` marks as ``toxic`` 0 or 1.

    At most ``max_labels_per_class`` ids per class are sampled by hash, so the labels can be
    broadcast to avoid shuffling the corpus. The language models are trained on 80% of the texts.
    The other 20%, capped at ``2 * max_labels_per_class``, are used for calibration.

    Rows with a null id, label or text are ignored. Labels are deduplicated, and an id with both
    labels is used for both classes. If either class has no examples, every text is classified as
    non-toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    non_toxic, toxic = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").dropna()
    with workspace(docs.sparkSession) as materializer:
        examples = materializer(
            texts.join(F.broadcast(non_toxic.union(toxic)), "doc_id").drop("doc_id")
        )
        is_calibration = F.pmod(F.xxhash64("text"), F.lit(5)) == 0
        model = ToxicityModel(
            fit_class_models(examples.filter(~is_calibration), smoothing)
        )
        scored = score_toxicity(examples.filter(is_calibration), model)
        calibration_set = scored.select(
            "log_ratio", "label", F.xxhash64("text").alias("draw")
        ).distinct()
        calibration_set = (
            calibration_set.orderBy("draw", "label")
            .limit(2 * max_labels_per_class)
            .toArrow()
        )
    log_ratios = calibration_set["log_ratio"].to_numpy()
    true_labels = calibration_set["label"].to_numpy()
    if len(set(true_labels)) < 2:
        return model
    slope, intercept = _fit_platt_scaling(log_ratios, true_labels)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document using only its full text, in a single pass without a shuffle.

    Adds ``n_words``, both per-word log-likelihoods, their damped difference ``log_ratio``,
    ``score`` (0 to 1) and ``predicted`` (1 if ``score >= 0.5``). Null texts and texts without words
    have a log ratio of zero. Identical texts get identical scores. Empty input produces empty output.
    """
    scored = with_struct_fields(docs, text_udf(model.judge, _RESULT_SCHEMA)("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows with a toxicity score below 0.5, unchanged."""
    return docs.filter(text_udf(model.judge, _RESULT_SCHEMA)("text")["score"] < 0.5)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling. Smoothed targets keep the slope finite when the classes are separable."""
    n_toxic = labels.sum()
    targets = np.where(
        labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )
    inputs, weights = np.stack(
        [log_ratios, np.ones(len(log_ratios))], axis=1
    ), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50):
        probs = _sigmoid(inputs @ weights)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
    return float(weights[0]), float(weights[1])
