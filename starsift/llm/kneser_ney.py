"""Kneser-Ney word language models for two classes that back off to a shared base distribution.

At each order a class retains ``count - discount`` of an n-gram and passes the remainder to the next
lower order, which therefore uses continuation counts. Only *discriminative* n-grams retain any
mass: those that are several times as frequent in one class, with statistical significance. All
others back off their whole count, as in revised Kneser pruning (Siivola et al., 2007). The unigram
backoff mass of both classes is pooled into one distribution. A rare expression is thus about
equally likely in either class, rather than evidence for whichever class it happened to occur in.

Words are bursty, so n-grams are selected by document frequency rather than term frequency: one
rant about a topic doesn't make the topic toxic.

Long words are split into a stem and a suffix, so that a rare inflection backs off to its stem.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import parent_indices, concat_ranges, slice_by_text_bytes
from starsift.llm.frames import workspace
from starsift.llm.words import ALPHANUMERIC, Hashes, chain, hash_stems_and_endings

_COUNT_COLUMNS = ("n0", "n1")
# N-grams are deduplicated by class and this many preceding words, so copied text counts once.
_CONTEXT_WORDS = 2


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing and pruning parameters for the class models.

    An n-gram is discriminative if its frequency ratio between the classes is at least ``min_ratio``
    and its G statistic is at least ``min_evidence``, whose default corresponds to p = 0.0001.

    The model keeps the ``max_ngrams`` most discriminative n-grams of each order, and the
    ``max_words`` most frequent words of the base distribution. All other counts back off.
    """

    order: int = 2
    discount: float = 0.75
    stem_chars: int = 5
    min_ratio: float = 5.0
    min_evidence: float = 15.14
    max_ngrams: int = 200_000
    max_words: int = 500_000


@dataclass(frozen=True)
class Table:
    """A lookup table of numeric rows keyed by hash. Unknown keys map to a final default row."""

    keys: pd.Index
    rows: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, rows: np.ndarray, default: float) -> "Table":
        return cls(pd.Index(keys), np.vstack([rows, np.full(rows.shape[1], default)]))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.rows.take(self.keys.get_indexer(keys), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """Language models for both classes.

    ``levels`` holds the discounted probabilities and backoff weights per order, unigrams first.
    """

    shared: Table
    levels: tuple[tuple[Table, Table], ...]
    stem_chars: int

    def probabilities(self, history: list[np.ndarray]) -> np.ndarray:
        """Return each class's probability of ``history[0]`` given the preceding words.

        ``history[i]`` holds the word ``i`` positions earlier.
        """
        probs = self.shared[history[0]]
        context = np.zeros_like(history[0])
        for order, (discounted_probs, backoff) in enumerate(self.levels):
            context = chain(context, history[order]) if order else context
            probs = (
                discounted_probs[chain(context, history[0])] + backoff[context] * probs
            )
        return probs

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its log-likelihood under each class."""
        words = _words(texts, self.stem_chars)
        log_probs = np.log(
            self.probabilities(_build_word_history(words, len(self.levels)))
        )
        doc_indices = parent_indices(words.sizes)
        return words.sizes, np.stack(
            [np.bincount(doc_indices, column, len(texts)) for column in log_probs.T], 1
        )


def fit_class_models(
    examples: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ClassModels:
    """Fit the models by counting n-grams in Spark over all ``(text, label)`` rows (label 0 or 1)."""
    word_cols = [f"w{lag}" for lag in range(smoothing.order)]
    schema = (
        "".join(f"{name} long, " for name in word_cols)
        + "label byte, context int, repeated byte"
    )
    extract_ngrams = partial(
        _extract_ngrams, names=word_cols, stem_chars=smoothing.stem_chars
    )
    remaining_counts = _count_ngrams(
        examples.mapInArrow(extract_ngrams, schema), word_cols
    )
    levels = []
    with workspace(examples.sparkSession) as materialize_temp:
        for order in range(smoothing.order, 0, -1):
            counts = materialize_temp(remaining_counts)
            selected_ngrams = materialize_temp(
                _select_discriminative_ngrams(counts, word_cols[:order], smoothing)
            )
            levels.insert(
                0, _build_ngram_tables(counts, selected_ngrams, word_cols[:order])
            )
            backoff_counts = [
                F.sum(F.col(c) - F.coalesce(f"kept_{c}", F.lit(0))).alias(c)
                for c in _COUNT_COLUMNS
            ]
            doc_counts = [
                F.sum(c).alias(c)
                for lower_order in range(1, order)
                for c in _doc_count_columns(lower_order)
            ]
            discounted = counts.join(
                F.broadcast(selected_ngrams), word_cols[:order], "left"
            )
            remaining_counts = discounted.groupBy(*word_cols[: max(order - 1, 1)]).agg(
                *backoff_counts, *doc_counts
            )
        pooled_counts = materialize_temp(
            remaining_counts.select("w0", (F.col("n0") + F.col("n1")).alias("n"))
        )
        base_distribution = _fit_base_distribution(pooled_counts, smoothing)
    return ClassModels(base_distribution, tuple(levels), smoothing.stem_chars)


def _doc_count_columns(order: int) -> list[str]:
    """Return the per-class document frequency columns for an n-gram's last ``order`` words."""
    return [f"texts{order}_{c}" for c in _COUNT_COLUMNS]


def _count_ngrams(occurrences: DataFrame, word_cols: list[str]) -> DataFrame:
    """Count each n-gram's occurrences and the document frequency of its suffixes, per class."""
    deduplicated = occurrences.groupBy(*word_cols, "label", "context").agg(
        F.min("repeated").alias("repeated")
    )
    class_filters = [F.col("label") == label for label in (0, 1)]
    counts = [
        F.count_if(in_class).alias(c)
        for in_class, c in zip(class_filters, _COUNT_COLUMNS)
    ]
    doc_counts = [
        F.count_if(in_class & (F.col("repeated") < order)).alias(c)
        for order in range(1, len(word_cols) + 1)
        for in_class, c in zip(class_filters, _doc_count_columns(order))
    ]
    return deduplicated.groupBy(*word_cols).agg(*counts, *doc_counts)


def _select_discriminative_ngrams(
    counts: DataFrame, word_cols: list[str], smoothing: SmoothingConfig
) -> DataFrame:
    """Return up to ``max_ngrams`` discriminative n-grams with their per-class discounted counts."""
    doc_count_cols = _doc_count_columns(len(word_cols))
    totals = [
        (total or 0) + 1 for total in counts.agg(*map(F.sum, doc_count_cols)).first()
    ]
    pooled_count = sum(map(F.col, doc_count_cols))

    def deviance(count: Column, class_prior: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (pooled_count * class_prior))
        ).otherwise(0.0)

    g_statistic = sum(
        deviance(F.col(c), total / sum(totals))
        for c, total in zip(doc_count_cols, totals)
    )
    discounted_counts = [
        F.greatest(F.col(c) - smoothing.discount, F.lit(0)).alias(f"kept_{c}")
        for c in _COUNT_COLUMNS
    ]
    rates = [F.col(c) / total for c, total in zip(doc_count_cols, totals)]
    candidates = counts.where(
        F.greatest(*rates) >= smoothing.min_ratio * F.least(*rates)
    )
    ranked = candidates.where(g_statistic >= smoothing.min_evidence).orderBy(
        g_statistic.desc(), *word_cols
    )
    return ranked.limit(smoothing.max_ngrams).select(*word_cols, *discounted_counts)


def _build_ngram_tables(
    counts: DataFrame, selected_ngrams: DataFrame, word_cols: list[str]
) -> tuple[Table, Table]:
    """Build the discounted probability and backoff weight tables for one order.

    A context with no discriminative n-gram has a backoff weight of 1.
    """
    context = F.array(*word_cols[1:]).cast("array<long>").alias("context")
    selected_ngrams = F.broadcast(selected_ngrams.select("*", context))
    by_context = (
        counts.select(context, *_COUNT_COLUMNS)
        .join(selected_ngrams, "context", "semi")
        .groupBy("context")
    )
    rows = (
        by_context.agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        .join(selected_ngrams, "context")
        .toArrow()
    )

    history = [rows[c].to_numpy().view(np.uint64) for c in word_cols]
    contexts = reduce(chain, history[1:], np.zeros_like(history[0]))
    unique_contexts, inverse = np.unique(contexts, return_inverse=True)
    discounted_probs = [
        rows[f"kept_{c}"].to_numpy() / np.maximum(rows[c].to_numpy(), 1e-9)
        for c in _COUNT_COLUMNS
    ]
    backoff = [
        1 - np.bincount(inverse, probs, len(unique_contexts))
        for probs in discounted_probs
    ]
    return (
        Table.of(chain(contexts, history[0]), np.stack(discounted_probs, 1), 0.0),
        Table.of(unique_contexts, np.stack(backoff, 1), 1.0),
    )


def _fit_base_distribution(
    pooled_counts: DataFrame, smoothing: SmoothingConfig
) -> Table:
    """Estimate the unigram distribution shared by both classes.

    The unknown word gets half a discount from each word, plus all out-of-vocabulary counts.
    """
    total = (pooled_counts.agg(F.sum("n")).first()[0] or 0) + 1
    rows = pooled_counts.orderBy(F.desc("n"), "w0").limit(smoothing.max_words).toArrow()
    probs = (rows["n"].to_numpy() - smoothing.discount / 2) / total
    return Table.of(
        rows["w0"].to_numpy().view(np.uint64), probs[:, None], 1 - probs.sum()
    )


def _words(texts: pa.Array, stem_chars: int) -> Hashes:
    return hash_stems_and_endings(pc.utf8_lower(texts), ALPHANUMERIC, stem_chars)


def _build_word_history(words: Hashes, length: int) -> list[np.ndarray]:
    """Return the word hashes at lags 0 to ``length - 1``, zero-padded at the start of each text."""
    positions = concat_ranges(np.zeros_like(words.sizes), words.sizes)
    return [
        np.where(positions >= lag, np.roll(words.values, lag), 0)
        for lag in range(length)
    ]


def _repeated_ngram_lengths(history: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Return the length of the longest n-gram ending at each word and seen earlier in its text."""
    ngram_hashes = parent_indices(sizes).astype(np.uint64)
    repeat_lengths = np.zeros(len(history[0]), np.int8)
    for words in history:
        ngram_hashes = chain(ngram_hashes, words)
        repeat_lengths += pd.Index(ngram_hashes).duplicated()
    return repeat_lengths


def _extract_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str], stem_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"]):
            words = _words(batch["text"][chunk], stem_chars)
            history = _build_word_history(words, len(names) + _CONTEXT_WORDS)
            columns = {
                name: values.view(np.int64) for name, values in zip(names, history)
            }
            label = np.repeat(
                batch["label"][chunk].to_numpy().astype(np.int8), words.sizes
            )
            context = reduce(chain, history[len(names) :]).astype(np.int32)
            repeat_lengths = _repeated_ngram_lengths(history[: len(names)], words.sizes)
            yield pa.record_batch(
                dict(columns, label=label, context=context, repeated=repeat_lengths)
            )
