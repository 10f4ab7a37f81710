"""Tests for toxicity scoring. All toxic words are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.kneser_ney import SmoothingConfig, fit_class_models
from starsift.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from starsift.llm.words import ALPHANUMERIC, hash_words
from starsift.sources.tables import create_local_dataframe
from tests.comparison import physical_plan
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents_df,
    table,
    random_word,
)

TOXIC_WORDS = ["zorx", "quux", "blyxx"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def corpus():
    """Generate 100-word texts, with three toxic words in every fourth text."""
    rng = Random(0)
    vocabulary = [random_word(rng) for _ in range(2_000)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = []
    for doc_id in range(800):
        words = rng.choices(vocabulary, weights, k=100)
        for position in rng.sample(range(100), 3 * (doc_id % 4 == 0)):
            words[position] = rng.choice(TOXIC_WORDS)
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    labels += [(None, 1), (5, None), (4, 1), (900, 1), (9_999, 1)]
    docs_df = make_documents_df(
        spark, [*enumerate(corpus), (900, None), (None, "no id"), (8, corpus[8])]
    )
    return fit_toxicity(docs_df, table(spark, labels, LABELS_SCHEMA))


def get_word_hashes(text):
    return hash_words(pa.array([text]), ALPHANUMERIC).values


def test_probabilities_match_interpolated_kneser_ney(spark):
    examples_df = create_local_dataframe(
        spark, [("a b a c a b", 0), ("a c c", 1)], "text string, label int"
    )
    models = fit_class_models(
        examples_df, SmoothingConfig(discount=0.5, min_ratio=1, min_evidence=-1)
    )
    # Class 0 has three distinct bigrams ending in "a" and one each in "b" and "c"; each adds its 0.5
    # discount to the unigram count. The five unigrams across both classes each add 0.5 to the shared level.
    shared_prob = (0.5 - 0.25) / (2.5 + 1)
    unigram_prob = (0.5 - 0.5) / 2.5 + 1.5 / 2.5 * shared_prob
    bigram_prob = (2 - 0.5) / 3 + 1 / 3 * unigram_prob
    assert models.probabilities([get_word_hashes("b"), get_word_hashes("a")])[
        0, 0
    ] == pytest.approx(bigram_prob)
    assert models.probabilities([get_word_hashes("b"), get_word_hashes("new")])[
        0, 0
    ] == pytest.approx(unigram_prob)


def test_conditional_probabilities_sum_to_one_for_both_classes(model, corpus):
    vocabulary = np.append(
        model.classes.shared.keys.to_numpy(), get_word_hashes("neverseen")
    )
    for context_hash in get_word_hashes(f"zorx neverseen {corpus[0]}"):
        probs = model.classes.probabilities(
            [vocabulary, np.full_like(vocabulary, context_hash)]
        )
        assert probs.min() > 0 and probs.sum(axis=0) == pytest.approx([1, 1])


def test_classifies_unlabelled_documents_accurately(spark, model, corpus):
    scored_rows = score_toxicity(
        make_documents_df(spark, list(enumerate(corpus))[600:]), model
    ).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 4 == 0) for row in scored_rows]) >= 0.98
    )


def test_word_repeated_in_one_toxic_document_is_not_learned_as_toxic(spark, corpus):
    examples = [
        (text, int(doc_id % 4 == 0)) for doc_id, text in enumerate(corpus[:200])
    ]
    examples.append((corpus[200].replace(" ", " yyxxq "), 1))
    models = fit_class_models(
        create_local_dataframe(spark, examples, "text string, label int")
    )
    topic_probs, insult_probs = models.probabilities(
        [get_word_hashes("yyxxq zorx"), get_word_hashes("new new")]
    )
    assert (
        topic_probs[1] < 1.1 * topic_probs[0] and insult_probs[1] > 10 * insult_probs[0]
    )


def test_unseen_inflection_backs_off_to_stem(spark, model, corpus):
    texts = [
        f"blyxxé {corpus[1]} blyxxing blyxxers",
        f"oblyxx {corpus[1]} reblyxx unblyxx",
    ]
    scored_df = score_toxicity(
        make_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert [row.predicted for row in scored_df.collect()] == [1, 0]


def test_scores_edge_case_texts_without_truncation(spark, model, corpus):
    clean_text = " ".join(corpus[1::4] * 10)
    texts = [
        None,
        "",
        " ... ",
        clean_text,
        clean_text + " ZORX quux" * 5_000,
        corpus[0],
        corpus[0],
    ]
    docs_df = make_documents_df(spark, [(None, text) for text in texts])
    scored_df = score_toxicity(docs_df, model)
    rows = scored_df.collect()
    predictions = {row.text: row.predicted for row in rows}
    assert [predictions[text] for text in texts] == [0, 0, 0, 0, 1, 1, 1]
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert_extra_columns_preserved(scored_df, replaced=["Score"])
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns and non_toxic_df.count() == 4
    assert (
        physical_plan(scored_df.filter("predicted = 0")).count(") ArrowEvalPython") == 1
    )


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = fit_toxicity(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "zorx")]), empty_model)
        .first()
        .predicted
        == 0
    )
    assert score_toxicity(make_documents_df(spark, []), empty_model).collect() == []
