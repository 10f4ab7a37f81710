"""All names, numbers, addresses and credentials in these tests are synthetic."""

import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.crf import Crf, Lockstep
from starsift.llm.pii import find_pii, fit_pii_tagger, redact_pii
from starsift.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from starsift.llm.pii_patterns import find_pattern_spans
from starsift.llm.span_tagger import _extract_features, tokenize
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    table,
)


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(generate_synthetic_examples(spark))


def test_viterbi_and_forward_backward_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    offsets = np.array([0, 3, 4, 9, 11, 16])
    features = rng.integers(6, size=(2, 16))
    best_states = []
    marginals = np.zeros((16, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        tokens = np.arange(start, end)
        paths = np.array(list(product(range(3), repeat=end - start)))
        scores = crf.emissions(features)[tokens, paths].sum(axis=1)
        scores += crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        best_states += paths[scores.argmax()].tolist()
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[tokens, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert crf.decode(features, offsets).tolist() == best_states
    layout = Lockstep(offsets)
    actual = crf.expectations(features[:, layout.tokens], layout)
    assert np.allclose(actual[0], marginals[layout.tokens]) and np.allclose(
        actual[1], transition_counts
    )


def reference_viterbi(crf, features, offsets):
    states, scores = [], crf.emissions(features)
    for start, end in pairwise(offsets):
        trellis = scores[start:end]
        path = []
        transition_scores = 0
        for previous, current in pairwise(trellis):
            current += (previous[:, None] + crf.transitions).max(axis=0)
        for current in trellis[::-1]:
            path.append((current + transition_scores).argmax())
            transition_scores = crf.transitions[:, path[-1]]
        states += path[::-1]
    return states


@pytest.mark.parametrize("n_states", [1, 2, 5])
@pytest.mark.parametrize("head_start", [0, 1, 2, 4])
def test_segmented_decoding_matches_full_viterbi_when_rounding_breaks_ties(
    n_states, head_start
):
    rng = np.random.default_rng(0)
    for _ in range(20):
        # Multiples of 0.1 produce frequent ties and are inexact in floating point.
        weights = rng.normal(size=(40, n_states)).round(1)
        weights[:, 0] += head_start
        transitions = rng.normal(size=(n_states, n_states)).round(1)
        crf = Crf(weights.astype(np.float32), transitions.astype(np.float32))
        offsets = np.r_[0, np.cumsum(rng.choice([0, 1, 2, 3, 20, 300], size=20))]
        features = rng.integers(40, size=(2, offsets[-1]))
        assert crf.decode(features, offsets).tolist() == reference_viterbi(
            crf, features, offsets
        )


def test_viterbi_runs_only_on_ambiguous_segments(tagger, monkeypatch):
    decoded_token_counts = []

    def lockstep_spy(offsets):
        decoded_token_counts.append(offsets[-1])
        return Lockstep(offsets)

    monkeypatch.setattr("starsift.llm.crf.Lockstep", lockstep_spy)
    filler = "The parcel came on time, and it was well packed. " * 50
    text = f"{filler}Ask Dr. Anna Berg about it. {filler}"
    [spans] = tagger.tag(pa.array([text]))
    assert [text[span.start : span.end] for span in spans] == ["Anna Berg"]
    assert sum(decoded_token_counts) < len(text.split()) / 10


def test_blank_texts_have_no_spans_and_duplicate_texts_have_identical_spans(tagger):
    blank_texts = [None, "", " \n\n", "\0"]
    pii_text = "SSN 123-45-6789"
    assert tagger.tag(pa.array(blank_texts)) == [[]] * 4
    assert tagger.tag(pa.array([], pa.string())) == []
    assert (
        tagger.tag(pa.array([*blank_texts, pii_text] * 2))
        == [*[[]] * 4, [("national_id", 4, 15)]] * 2
    )


def test_word_shapes_match_only_for_the_same_character_pattern():
    groups = [
        "a z",
        "ab parcel été 中",
        "Ab Parcel Été McCoy",
        "aB iPhone",
        "AB XY",
        "PARCEL",
    ]
    groups += [
        "12 90",
        "123",
        "a1 1a",
        "A1",
        "1A",
        "aB3 3aB",
        f"{'7' * 16} {'7' * 300}",
        "!",
        "~",
    ]
    shapes = [set(tokenize(pa.array([group])).shapes.tolist()) for group in groups]
    assert all(len(group_shapes) == 1 for group_shapes in shapes) and len(
        set.union(*shapes)
    ) == len(groups)


def test_sliced_batch_tokenizes_like_a_standalone_batch():
    texts = [
        None if size % 7 == 0 else random_text(Random(size), size) for size in range(40)
    ]
    for start in range(0, len(texts), 3):
        batch_slice = slice(start, start + 9)
        sliced = tokenize(pa.array(texts)[batch_slice])
        standalone = tokenize(pa.array(texts[batch_slice]))
        assert all(map(np.array_equal, sliced, standalone))


def test_context_features_respect_line_boundaries_and_use_int32(tagger):
    texts = [
        "a",
        None,
        "Dr. Anna\n\nmy name is not on the list, 12\nb",
        "",
        "the end",
        "!",
    ]
    tokens = tokenize(pa.array(texts))
    features, _ = _extract_features(tokens, tagger.lexicon)
    word_ids = tagger.lexicon.get_indexer(tokens.words) + 1
    expected = [
        [
            values[i + shift] if start <= i + shift < end else 0
            for start, end in pairwise(tokens.lines)
            for i in range(start, end)
        ]
        for values, shift in product([tokens.shapes, word_ids], range(-3, 4))
    ]
    # Each feature template adds its own constant offset to its feature IDs.
    assert not np.ptp(features - expected, axis=1).any()
    assert features.dtype == np.int32


def test_span_offsets_are_code_points_relative_to_each_text(tagger):
    pii_text = "😀 中文\nask Dr. Émile Müller about it\nask Dr. Zoë Berg"
    texts = ["é" * 9, pii_text, None, "", pii_text]
    predictions = tagger.tag(pa.array(["before é", *texts])[1:])
    actual = [
        [text[span.start : span.end] for span in spans]
        for text, spans in zip(texts, predictions)
    ]
    assert actual == [
        ["Émile Müller", "Zoë Berg"] if text == pii_text else [] for text in texts
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é😀 a.b@c.de.", [("email", 3, 11)]),
        ("a@b.c_d@e.f", [("email", 0, 5), ("email", 5, 11)]),
        ("1.2.3.4.5 and 256.1.1.1.1 and 0001.2.3.4", [("ip", 0, 7), ("ip", 30, 40)]),
        ("4111 1111-1111 1111, 4111111111111112, 14111111111111111", [("card", 0, 19)]),
        ("+1 (202) 555-0100. +12 345", [("phone", 0, 17)]),
        ("1.2.3.4@a.b", [("email", 0, 11), ("ip", 0, 7)]),
    ],
)
def test_patterns_match_leftmost_without_retries(text, expected):
    assert find_pattern_spans(text) == expected


def test_guarded_patterns_match_reference_regexes():
    rng = Random(0)
    for _ in range(5_000):
        text = "".join(rng.choices(["a", "1", "25", ".", ".", "@", "_", " "], k=24))
        emails = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
        ips = re.finditer(r"[0-9]+(\.[0-9]+){3}", text)
        expected = {("email", *match.span()) for match in emails}
        expected |= {
            ("ip", *ip.span()) for ip in ips if max(map(int, ip[0].split("."))) < 256
        }
        assert {
            span for span in find_pattern_spans(text) if span.kind != "card"
        } == expected


def test_long_runs_are_searched_in_linear_time():
    assert (
        find_pattern_spans(f"@ {'a' * 500_000} {'9' * 500_000}.1.1.1 +1{'.' * 500_000}")
        == []
    )


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    rows = generate_synthetic_examples(spark, 500, seed=1).collect()
    predictions = tagger.tag(pa.array([row.text for row in rows]))
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    assert len(actual & expected) >= 0.93 * max(len(actual), len(expected))


def test_redacts_pii_and_preserves_clean_text(spark, tagger):
    long_text = random_text(Random(0), 20_000)
    clean_texts = [
        None,
        "",
        "Licensed under the Apache License, Version 2.0.",
        "BUY!! NOW!! É!!",
        long_text,
    ]
    cases = {
        "😀 ask Dr. Anna Berg about it": "😀 ask Dr. [NAME] about it",
        "é x@y.org, 10.0.0.1@y.org\nSSN 123-45-6789": "é [EMAIL], [EMAIL]\nSSN [NATIONAL_ID]",
        "use password=9f8e7d6c5b4a39281706 here": "use password=[SECRET] here",
        f"{long_text} +1 (202) 555-0100": f"{long_text} [PHONE]",
        **{text: text for text in clean_texts},
    }
    rows = [(text, text, None) for text in cases] * 2
    docs_df = table(spark, rows, "original string, text string, n_chars long")
    result_df = redact_pii(docs_df, tagger, length_column="n_chars")
    assert result_df.dtypes == docs_df.dtypes and result_df.count() == len(rows)
    for row in result_df.collect():
        assert row.text == cases[row.original]
        assert row.n_chars == (None if row.original in clean_texts else len(row.text))
    assert_extra_columns_preserved(find_pii(docs_df, tagger))


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a b", None), ("c", [(None, 0, 1), None])]]
)
def test_returns_only_pattern_matches_when_trained_without_labelled_spans(
    spark, examples
):
    untrained_tagger = fit_pii_tagger(table(spark, examples, EXAMPLE_SCHEMA))
    row = find_pii(
        make_documents_df(spark, [(1, "Dr. Anna Berg a@b.cd")]), untrained_tagger
    ).first()
    assert list(map(tuple, row.spans)) == [("email", 14, 20, True)]


def test_empty_input_returns_no_rows(spark, tagger):
    assert find_pii(make_documents_df(spark, []), tagger).collect() == []
