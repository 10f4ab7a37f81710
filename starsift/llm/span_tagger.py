"""Span tagging with a conditional random field (CRF) over word shape features."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from starsift.llm.batches import as_bytes, find_run_offsets
from starsift.llm.crf import Crf, fit_crf
from starsift.llm.pii_patterns import Span
from starsift.llm.words import hash_spans, sorted_unique

# Number of context tokens on each side of a token.
_CONTEXT_RADIUS = 3
# Minimum count in the training data for a word to get its own feature.
_MIN_WORD_COUNT = 4

# Character class bit flags. Non-ASCII characters count as lowercase, except Latin-1 capitals.
_SMALL, _CAPITAL, _DIGIT = 1, 2, 4
_CHAR_CLASS = np.zeros(256, np.uint8)
_CHAR_CLASS[ord("a") : ord("z") + 1] = _CHAR_CLASS[128:] = _SMALL
_CHAR_CLASS[ord("A") : ord("Z") + 1] = _CAPITAL
_CHAR_CLASS[ord("0") : ord("9") + 1] = _DIGIT
_PUNCTUATION_ID = np.zeros(256, np.uint8)
_PUNCTUATION_ID[list(punctuation.encode())] = np.arange(1, len(punctuation) + 1)

# Length bins: one each for 1 to 6, then 7-8, 9-11, 12-15 and 16+.
_LENGTH_CLASS = np.digitize(np.arange(17), [2, 3, 4, 5, 6, 7, 9, 12, 16])
_WORD_SHAPES = (8, 2, _LENGTH_CLASS[-1] + 1)
# Shape 0 is padding beyond line boundaries. Each shape exists with and without a leading space.
_N_SHAPES = 2 * (1 + len(punctuation) + int(np.prod(_WORD_SHAPES)))


class Tokens(NamedTuple):
    """Alphanumeric runs and single punctuation marks. Each line is one sequence.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    lines: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize texts. A word's shape encodes its character classes, capitalization and length."""
    data, offsets = as_bytes(texts)
    classes = _CHAR_CLASS[data]
    capitals = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] < 0x9F))
    classes[capitals] = classes[capitals + 1] = _CAPITAL
    in_word = classes > 0
    visible = in_word | ((data > ord(" ")) & (data <= ord("~")))
    continues_word, follows_visible = np.zeros((2, len(data) + 1), bool)
    continues_word[1:-1], follows_visible[1:] = in_word[1:] & in_word[:-1], visible
    continues_word[offsets] = follows_visible[offsets] = False
    starts = np.flatnonzero(visible & ~continues_word[:-1])
    ends = np.flatnonzero(visible & ~continues_word[1:]) + 1

    # Build each word's class mask by ORing its first character's class with each later class change.
    initial_classes = classes.take(starts)
    changes = np.flatnonzero(continues_word[1:-1] & (classes[1:] != classes[:-1])) + 1
    class_masks = initial_classes.copy()
    np.bitwise_or.at(
        class_masks, np.searchsorted(starts, changes) - 1, classes[changes]
    )
    word_shapes = _build_word_shape_table()[
        class_masks, initial_classes, np.minimum(ends - starts, 16)
    ]
    shapes = 2 * (
        word_shapes + _PUNCTUATION_ID.take(data.take(starts))
    ) + follows_visible.take(starts)

    line_starts = np.searchsorted(
        starts, np.r_[offsets, np.flatnonzero(data == ord("\n"))]
    )
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    return Tokens(
        starts,
        ends,
        shapes,
        hash_spans(lowercased, starts, ends),
        sorted_unique(line_starts),
    )


@dataclass(frozen=True)
class SpanTagger:
    """BIO tagger: state 0 is outside, ``2k + 1`` begins a span of kind ``k``, ``2k + 2`` is inside."""

    kinds: tuple[str, ...]
    lexicon: pd.Index
    crf: Crf

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Sequence[Span]]) -> "SpanTagger":
        text_array = pa.array(texts, pa.string())
        tokens = tokenize(text_array)
        rows, all_starts, all_ends = _byte_to_char_spans(
            text_array, tokens.starts, tokens.ends
        )
        kinds = tuple(
            sorted({span.kind for text_spans in spans for span in text_spans})
        )
        token_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        states = np.zeros(len(rows), np.int64)
        for first, end, text_spans in zip(token_offsets, token_offsets[1:], spans):
            starts = all_starts[first:end]
            ends = all_ends[first:end]
            for span in text_spans:
                span_tokens = first + np.flatnonzero(
                    (ends > span.start) & (starts < span.end)
                )
                states[span_tokens] = 2 * kinds.index(span.kind) + 2
                states[span_tokens[:1]] -= 1
        words, counts = np.unique(tokens.words, return_counts=True)
        lexicon = pd.Index(words[counts >= _MIN_WORD_COUNT])
        features, n_features = _extract_features(tokens, lexicon)
        shape = (n_features, 2 * len(kinds) + 1)
        return cls(kinds, lexicon, fit_crf(features, tokens.lines, states, shape))

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text, ordered by position."""
        tokens = tokenize(texts)
        states = self.crf.decode(
            _extract_features(tokens, self.lexicon)[0], tokens.lines
        )
        tagged = np.flatnonzero(states)
        states = states[tagged]
        line_numbers = np.searchsorted(tokens.lines, tagged, side="right")
        kinds = (states - 1) // 2
        run_offsets = find_run_offsets(
            kinds, np.cumsum(states % 2), line_numbers, tagged - np.arange(len(tagged))
        )
        first_idx = run_offsets[:-1]
        last_idx = run_offsets[1:] - 1
        char_spans = _byte_to_char_spans(
            texts, tokens.starts[tagged[first_idx]], tokens.ends[tagged[last_idx]]
        )
        spans = [[] for _ in range(len(texts))]
        for kind, row, start, end in np.column_stack(
            [kinds[first_idx], *char_spans]
        ).tolist():
            spans[row].append(Span(self.kinds[kind], start, end))
        return spans


def _build_word_shape_table() -> np.ndarray:
    """Build a shape id lookup by class mask, first character class and length. Non-words map to 0."""
    class_mask, initial_class, length = np.indices((8, 8, len(_LENGTH_CLASS)))
    # Exact length only matters for numbers and codes.
    length = np.where(
        class_mask & (_SMALL | _DIGIT) == _SMALL, np.minimum(length, 2), length
    )
    shape_index = (class_mask, initial_class == _CAPITAL, _LENGTH_CLASS[length])
    shapes = 1 + len(punctuation) + np.ravel_multi_index(shape_index, _WORD_SHAPES)
    return np.where(class_mask > 0, shapes, 0).astype(np.int16)


def _byte_to_char_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Convert each byte span to a row index and start and end code point offsets in that text."""
    data, offsets = as_bytes(texts)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    byte_positions = np.stack([offsets[rows], starts, ends])
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    text_starts, char_starts, char_ends = byte_positions - np.searchsorted(
        continuation_bytes, byte_positions
    )
    return rows, char_starts - text_starts, char_ends - text_starts


def _extract_features(tokens: Tokens, lexicon: pd.Index) -> tuple[np.ndarray, int]:
    """Return shape and lexicon features for each token's context window, and the feature count."""
    attributes = (
        (tokens.shapes, _N_SHAPES),
        (lexicon.get_indexer(tokens.words) + 1, len(lexicon) + 1),
    )
    shifts = range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    features = np.empty((len(attributes) * len(shifts), len(tokens.shapes)), np.int32)
    templates, n_features = iter(features), 0
    for values, n_values in attributes:
        padded = np.pad(values.astype(np.int32), _CONTEXT_RADIUS)
        for shift, template in zip(shifts, templates):
            np.add(
                padded[_CONTEXT_RADIUS + shift :][: len(values)],
                n_features,
                out=template,
            )
            # Use the padding feature where this shift crosses a line boundary.
            boundary_idx = tokens.lines[:-1, None] + np.arange(
                min(-shift, 0), max(-shift, 0)
            )
            template.put(boundary_idx, n_features, mode="wrap")
            n_features += n_values
    return features, n_features
