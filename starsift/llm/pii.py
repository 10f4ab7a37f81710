"""PII detection and redaction using regex patterns and a conditional random field."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.frames import text_udf, unique_column_name, with_struct_fields
from starsift.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from starsift.llm.span_tagger import SpanTagger

_SPANS_TYPE = "array<struct<kind string, start int, end int, by_pattern boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int32", "end": "int32", "by_pattern": "bool"}
    )
)


def fit_pii_tagger(examples: DataFrame, max_examples: int = 20_000) -> SpanTagger:
    """Train a tagger on short labelled passages: ``text`` and ``spans`` of ``(kind, start, end)``.

    At most ``max_examples`` rows are sampled by hash. Rows with null text and spans containing a
    null are skipped; null ``spans`` are treated as empty. A tagger trained without any spans
    detects nothing.
    """
    valid_examples = examples.select("text", "spans").filter(F.col("text").isNotNull())
    rows = (
        valid_examples.orderBy(F.xxhash64("text", "spans"))
        .limit(max_examples)
        .collect()
    )
    spans = [
        [
            Span(s.kind, s.start, s.end)
            for s in row.spans or ()
            if s and None not in tuple(s)
        ]
        for row in rows
    ]
    return SpanTagger.fit([row.text for row in rows], spans)


def find_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, in one pass without a shuffle.

    A span has a ``kind``, ``start`` and ``end`` in code points (end exclusive), and ``by_pattern``.
    All pattern matches are included, plus any tagger spans that do not overlap them. Spans are
    sorted by start, with ties between pattern kinds ordered as email, ip, card, phone.

    A null or empty text has no spans. Rows are processed independently, and empty input returns an
    empty DataFrame.
    """
    spans = text_udf(partial(_find_spans, tagger=tagger), _SPANS_TYPE)("text")
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def redact_pii(
    docs: DataFrame, tagger: SpanTagger, length_column: str | None = None
) -> DataFrame:
    """Replace the PII in ``text`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. If ``length_column`` exists,
    it is updated with the new length of each redacted text. Null text stays null, and all rows and
    all other columns are preserved.
    """
    temp_name = unique_column_name(docs, "redacted")
    result = docs.withColumn(
        temp_name, text_udf(partial(_redact, tagger=tagger), "string")("text")
    )
    if length_column in docs.columns:
        result = result.withColumn(
            length_column, F.coalesce(F.length(temp_name), length_column)
        )
    return result.withColumn("text", F.coalesce(temp_name, "text")).drop(temp_name)


def count_pattern_matches(spans: Column) -> list[Column]:
    """Return the match count columns ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``."""

    def count_matches(kind: str) -> Column:
        matches = F.filter(
            spans, lambda span: span["by_pattern"] & (span["kind"] == kind)
        )
        return F.size(matches).cast("long").alias(f"n_{kind}")

    return [count_matches(kind) for kind in PATTERN_KINDS]


def _iter_text_spans(
    texts: pa.Array, tagger: SpanTagger
) -> Iterator[tuple[str, list[tuple]]]:
    for text, tagger_spans in zip(texts.fill_null("").to_pylist(), tagger.tag(texts)):
        pattern_spans, pattern_mask = find_pattern_spans(text), bytearray(len(text))
        for _, start, end in pattern_spans:
            pattern_mask[start:end] = b"\1" * (end - start)
        extra_spans = [
            span
            for span in tagger_spans
            if not any(pattern_mask[span.start : span.end])
        ]
        spans = [(*span, True) for span in pattern_spans] + [
            (*span, False) for span in extra_spans
        ]
        yield text, sorted(spans, key=lambda span: span[1])


def _find_spans(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    return pa.array(
        [spans for _, spans in _iter_text_spans(texts, tagger)], _ARROW_SPANS_TYPE
    )


def _redact(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    """Replace spans with placeholders. Return null for unchanged texts to avoid resending them."""
    results = []
    for text, spans in _iter_text_spans(texts, tagger):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += text[cursor:start], f"[{kind.upper()}]"
            cursor = max(cursor, end)
        results.append("".join([*parts, text[cursor:]]) if spans else None)
    return pa.array(results, pa.string())
