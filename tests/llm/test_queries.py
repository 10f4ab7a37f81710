"""Check the jobs against Python and SQL references, using production settings on sample tables."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starsift.llm import queries
from starsift.llm.license_templates import PHRASES
from starsift.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.brute_force import pairwise_auc
from tests.comparison import assert_matches_sql
from tests.llm.test_decontamination import containment
from tests.llm.test_near_duplicates import shingle_set, reference_connected_components
from tests.llm.test_packing import assert_contiguous_packing, tokenizer_file


def read_column_by_id(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[1].to_pylist())))


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents")


def test_repeated_passages(spark, sample_dir, texts):
    def hash_windows(data):
        return [hash(data[start : start + 200]) for start in range(len(data) - 199)]

    counts = Counter(
        window_hash
        for text in texts.values()
        for window_hash in hash_windows(text.encode())
    )
    actual = collect_by_id(queries.repeated_passages(spark, sample_dir))
    for doc_id, data in ((doc_id, text.encode()) for doc_id, text in texts.items()):
        mask = bytearray(len(data))
        for start in (
            start
            for start, window_hash in enumerate(hash_windows(data))
            if counts[window_hash] > 1
        ):
            mask[start : start + 200] = b"\1" * 200
        retained_digest = sha256(
            bytes(byte for byte, masked in zip(data, mask) if not masked)
        ).hexdigest()
        assert actual[doc_id][1:] == (
            len(data),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            retained_digest,
        )


def test_packed_sequences(spark, sample_dir, texts):
    chunks = sorted(queries.packed_sequences(spark, sample_dir).collect())
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        ):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, zlib.crc32(ids[start:end]))
            )
    assert [row[:5] for row in chunks] == expected
    assert_contiguous_packing(chunks, 1024)
    assert (
        len({row.sequence_id for row in chunks})
        < sum(row.length for row in chunks) / 1024 + 4
    )


def test_toxicity_scores_on_held_out_labels(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    actual = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in actual.items()
    )
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    labelled_rows = [(label["toxic"], actual[label["doc_id"]]) for label in labels]
    y_true, scores = np.array(
        [(toxic, row.score) for toxic, row in labelled_rows if row.held_out]
    ).T
    assert (
        pairwise_auc(y_true, scores) >= 0.95
        and np.mean((scores >= 0.5) == y_true) >= 0.97
    )


def test_personal_data(spark, sample_dir, texts):
    actual = collect_by_id(queries.personal_data(spark, sample_dir))
    for doc_id, text in texts.items():
        spans, row = find_pattern_spans(text), actual[doc_id]
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [sum(span.kind == kind for span in spans) for kind in PATTERN_KINDS]
        assert row[1:6] == (
            *counts,
            sha256(",".join(span_strings).encode()).hexdigest(),
        )
        assert set(span_strings) <= set(row.spans.split(","))
    clean_ids = [
        doc_id
        for doc_id, text in texts.items()
        if not re.search("[0-9]|[A-Z]{12}", text)
    ]
    assert (
        sum(bool(actual[doc_id].spans) for doc_id in clean_ids) <= len(clean_ids) / 500
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    items = read_column_by_id(sample_dir, "benchmark")
    actual = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    for doc_id, text in texts.items():
        expected_ids = [
            str(item_id)
            for item_id, item in items.items()
            if containment(item, text) >= 0.8
        ]
        assert actual[doc_id]["items"] == ",".join(expected_ids)
    assert any(row.contaminated for row in actual.values())


def test_license_labels(spark, sample_dir, texts):
    actual = collect_by_id(queries.license_labels(spark, sample_dir))
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        mentions = {
            position: label
            for phrase, label in PHRASES.items()
            for position in range(len(words))
            if words[position : position + phrase.count(" ") + 1] == phrase.split()
        }
        position_range = (min(mentions, default=None), max(mentions, default=None))
        row = actual[doc_id]
        assert row[1:6] == (
            len(words),
            len(mentions),
            *position_range,
            ",".join(sorted({*mentions.values()})),
        )
        assert {*mentions.values()} <= {*row.labels.split(",")} and 0 <= row.score <= 1


def test_near_duplicate_groups(spark, sample_dir, texts):
    shingle_sets = {
        doc_id: set(map(hash, shingle_set(text))) for doc_id, text in texts.items()
    }
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    roots = reference_connected_components(max(shingle_sets) + 1, edges)
    expected = [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    ]
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )


def test_similar_embeddings(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings")
    normalised = {
        vec_id: vector / np.linalg.norm(vector) for vec_id, vector in vectors.items()
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id in normalised
        if query_id % 50 == 0
        for vec_id in sorted(
            normalised.keys() - {query_id},
            key=lambda i: -normalised[i] @ normalised[query_id],
        )[:5]
    }
    actual = (
        queries.similar_embeddings(spark, sample_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(ground_truth) and len(
        ground_truth & set(map(tuple, actual))
    ) >= 0.9 * len(ground_truth)


def test_archived_pages(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.ARCHIVED_PAGES_SQL)
