import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm.batches import as_bytes
from starsift.llm.repeats import remove_duplicate_substrings
from starsift.llm.suffix_sort import find_minimizer_runs, sort_suffixes
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.test_executor_loss import simulate_executor_loss


def assert_matches_brute_force(rows, texts, window):
    def extract_windows(text):
        data = (text or "").encode()
        return [data[start : start + window] for start in range(len(data) - window + 1)]

    counts = Counter(substring for text in texts for substring in extract_windows(text))
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        data = (row.text or "").encode()
        mask = bytearray(len(data))
        for start, substring in enumerate(extract_windows(row.text)):
            if counts[substring] > 1:
                mask[start : start + window] = b"\1" * window
        assert (row.n_bytes, row.n_removed) == (len(data), sum(mask))
        assert list(map(tuple, row.removed)) == [
            run.span() for run in re.finditer(b"\1+", mask)
        ]
        assert row.kept == bytes(byte for byte, masked in zip(data, mask) if not masked)


@settings(database=None, deadline=None)
@given(
    st.lists(st.sampled_from([b"abab", b"ba", b"\xff\0"]), max_size=60),
    st.integers(8, 21),
)
def test_radix_sort_returns_exactly_the_duplicate_windows_in_order(parts, depth):
    data = b"".join(parts) + bytes(depth)
    starts = np.arange(len(data) - depth + 1)
    duplicate_starts, group_offsets = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts * 0, depth
    )
    counts = Counter(data[start : start + depth] for start in starts)
    duplicates = sorted(
        substring for substring in counts.elements() if counts[substring] > 1
    )
    assert [data[start : start + depth] for start in duplicate_starts] == duplicates
    assert np.diff(group_offsets).tolist() == list(Counter(duplicates).values())


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", min_size=20, max_size=90), min_size=1), st.integers(8, 20)
)
def test_minimizer_runs_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, seed_length
):
    runs = find_minimizer_runs(*as_bytes(pa.array(texts)), 20, seed_length)
    positions, buckets = [], {}
    for text_index, run_start, n_suffixes, minimizer, n_seeds in zip(*runs):
        starts = range(run_start, run_start + n_suffixes)
        windows = {texts[text_index][start : start + 20] for start in starts}
        assert all(
            buckets.setdefault(substring, minimizer) == minimizer
            for substring in windows
        )
        assert n_seeds > 1 or len(windows) == n_suffixes
        positions += [(text_index, start) for start in starts]
    assert positions == [
        (i, start) for i, text in enumerate(texts) for start in range(len(text) - 19)
    ]


def test_removes_exactly_the_duplicate_bytes_from_edge_case_documents(spark):
    rng = Random(1)
    passage = random_text(rng, 80)
    duplicate = random_text(rng, 100)
    long_text = random_text(rng, 50_000)
    at_threshold, below_threshold = (
        random_text(rng, 60).replace("é", "e")[:size] for size in (200, 199)
    )
    halves = random_text(rng, 22), random_text(rng, 22)
    texts = [
        *(
            None,
            "",
            "tiny",
            "tiny",
            duplicate,
            duplicate,
            duplicate,
            apply_random_edits(rng, duplicate, 2),
        ),
        *(f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}", passage[3:]),
        *(
            f"1{at_threshold}2",
            f"3{at_threshold}4",
            f"1{below_threshold}2",
            f"3{below_threshold}4",
        ),
        *("z" * 201, "y" * 200, "😀" * 900, *halves, "".join(halves)),
        *(long_text, long_text[250_000:255_000], (random_text(rng, 70) + "|") * 2),
    ]
    doc_ids = [None if i % 5 == 0 else i // 3 for i in range(len(texts))]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, zip(doc_ids, texts))
    )
    simulate_executor_loss(spark)
    assert_matches_brute_force(result_df.collect(), texts, 200)
    assert_extra_columns_preserved(result_df)


def test_splitting_skewed_buckets_preserves_results(spark):
    rng = Random(2)
    passage = random_text(rng, 30)
    texts = [
        random_text(rng, 3)
        + passage[rng.randrange(40) : -rng.randint(1, 40)]
        + random_text(rng, 3)
        for _ in range(150)
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=90)) for _ in range(60)]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, enumerate(texts)), window=48, slice_suffixes=40
    )
    assert_matches_brute_force(result_df.collect(), texts, 48)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_rejects_window_shorter_than_one_radix_digit(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(make_documents_df(spark, []), window=7)
