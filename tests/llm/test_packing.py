import math
import os
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starsift.llm.packing import assemble_sequences, pack_chunks
from starsift.llm.packing_plan import plan_sequences
from starsift.llm.tokenizing import ID_TYPE, CachedTokenizer, tokenize_and_chunk
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents_df,
    random_text,
    table,
)
from tests.test_executor_loss import simulate_executor_loss


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def assert_contiguous_packing(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_tokenizer_matches_uncached_token_ids(name):
    rng = Random(0)
    parts = [
        *" \n\t.,'",
        "  ",
        "'s",
        "a",
        "The",
        "7",
        "é",
        "í",
        "À",
        "×",
        "😀",
        "<|endoftext|>",
    ]
    parts += ["\xa0", "\x85", " ", "　", "\x1c", ".\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4_000)]
    uncached = Tokenizer.from_file(tokenizer_file(name))
    cached = CachedTokenizer(Path(tokenizer_file(name)).read_text("utf-8"))
    for batch in (texts[:2_000], [""], texts[2_000:]):
        ids, offsets = cached.encode(pa.array(batch))
        expected = [
            uncached.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(database=None, deadline=None, max_examples=40)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 50, 10**10]), min_size=1, max_size=20))
def test_packing_plan_meets_demand_exactly(counts):
    planned_counts = Counter()
    for pattern, n_sequences in plan_sequences(np.array([0, *counts]), pricings=6):
        assert 0 < sum(length * n_chunks for length, n_chunks in pattern) <= len(counts)
        planned_counts.update(
            {length: n_chunks * n_sequences for length, n_chunks in pattern}
        )
    assert [planned_counts[length + 1] for length in range(len(counts))] == counts


def test_packing_plan_is_near_optimal_on_best_fit_decreasing_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert (
        sum(n_sequences for _, n_sequences in plan_sequences(demand)) <= 9_000 * 1.002
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    rng = Random(1)
    texts = [None, "", " a" * 63, " a" * 64, random_text(rng, 20_000)]
    texts += [random_text(rng, rng.randrange(30)) for _ in range(200)]
    docs = [*enumerate(texts), (None, "no id"), (7, texts[7])]
    packed_df = pack_chunks(
        tokenize_and_chunk(make_documents_df(spark, docs), tokenizer_file(), 64, 2),
        64,
        50,
    )
    chunks = packed_df.collect()
    assert_contiguous_packing(chunks, 64)
    simulate_executor_loss(spark)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) <= math.ceil(sum(row.length for row in chunks) / 64) + 8

    expected = Counter()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        ):
            expected[
                doc_id,
                chunk_index,
                max(end - 64, 0),
                tuple(ids[max(end - 64, 0) : end]),
            ] += 1

    def read_token_ids(row):
        return tuple(
            np.frombuffer(sequences[row.sequence_id], ID_TYPE)[row.offset :][
                : row.length
            ]
        )

    assert Counter((*row[:3], read_token_ids(row)) for row in chunks) == expected


def test_packs_duplicate_rows_separately_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [3] * 300 + [None, 0, 10]
    packed_df = pack_chunks(
        table(spark, [(n,) for n in lengths], "length int"), 9, lane_rows=20
    )
    rows = packed_df.collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 10}
    assert_contiguous_packing([row for row in rows if row.length == 3], 9)
    assert len(rows) == len(lengths) and len({row.sequence_id for row in rows}) == 101
    assert_extra_columns_preserved(packed_df)


def test_empty_input_returns_no_chunks(spark):
    chunks_df = tokenize_and_chunk(make_documents_df(spark, []), tokenizer_file(), 8, 2)
    assert pack_chunks(chunks_df, 8).collect() == []
