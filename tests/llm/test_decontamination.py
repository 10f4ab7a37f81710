import re
from random import Random

import numpy as np

from starsift.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
    nested_minhashes,
)
from starsift.llm.words import Hashes
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents_df,
    apply_random_edits,
    random_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def containment(item, text):
    item_words, doc_words = (
        re.findall(r"\w+", (value or "").lower()) for value in (item, text)
    )
    width = min(5, len(item_words))
    padded = f" {' '.join(doc_words)} "
    shingles = set(zip(*(item_words[shift:] for shift in range(width))))
    return sum(f" {' '.join(shingle)} " in padded for shingle in shingles) / max(
        len(shingles), 1
    )


def test_each_minhash_level_contains_the_minimum_per_bin():
    values = np.random.default_rng(0).integers(2**64, size=500, dtype=np.uint64)
    _, minhashes, levels = nested_minhashes(Hashes(values, np.array([0, 0, 500])))
    for level in range(14):
        minima = {
            value >> (64 - level): value
            for value in sorted(values.tolist(), reverse=True)
        }
        assert set(minhashes.view(np.uint64)[levels <= level].tolist()) == set(
            minima.values()
        )


def test_longer_items_allow_shorter_signatures():
    loads = [ContainmentRule().tuning(size)[0] for size in (1, 10, 100, 1_000)]
    assert loads == sorted(loads) and loads[-1] > 10


def test_contamination_matches_brute_force_containment(spark):
    rng = Random(1)
    items = [
        random_text(rng, n_words) for n_words in (3, 5, 6, 14, 14, 29, 40, 54, 90, 400)
    ]
    texts = [None, "", "!", f"{random_text(rng, 40_000)} {items[3]}", items[5].upper()]
    texts += [items[6].replace(" ", ",\n"), " ".join(items)]
    for item in items * 12:
        words = item.split(" ")
        filler = random_text(rng, rng.choice([0, 30, 900]))
        split_index = rng.randrange(len(words) // 3 + 1)
        rotated = " ".join(words[split_index:] + words[:split_index])
        variants = [
            apply_random_edits(rng, item, 1),
            " ".join(words[split_index:]),
            rotated,
        ]
        texts.append(f"{filler} {rng.choice(variants)} {random_text(rng, 5)}")
    benchmark = [*enumerate(items), (20, items[4]), (21, None), (22, "?")]
    docs_df = make_documents_df(
        spark, [(i % 7 or None, text) for i, text in enumerate(texts + texts[:9])]
    )
    benchmark_df = table(spark, benchmark + benchmark[:5], ITEMS_SCHEMA)

    result_df = find_contamination(docs_df, benchmark_df)
    rows = result_df.collect()
    for row in rows:
        scores = [(item_id, containment(item, row.text)) for item_id, item in benchmark]
        expected = [pair for pair in scores if pair[1] >= 0.8]
        assert list(map(tuple, row.matches)) == expected and row.contaminated == bool(
            expected
        )
    n_clean = sum(not row.contaminated for row in rows)
    assert len(rows) == len(texts) + 9 and 30 < n_clean < len(rows) - 30
    assert_extra_columns_preserved(result_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == n_clean


def test_empty_tables(spark):
    items_df = table(spark, [(1, "a b c")], ITEMS_SCHEMA)
    empty_items_df = table(spark, [], ITEMS_SCHEMA)
    assert (
        find_contamination(make_documents_df(spark, [(1, "a b c")]), empty_items_df)
        .first()
        .matches
        == []
    )
    assert find_contamination(make_documents_df(spark, []), items_df).collect() == []
