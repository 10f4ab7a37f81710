from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm.chosen_path import ChosenPath
from starsift.llm.components import connected_components
from starsift.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from starsift.session import session_settings
from starsift.sources import scratch
from starsift.sources.tables import create_local_dataframe
from tests.llm.made_up import (
    assert_extra_columns_preserved,
    make_documents_df,
    apply_random_edits,
    random_text,
)
from tests.test_executor_loss import simulate_executor_loss


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(4, len(words))))))


def reference_connected_components(n_vertices, edges):
    labels = list(range(n_vertices))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def test_connected_components_handles_long_paths_and_hubs(spark):
    rng = Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((99, leaf) for leaf in range(60, 100)),
    ]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    roots = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    ).collect()
    expected = [
        pair
        for pair in enumerate(reference_connected_components(200, edges))
        if pair[0] != pair[1]
    ]
    assert sorted(map(tuple, roots)) == expected


def test_duplicate_and_reversed_edges_count_once(spark):
    edges_df = create_local_dataframe(
        spark, [(1, 2), (2, 1), (1, 2), (3, 3)], "a long, b long"
    )
    assert list(map(tuple, connected_components(edges_df).collect())) == [(2, 1)]


def test_pairs_at_the_threshold_collide_at_max_depth():
    chosen_path = ChosenPath(width=1)
    rng = Random(1)
    collisions = []
    for _ in range(300):
        words = [f"w{word_id}" for word_id in rng.sample(range(10**9), 100)]
        pair = pa.array([" ".join(words[:90]), " ".join(words[10:])])
        tokens = chosen_path.minwise_tokens(chosen_path.shingles(pair))
        nodes = np.tile(np.arange(1, chosen_path.n_trees + 1, dtype=np.uint64), 2)
        text_indices = np.repeat([0, 1], chosen_path.n_trees)
        for _ in range(chosen_path.passes):
            nodes, text_indices = chosen_path.descend(nodes, text_indices, tokens)
        collisions.append(
            np.isin(nodes[text_indices == 0], nodes[text_indices == 1]).any()
        )
    assert np.mean(collisions) >= 0.98


@pytest.mark.parametrize(
    "leaf_size", [1024, 6], ids=["in leaves", "through crowded nodes"]
)
def test_groups_match_all_pairs_comparison(spark, leaf_size):
    rng = Random(2)
    base_text = random_text(rng, 150)
    long_text = random_text(rng, 30_000)
    edit_chain = [random_text(rng, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    numbers = [str(number) for number in range(103)]
    texts = [
        None,
        "",
        " \n",
        "one two",
        "ONE\ttwo ",
        "one two three",
        "É a",
        "é a",
        *edit_chain,
    ]
    texts += [
        " ".join(numbers),
        " ".join(numbers[:83]),
        " ".join(numbers[21:]),
        base_text,
        base_text,
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 200),
        *(random_text(rng, 40) for _ in range(20)),
    ]
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 7)) for _ in range(60)]
    rng.shuffle(texts)

    shingle_sets = list(map(shingle_set, texts))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a & b and 100 * len(a & b) >= 80 * len(a | b)
    ]
    expected = [
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in enumerate(
            reference_connected_components(len(texts), edges)
        )
    ]
    chosen_path = ChosenPath(width=4, leaf_size=leaf_size)
    result_df = group_near_duplicates(
        make_documents_df(spark, enumerate(texts)), chosen_path
    )
    simulate_executor_loss(spark)
    actual = result_df.select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, actual)) == expected
    assert_extra_columns_preserved(result_df)


def test_only_token_and_text_tables_write_a_file_per_shuffle_partition(
    spark, many_slices, monkeypatch
):
    rng = Random(4)
    n_cores = spark.sparkContext.defaultParallelism
    originals = [random_text(rng, 200) for _ in range(10 * n_cores)]
    source_ids = [*range(len(originals)), *[0] * 40]
    texts = [
        *originals,
        *(apply_random_edits(rng, originals[source_id], 1) for source_id in source_ids),
    ]
    file_counts, original_store = [], scratch._store

    def store_and_count_files(*args):
        stored_df = original_store(*args)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_count_files)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(4 * n_cores)}):
        result_df = group_near_duplicates(
            make_documents_df(spark, enumerate(texts)), ChosenPath(leaf_size=16)
        )
        actual = sorted(
            map(tuple, result_df.select("doc_id", "component_id").collect())
        )
    assert actual == list(enumerate([*range(len(originals)), *source_ids]))
    assert sum(count > 2 * n_cores for count in file_counts) <= 2


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rng = Random(3)
    a, b, c = (random_text(rng, 200) for _ in range(3))
    expected = [(1, a), (None, b), (1, c), (5, None), (5, None), (6, " ")]
    duplicates = [
        (1, a),
        (None, a),
        (2, apply_random_edits(rng, a, 1)),
        (None, b),
        (9, c),
    ]
    docs_df = make_documents_df(spark, duplicates + expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
