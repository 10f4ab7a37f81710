"""Check that samples and sketches stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from starsift.queries import evaluation, preparation, profiling, sql, text
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approximate_quartiles_are_within_rank_error(spark, data_dir):
    column_names = [
        "star_rating",
        "helpful_votes",
        "total_votes",
        "review_body_wordcount",
    ]
    list_aggs = ", ".join(f"list({name})" for name in column_names)
    source = f"(SELECT *, {sql.WORD_COUNT} AS review_body_wordcount FROM reviews)"
    groups = run_sql(
        data_dir, f"SELECT product_category, {list_aggs} FROM {source} GROUP BY 1"
    )
    expected = {
        (category, name): sorted(value for value in values if value is not None)
        for category, *columns in groups
        for name, values in zip(column_names, columns, strict=True)
    }
    rows = profiling.describe_numeric_approx(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        values = expected[row.product_category, row.column_name]
        assert row.n == len(values)
        if not values:
            assert set(row[3:]) == {None}
            continue
        assert (row.min, row.max) == (values[0], values[-1])
        for fraction, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == quartile
            ]
            assert (
                min(abs(rank - fraction * row.n) for rank in ranks) <= 0.001 * row.n + 1
            )


def test_binned_auc_is_close_to_exact_auc(spark, data_dir):
    exact = {
        row[0]: row[1:] for row in run_sql(data_dir, evaluation.AREA_UNDER_ROC_SQL)
    }
    binned = evaluation.area_under_roc_binned(spark, data_dir).collect()
    assert {row[0]: pytest.approx(row[1:], abs=0.002) for row in binned} == exact


def test_vocabulary_size_is_within_five_percent(spark, data_dir):
    query = f"""
        SELECT product_category, count(*), sum(len(tokens)), list_unique(flatten(list(tokens)))
        FROM (SELECT product_category, {sql.TOKENS} AS tokens FROM {sql.USABLE_REVIEWS}) GROUP BY 1"""
    exact = {row[0]: row[1:] for row in run_sql(data_dir, query)}
    rows = text.vocabulary_size_approx(spark, data_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        n_rows, n_occurrences, n_distinct = exact[row.product_category]
        assert (row.n_rows, row.n_occurrences) == (n_rows, n_occurrences)
        assert abs(row.n_distinct - n_distinct) <= 0.05 * n_distinct


@pytest.mark.parametrize("group", ["star_rating", "product_category"])
def test_sample_is_deterministic_and_about_ten_percent_per_group(
    spark, data_dir, group
):
    usable_rows = run_sql(data_dir, f"SELECT * FROM {sql.USABLE_REVIEWS}")
    first_sample, second_sample = (
        preparation.sample_reviews(spark, data_dir).collect() for _ in range(2)
    )
    assert first_sample == second_sample
    assert Counter(map(tuple, first_sample)) <= Counter(usable_rows)
    sample_counts = Counter(row[group] for row in first_sample)
    for value, size in run_sql(
        data_dir, f"SELECT {group}, count(*) FROM {sql.USABLE_REVIEWS} GROUP BY 1"
    ):
        assert abs(sample_counts[value] - 0.1 * size) <= 1.6 * math.sqrt(size) + 3
