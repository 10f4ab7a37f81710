"""Tests for the jobs that clean, validate, export and merge reviews."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starsift.operators.validation import ERROR_COLUMNS, split_by_validity
from starsift.plans.exports import export_in_date_order, write_partitioned_by_year
from starsift.queries.cleaning import validate_reviews
from starsift.schema import REVIEW_SCHEMA, SchemaError
from starsift.session import session_settings
from starsift.sources.filesystem import FileSystem
from starsift.sources.tables import read_table
from starsift.sources.zones import Zones
from tests.comparison import assert_same_rows, physical_plan
from tests.made_up import make_delivery, make_df, make_review, make_tsv_line, write_tsv


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_tsv(
        landing_dir / "a.tsv",
        [
            make_tsv_line(review_id=1, review_body="Zébra", review_headline=None),
            make_tsv_line(review_id=2, review_body="日本語"),
            make_tsv_line(review_id=3, star_rating="five"),
            make_tsv_line(review_id=4, star_rating=None, review_body=None),
        ],
    )
    write_tsv(landing_dir / "b.tsv", [make_tsv_line(review_id=5)] * 2)
    write_tsv(landing_dir / "c.tsv", [])
    return str(landing_dir)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "raw")


def interrupt_before_commit(monkeypatch, job):
    """Run the job and interrupt it after it writes its data but before it commits."""

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "create_marker", raise_interrupt)
        job()


def modification_times(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def test_union_of_valid_and_quarantined_rows_equals_input(spark, awkward_dir, tmp_path):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    validate_reviews(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(
        Zones(str(tmp_path)).quarantine("faulty_reviews")
    )
    assert quarantined_df.columns == [*REVIEW_SCHEMA.names, *ERROR_COLUMNS]
    valid_df, _ = split_by_validity(reviews_df)
    assert_same_rows(
        valid_df.union(quarantined_df.drop(*ERROR_COLUMNS)).collect(),
        reviews_df.collect(),
    )
    with pytest.raises(SchemaError):
        split_by_validity(reviews_df.drop("vine"))


def test_year_filter_uses_partition_pruning(spark, output):
    days = ["2015-08-29", "2015-01-01", "2016-01-01", "unknown"]
    partitioned_df = write_partitioned_by_year(
        make_df(spark, [make_review(review_date=day) for day in days]), output
    )
    assert len(list(Path(output).glob("review_year=*/*.parquet"))) == 3
    filtered_df = partitioned_df.filter("review_year = 2015")
    assert filtered_df.count() == 2
    assert "PartitionFilters: [isnotnull(review_year" in physical_plan(filtered_df)


@pytest.mark.usefixtures("many_slices")
def test_export_sorts_by_date_and_spreads_duplicates_across_partitions(spark, output):
    unique_reviews = [
        make_review(review_id=-n, review_date=f"{2030 - n}-01-01") for n in range(40)
    ]
    reviews_df = make_df(
        spark, [*unique_reviews, *[make_review()] * 160, make_review(review_date=None)]
    ).repartition(3)
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "20"}):
        exported_rows = (
            export_in_date_order(reviews_df, output).sort("position").collect()
        )
    files = sorted(Path(output).glob("*.parquet"))
    written_rows = [
        (file.name[:10], row)
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    days = [row["review_day"] for _, row in written_rows]
    assert days[0] is None and days[1:] == sorted(days[1:])
    assert [(row.position, row.review_day) for row in exported_rows] == list(
        enumerate(days, start=1)
    )
    assert (
        len({partition for partition, row in written_rows if row["review_id"] == 1}) > 4
    )


def make_review_update(delivery_id, hours, review_id, body):
    return make_delivery(delivery_id, hours, review_id=review_id, review_body=body)


BATCHES = [
    [make_review_update(10, 5, 1, "newer"), make_review_update(11, None, 4, "undated")],
    [make_review_update(12, 2, 1, "late"), make_review_update(13, 1, 4, "a")],
    [make_review_update(14, 1, 4, "bé"), make_review_update(15, 9, 3, None)],
]
EXPECTED_MERGED_ROWS = [
    (1, "newer"),
    (2, "stored"),
    (2, "stored"),
    (3, "stored"),
    (4, "b"),
]
