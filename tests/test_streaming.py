"""Tests for streaming jobs, covering restarts, late data, duplicates and micro-batch replay."""

import os
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starsift.ml.export import to_pipeline_model
from starsift.ml.model import LinearModel
from starsift.schema import FEED_SCHEMA
from starsift.sources.tables import read_table
from starsift.sources.versions import VersionedFolder
from starsift.streaming import monitors, state
from starsift.streaming.runner import (
    StreamOptions,
    append_to_table,
    read_counts,
    stream_table,
)
from tests.made_up import SCHEMAS, START, make_delivery


class StreamHarness:
    """Manage the source directory and output table of a streaming job under test."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.table = str(base_dir / "table")
        self.options = StreamOptions(
            str(base_dir / "log"), files_per_batch=1, state_partitions=2
        )
        self.inbox.mkdir()

    def deliver(self, rows, schema_name="review_feed"):
        """Stage a Parquet file, then move it into the inbox, since source files must appear atomically."""
        staging_path = self.inbox.with_name(
            f"{len(list(self.inbox.iterdir()))}.parquet"
        )
        pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[schema_name]), staging_path)
        staging_path.rename(self.inbox / staging_path.name)

    def run(self, job):
        job(self.spark, str(self.inbox), self.table, self.options).awaitTermination()

    def run_and_fail_after_publishing(self, job, monkeypatch):
        """Fail the job between publishing counts and committing the batch, so the next run replays it."""

        def fail(*_, **__):
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedFolder, "discard_own", fail)
            self.run(job)

    def counts(self):
        return set(map(tuple, read_counts(self.spark, self.table).collect()))


@pytest.fixture
def stream(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_exported_model_scores_stream(spark, stream, awkward_dir):
    model = LinearModel.from_table(read_table(spark, awkward_dir, "saved_model"))
    stream.deliver([make_delivery(1, 0)])
    stream_df = stream_table(spark, str(stream.inbox), FEED_SCHEMA, stream.options)
    scored_df = (
        to_pipeline_model(spark, model).transform(stream_df).select("probability")
    )
    append_to_table(scored_df, stream.table, stream.options).awaitTermination()
    (row,) = spark.read.parquet(stream.table).collect()
    expected = model.score_reviews(spark.read.parquet(str(stream.inbox))).first()
    assert row.probability[1] == pytest.approx(expected.probability)


def test_detects_duplicates_after_restart_and_replay(stream, monkeypatch):
    stream.deliver(
        [
            make_delivery(1, 23.9),
            make_delivery(2, 23.9),
            make_delivery(3, 9_000),
            make_delivery(4, None),
        ]
    )
    stream.run(monitors.monitor_daily_volume)
    stream.deliver(
        [
            make_delivery(5, 23.9, late_hours=9_000),
            make_delivery(6, 1, star_rating=None),
        ]
    )
    stream.run_and_fail_after_publishing(monitors.monitor_daily_volume, monkeypatch)
    stream.run(monitors.monitor_daily_volume)
    assert stream.counts() == {
        (date(2024, 2, 28), "Kitchen", 4, 2, 1, 1),
        (date(2025, 3, 9), "Kitchen", 1, 1, 0, 0),
    }


def test_yearly_volume_applies_updates_and_ignores_stale_versions(stream, monkeypatch):
    def make_version(delivery_id, hours, review_id, year, stars=5):
        review_date = f"{year}-01-01"
        return make_delivery(
            delivery_id,
            hours,
            review_id=review_id,
            review_date=review_date,
            star_rating=stars,
        )

    stream.deliver([make_version(n, 5, n, 2010 + n) for n in range(1, 5)])
    stream.run(monitors.monitor_yearly_volume)
    assert stream.counts() == {(2010 + n, 1, 1) for n in range(1, 5)}

    stale = [
        make_version(10, 4, 1, 2020),
        make_version(11, None, 1, 2020),
        make_version(12, 9, 1, 2020, None),
    ]
    updates = [
        make_version(13, 5, 2, 2012, stars=1),
        make_version(14, 6, 3, 2011),
        make_version(15, 6, 4, "never"),
    ]
    hot_key_versions = [
        make_version(100 + n, n % 7, -(2**40), 2000 + n % 7) for n in range(25_000)
    ]
    stream.deliver(stale + updates + hot_key_versions)
    stream.run_and_fail_after_publishing(monitors.monitor_yearly_volume, monkeypatch)
    stream.run(monitors.monitor_yearly_volume)
    assert stream.counts() == {(2011, 2, 2), (2012, 1, 0), (2006, 1, 1)}


def test_updates_match_existing_reviews_after_state_snapshot(stream, monkeypatch):
    monkeypatch.setattr(state, "_CHANGES_PER_SNAPSHOT", 1)
    for i, review_ids in enumerate([(None, 2**62), (7,), (None, 7)]):
        review_date = f"{2010 + i}-01-01"
        stream.deliver(
            [
                make_delivery(i, i, review_id=n, review_date=review_date)
                for n in review_ids
            ]
        )
    stream.run(monitors.monitor_yearly_volume)
    assert stream.counts() == {(2010, 1, 1), (2012, 2, 2)}


def test_monitor_output_is_readable_at_startup_and_includes_late_scores(spark, stream):
    def make_score(days, stars, probability):
        scored_at = None if days is None else START + timedelta(days=days)
        return {
            "model_name": "m",
            "star_rating": stars,
            "probability": probability,
            "scored_at": scored_at,
        }

    batches = [
        [make_score(0, 5, 0.9), make_score(400, 1, 0.5)],
        [make_score(0, 1, 0.6), make_score(None, 5, 1)],
    ]
    options = StreamOptions(stream.options.checkpoint, interval="100 milliseconds")
    query = monitors.monitor_model_quality(
        spark, str(stream.inbox), stream.table, options
    )
    try:
        assert stream.counts() == set()
        for batch in batches:
            stream.deliver(batch, "score_log")
            query.processAllAvailable()
    finally:
        query.stop()
    assert stream.counts() == {
        ("m", date(2024, 2, 28), 0, 1, 0, 1, 0.5),
        ("m", date(2025, 4, 3), 1, 0, 0, 0, 1.0),
    }
