from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift.schema import REVIEW_SCHEMA, SchemaError, validate_schema
from starsift.session import run_concurrently, session_settings
from starsift.sources import scratch, tables
from starsift.sources.filesystem import FileSystem
from starsift.sources.versions import ConcurrentWriteError, VersionedFolder
from tests.comparison import physical_plan
from tests.made_up import make_df


def test_schema_error_reports_all_mismatches(spark):
    valid_df = make_df(spark, []).withColumn("extra", F.lit(1))
    validate_schema(valid_df, REVIEW_SCHEMA)
    invalid_df = valid_df.drop("vine").withColumn("star_rating", F.lit("5"))
    with pytest.raises(
        SchemaError, match="star_rating is string, expected int.*vine.*absent"
    ):
        validate_schema(invalid_df, REVIEW_SCHEMA)


def test_existing_table_is_not_overwritten(spark, tmp_path):
    path = str(tmp_path / "table")
    tables.write_table(spark.range(3), path)
    with pytest.raises(FileExistsError):
        tables.write_table(spark.range(1), path)
    assert spark.read.parquet(path).count() == 3


def test_failed_publish_keeps_previous_version_readable(spark, tmp_path):
    output_dir = str(tmp_path)
    tables.publish_tables(spark, output_dir, {"a": spark.range(1)})
    failing_df = spark.range(1).select(F.raise_error("stopped").cast("int").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.publish_tables(spark, output_dir, {"a": spark.range(2), "b": failing_df})
    assert tables.read_published(spark, output_dir, "a").count() == 1
    tables.publish_tables(spark, output_dir, {"a": spark.range(3)})
    assert tables.read_published(spark, output_dir, "a").count() == 3


def test_no_version_is_visible_before_first_commit(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path / "odd [name]"))
    with versions.publish() as first_version, pytest.raises(FileNotFoundError):
        versions.latest()
    assert versions.latest() == first_version


def test_only_first_concurrent_writer_to_finish_commits(spark, tmp_path):
    slow_writer, fast_writer = (VersionedFolder(spark, str(tmp_path)) for _ in range(2))
    with pytest.raises(
        ConcurrentWriteError
    ), slow_writer.publish(), fast_writer.publish() as committed_path:
        pass
    assert slow_writer.committed() == [committed_path]


def test_only_directories_created_by_current_run_can_be_deleted(spark, tmp_path):
    with VersionedFolder(spark, str(tmp_path)).publish():
        pass
    versions = VersionedFolder(spark, str(tmp_path))
    for _ in range(3):
        with versions.publish():
            pass
    versions.discard_own(keep=1)
    retained_versions = [Path(path).name for path in versions.committed()]
    assert retained_versions == ["version-000001", "version-000004"]
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove_own_folder(str(tmp_path))


def test_materialize_writes_to_configured_directory(spark):
    scratch_dir = scratch.shared_folder(spark)
    assert scratch_dir == (spark.conf.get("spark.checkpoint.dir", None) or scratch_dir)
    files = scratch.materialize(spark.range(2)).inputFiles()
    assert files and all(scratch_dir.removeprefix("file:") in path for path in files)


def test_temporary_table_is_cleaned_up_on_failure(spark):
    with pytest.raises(KeyError), scratch.temporary_table(
        spark.range(3).coalesce(1)
    ) as temp_df:
        (file,) = temp_df.inputFiles()
        assert temp_df.count() == 3
        raise KeyError
    assert not FileSystem(spark, file).exists(file)


def test_only_tables_within_size_limit_are_broadcast(spark):
    lookup_df = scratch.materialize(spark.range(100))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, is_broadcast in ((1 << 20, True), (100, False)):
            joined_df = spark.range(1_000).join(
                tables.broadcast_if_small(lookup_df, limit), "id"
            )
            assert ("Broadcast" in physical_plan(joined_df), joined_df.count()) == (
                is_broadcast,
                100,
            )


def test_only_small_file_backed_dataframes_are_compacted(spark):
    cores = spark.sparkContext.defaultParallelism
    stored_df = scratch.materialize(spark.range(1_000))
    shuffled_df = stored_df.repartition(4 * cores, "id")
    unknown_size_df = spark.range(1_000)
    compacted_df = scratch.materialize(tables.compact_if_small(shuffled_df))
    assert len(compacted_df.inputFiles()) <= cores
    assert sorted(row.id for row in compacted_df.collect()) == list(range(1_000))
    assert tables.compact_if_small(shuffled_df, bytes_per_core=1) is shuffled_df
    assert tables.compact_if_small(unknown_size_df) is unknown_size_df


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_collect_bounded_enforces_row_limit(spark):
    assert tables.collect_bounded(spark.range(5), 5, "things").num_rows == 5
    with pytest.raises(tables.TooLargeError, match="more than 5 things"):
        tables.collect_bounded(spark.range(6), 5, "things")


def test_only_low_parallelism_scans_are_repartitioned(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    hashes_df = spark.range(60_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    single_file_df = tables.write_table(hashes_df.coalesce(1), str(tmp_path / "one"))
    multi_file_df = tables.write_table(
        hashes_df.repartition(cores), str(tmp_path / "many")
    )
    assert (
        "Exchange" in physical_plan(tables.repartition_if_small(single_file_df))
    ) == (cores > 1)
    assert tables.repartition_if_small(multi_file_df) is multi_file_df


def test_settings_are_restored(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(KeyError), session_settings(
        spark, {key: "3", "starsift.unset": "x"}
    ):
        assert spark.conf.get(key) == "3"
        raise KeyError
    assert (spark.conf.get(key), spark.conf.get("starsift.unset", None)) == (
        original_value,
        None,
    )


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("starsift.owner", "nightly")
    actions = [spark.range(7).count, lambda: sc.getLocalProperty("starsift.owner")]
    assert run_concurrently(spark, actions) == [7, "nightly"]
