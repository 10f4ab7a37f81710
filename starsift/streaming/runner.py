"""Sources, sinks and run options shared by the streaming jobs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from starsift.session import session_settings
from starsift.sources.filesystem import join
from starsift.sources.landing import lines_with_file_name, require_no_hidden_files
from starsift.sources.tables import (
    create_local_dataframe,
    publish_tables,
    read_published,
)
from starsift.sources.versions import VersionedFolder
from starsift.streaming.state import apply_versions

# Keep unbounded state on disk in RocksDB, and upload only its changelog for each micro-batch.
_LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Retain superseded snapshots for readers that are still using them. The retention window also
# covers the last full snapshot of the record versions.
_RETAINED_SNAPSHOTS = 100
# Writing one file per state partition would produce tiny files.
_PARTITIONS_PER_FILE = 64


@dataclass(frozen=True)
class StreamOptions:
    """Run options for a streaming query.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the available files and terminates, which suits scheduled jobs. ``state_partitions``
    is fixed on the first run and defaults to the number of cores; size it for expected growth.
    """

    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None


def stream_table(
    spark: SparkSession, folder: str, schema: StructType, options: StreamOptions
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a folder."""
    return _stream_reader(spark, options).schema(schema).parquet(folder)


def stream_lines(spark: SparkSession, folder: str, options: StreamOptions) -> DataFrame:
    """Stream ``(file_name, line)`` rows from text files as they arrive in a folder."""
    require_no_hidden_files(spark, [folder])
    return lines_with_file_name(_stream_reader(spark, options).text(folder))


def append_to_table(
    df: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append to a Parquet table. The sink's metadata log hides files from uncommitted batches."""
    return _stream_writer(df, options).format("parquet").start(table)


def write_counts_stream(
    counts: DataFrame, table: str, options: StreamOptions, large_state: bool = False
) -> StreamingQuery:
    """Publish a full snapshot of a small streaming aggregate after every micro-batch.

    The totals are held in Spark's checkpointed state, so a batch that is replayed after a restart
    publishes the same totals again. Read the table with ``read_counts``.
    """
    spark = counts.sparkSession
    folder = VersionedFolder(spark, table)
    n_partitions = options.state_partitions or spark.sparkContext.defaultParallelism
    n_files = math.ceil(n_partitions / _PARTITIONS_PER_FILE)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with folder.publish() as version_path:
            batch_df.repartition(n_files).write.parquet(join(version_path, "counts"))
        folder.discard_own(keep=_RETAINED_SNAPSHOTS)

    if not folder.find_latest():
        publish_batch(create_local_dataframe(spark, [], counts.schema.toDDL()), -1)
    settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
    if large_state:
        settings |= _LARGE_STATE_CONFIG
    # A streaming query copies the session's settings when it starts.
    with session_settings(spark, settings):
        return (
            _stream_writer(counts, options)
            .outputMode("complete")
            .foreachBatch(publish_batch)
            .start()
        )


def write_deduplicated_counts_stream(
    versions: DataFrame, group_cols: Sequence[str], table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain counts over the latest version of each key; see ``state.apply_versions``.

    Record versions are committed together with the counts. Read the table with ``read_counts``.
    """
    spark = versions.sparkSession
    folder = VersionedFolder(spark, table)

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with folder.publish() as version_path:
            apply_versions(batch_df, folder, version_path, group_cols)
        folder.discard_own(keep=_RETAINED_SNAPSHOTS)

    if not folder.find_latest():
        ddl = versions.select("version.counted.*").schema.toDDL()
        publish_tables(spark, table, {"counts": create_local_dataframe(spark, [], ddl)})
    return _stream_writer(versions, options).foreachBatch(publish_batch).start()


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by ``write_counts_stream``."""
    return read_published(spark, table, "counts")


def _stream_reader(spark: SparkSession, options: StreamOptions) -> DataStreamReader:
    # By default, Spark ignores files modified more than a week before the newest one seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if options.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
    return reader


def _stream_writer(df: DataFrame, options: StreamOptions) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", options.checkpoint)
    if options.interval:
        return writer.trigger(processingTime=options.interval)
    return writer.trigger(availableNow=True)
