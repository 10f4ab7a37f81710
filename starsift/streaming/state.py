"""Stateful streaming operators for duplicate and edited deliveries.

Both operators deduplicate their input map-side, so a review that is delivered millions of times
sends only a few rows to the stateful step.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.sources.filesystem import FileSystem, join
from starsift.sources.scratch import temporary_table
from starsift.sources.tables import broadcast_if_small, write_table
from starsift.sources.versions import VersionedFolder

# Write a new full snapshot of the latest versions after this many batches of changes.
_CHANGES_PER_SNAPSHOT = 32


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting only the first occurrence of each row."""

    # Nested functions are pickled by value, so the workers don't need this package installed.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def apply_versions(
    batch_df: DataFrame, table: VersionedFolder, folder: str, group_cols: Sequence[str]
) -> None:
    """Write the table's updated ``counts`` to ``folder``, counting only each key's latest version.

    The batch has a ``key`` and a ``version`` struct, whose ``counted`` field is its contribution
    to the counts, or null. Versions that compare greater than the stored ones are written
    alongside the counts. A replayed batch has no such versions, so the update is idempotent.
    """
    with temporary_table(_latest_version_per_key(batch_df)) as incoming:
        stored, n_batches = _read_stored_versions(incoming, table)
        keys = broadcast_if_small(incoming).select(F.col("key").alias("wanted"))
        existing = _latest_version_per_key(
            stored.join(keys, F.col("key").eqNullSafe(F.col("wanted")), "semi")
        )
        joined = incoming.join(
            existing.toDF("known", "before"),
            F.col("key").eqNullSafe(F.col("known")),
            "left",
        )
        upserts = joined.filter("before IS NULL OR version > before").drop("known")
        changes = write_table(upserts, join(folder, "changes"))
    if n_batches >= _CHANGES_PER_SNAPSHOT:
        _latest_version_per_key(stored.union(changes.drop("before"))).write.parquet(
            join(folder, "latest")
        )

    previous_counts = batch_df.sparkSession.read.parquet(join(table.latest(), "counts"))
    measures = [name for name in previous_counts.columns if name not in group_cols]
    additions, retractions = (
        changes.filter(f"{version_col}.counted IS NOT NULL").select(
            f"{version_col}.counted.*"
        )
        for version_col in ("version", "before")
    )
    combined = previous_counts.union(additions).union(
        retractions.withColumns({c: -F.col(c) for c in measures})
    )
    counts = combined.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    counts.filter(F.col(measures[0]) != 0).write.parquet(join(folder, "counts"))


def _latest_version_per_key(versions: DataFrame) -> DataFrame:
    return versions.groupBy("key").agg(F.max("version").alias("version"))


def _read_stored_versions(
    template_df: DataFrame, table: VersionedFolder
) -> tuple[DataFrame, int]:
    """Return the latest full snapshot plus subsequent changes, and the number of tables read."""
    spark, paths = template_df.sparkSession, []
    fs = FileSystem(spark, table.path)
    for folder in reversed(table.committed()):
        if fs.exists(join(folder, "latest")):
            paths.append(join(folder, "latest"))
            break
        paths += filter(fs.exists, [join(folder, "changes")])
    return spark.read.schema(template_df.schema).parquet(*paths), len(paths)
