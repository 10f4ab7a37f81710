"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is stored there outlives the executor that computed it.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources.filesystem import FileSystem, join


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = join(tempfile.gettempdir(), f"starsift-{uuid.uuid4().hex}")
    FileSystem(spark, folder).make_own_folder(folder, temporary=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that lasts until the application ends."""
    _, folder = _allocate_folder(spark)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage and preserving its partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write the rows to a Parquet table that lasts until the application ends, and read it back.

    Unlike a checkpoint, the table supports column pruning and has a known size.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession), read_as)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table as soon as the ``with`` block exits."""
    fs, folder = _allocate_folder(rows.sparkSession)
    try:
        yield _store(rows, folder)
    finally:
        fs.remove_own_folder(folder)


def _allocate_folder(spark: SparkSession) -> tuple[FileSystem, str]:
    folder = join(shared_folder(spark), f"starsift-{uuid.uuid4().hex}")
    fs = FileSystem(spark, folder)
    fs.make_own_folder(folder, temporary=True)
    return fs, folder


def _store(
    rows: DataFrame, folder: str, read_as: StructType | None = None
) -> DataFrame:
    path = join(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)
