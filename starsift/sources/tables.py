"""Parquet table I/O, and transfer of model-sized tables between Spark and Python."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.session import run_concurrently
from starsift.sources.filesystem import FileSystem, join, require_path_absent
from starsift.sources.versions import VersionedFolder

# Spark's default minimum size for a file split.
_MIN_SPLIT_BYTES = 4 << 20
# Enough compressed review text for processing time to exceed task startup overhead.
_MIN_TASK_BYTES = 128 << 10
# Parquet files of this size can expand to a few hundred megabytes as an in-memory hash table.
MAX_BROADCAST_BYTES = 16 << 20
# Up to this much Parquet per core, an extra shuffle costs less than a file per shuffle partition.
_COMPACT_BYTES_PER_CORE = 16 << 20


class TooLargeError(ValueError):
    """Raised when data that must fit in one process's memory exceeds its size limit."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back, with partition columns last.

    Fails if the output already exists.
    """
    require_path_absent(df.sparkSession, path)
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    read_schema = StructType(
        sorted(df.schema, key=lambda field: field.name in partition_by)
    )
    return df.sparkSession.read.schema(read_schema).parquet(path)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has too few input splits to use every core.

    Useful before expensive text processing. A large scan is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    uris = df.inputFiles()
    if not 0 < len(uris) < n_cores:
        return df
    total_bytes = sum(_file_sizes(df.sparkSession, uris))
    n_partitions = min(n_cores, total_bytes // _MIN_TASK_BYTES)
    n_splits = max(len(uris), total_bytes // _MIN_SPLIT_BYTES)
    return df.repartition(n_partitions) if n_partitions >= 2 * n_splits else df


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed table if its files total at most ``max_bytes``.

    A larger table uses a shuffle join, where adaptive query execution splits skewed partitions.
    """
    totals = accumulate(_file_sizes(df.sparkSession, df.inputFiles()))
    return F.broadcast(df) if all(total <= max_bytes for total in totals) else df


def compact_if_small(
    df: DataFrame, bytes_per_core: int = _COMPACT_BYTES_PER_CORE
) -> DataFrame:
    """Repartition shuffle output to one partition per core for writing, if its inputs are small.

    Otherwise every shuffle partition writes a file, however few rows it has, and every later scan
    opens them all. Results from larger tables are returned unchanged, without another shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    uris = df.inputFiles()
    totals = accumulate(_file_sizes(df.sparkSession, uris))
    is_small = uris and all(total <= n_cores * bytes_per_core for total in totals)
    return df.repartition(n_cores) if is_small else df


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect all rows as an Arrow table, raising ``TooLargeError`` above ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"there are more than {max_rows:,} {description}")
    return table


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small single-partition DataFrame, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write several tables concurrently, each to a new subfolder named after it."""
    writes = [
        partial(df.write.parquet, join(folder, name)) for name, df in tables.items()
    ]
    run_concurrently(spark, writes)


def publish_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Atomically publish related tables as a new version that supersedes the previous one."""
    with VersionedFolder(spark, folder).publish() as version_path:
        write_tables(spark, version_path, tables)


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder's latest published version."""
    return spark.read.parquet(join(VersionedFolder(spark, folder).latest(), name))


def _file_sizes(spark: SparkSession, uris: Iterable[str]) -> Iterator[int]:
    return (FileSystem(spark, path).size(path) for path in map(unquote, uris))
