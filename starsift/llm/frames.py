"""DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.batches import SLICE_BYTES, slice_by_text_bytes
from starsift.session import session_settings
from starsift.sources.scratch import temporary_table

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames on shared storage until the context exits.

    A materialized table survives executor loss, so its upstream shuffle files are released as soon
    as it is written.
    """
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary_table(df))


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name), F.lit(""))


def content_hash(value: Column) -> Column:
    """Return the value's SHA-256 digest truncated to 128 bits, for use as a group or join key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any of the same name."""
    struct_col = unique_column_name(df, "record")
    with_struct = df.withColumn(struct_col, struct)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.drop(*fields).select("*", f"{struct_col}.*").drop(struct_col)


def join_lookup_table(
    df: DataFrame, join_key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a materialized lookup table on its unique ``key`` column.

    Returns ``df`` with the matched values in one struct column, and that column's name. Both sides
    enter the join directly from a shuffle, so adaptive query execution can split a skewed key.
    """
    key_col = unique_column_name(df, "table_key")
    match_col = unique_column_name(df, "match")
    values = F.struct(*(column for column in lookup.columns if column != "key"))
    packed = lookup.select(F.col("key").alias(key_col), values.alias(match_col))
    # Put the join key in its own column so the text it hashes is shuffled only if used downstream.
    return (
        df.withColumn(key_col, join_key).join(packed, key_col, "left").drop(key_col),
        match_col,
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in chunks sized by its first (text) argument."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunks = slice_by_text_bytes(columns[0], slice_bytes)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    # Marked nondeterministic only to stop Catalyst from copying the expensive call into filters.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()
