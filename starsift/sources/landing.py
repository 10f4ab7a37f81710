"""Readers for tab-separated landing files.

Real exports contain repeated headers, malformed records and unclosed quotes. Spark's CSV reader
can't tell these cases apart, so the files are read as lines and parsed with column expressions.
Every record is one line, which lets Spark split a file of any size across tasks.

Files are identified by base name. A folder whose name ends in ``.tsv`` is treated as a single
multi-part file, as produced by distributed writers for large tables, unless the part files have
``.tsv`` in their own names.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.columns import array_literal, evaluate_once
from starsift.functions.fields import (
    MISSING_MARKERS,
    parse_field,
    split_plain,
    split_quoted,
)
from starsift.functions.text import count_split_parts
from starsift.schema import REVIEW_SCHEMA, SchemaError
from starsift.session import run_concurrently
from starsift.sources.filesystem import FileSystem, join
from starsift.sources.tables import create_local_dataframe, write_table

# A folder, a glob pattern, a file, or a list of these.
Paths = str | Sequence[str]

_SUFFIX = ".tsv"
_HEADER_ERROR_PREFIX = "wrong header: "


@dataclass(frozen=True)
class LandingFormat:
    """The ordered schema of the landing files, and whether fields may be quoted."""

    schema: StructType = REVIEW_SCHEMA
    quoted: bool = False


REVIEW_FILE_FORMAT = LandingFormat()


def read_tsv(
    spark: SparkSession,
    paths: Paths,
    schema: StructType = REVIEW_SCHEMA,
    quoted: bool = False,
) -> DataFrame:
    """Read all records with their ``file_name``, padding short records and truncating long ones.

    With ``quoted``, a field may be enclosed in double quotes and contain tabs.
    """
    return parse_records(read_lines(spark, paths), schema, quoted)


def read_tsv_lenient(
    spark: SparkSession,
    paths: Paths,
    quarantine: str,
    schema: StructType = REVIEW_SCHEMA,
) -> DataFrame:
    """Read the records that have no extra fields, parsing markers such as N/A as null.

    An extra tab shifts every later value into the wrong column, so such lines are written to
    ``quarantine`` with their file names instead of being truncated.
    """
    lines = read_lines(spark, paths)
    has_extra = has_extra_fields(F.col("line"), schema)
    write_table(lines.filter(has_extra & ~is_blank(F.col("line"))), quarantine)
    return parse_records(lines.filter(~has_extra), schema, markers=MISSING_MARKERS)


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every line of the files as a ``(file_name, line)`` row."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    require_no_hidden_files(spark, paths)
    return lines_with_file_name(spark.read.text(paths, recursiveFileLookup=True))


def require_no_hidden_files(spark: SparkSession, paths: Sequence[str]) -> None:
    """Reject landing files whose names start with ``_`` or ``.``, which Spark would skip."""
    if hidden := [file for path in paths for file in _find_hidden_files(spark, path)]:
        raise SchemaError(
            f"Spark can't read {', '.join(hidden)}; start the name with a letter"
        )


def lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan to ``(file_name, line)`` rows.

    A filter on ``file_name`` prunes whole files before any is opened.
    """
    path = F.col("_metadata.file_path")
    folder = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    basename = F.substring_index(path, "/", -1)
    name = F.when(
        folder.endswith(_SUFFIX) & ~basename.contains(_SUFFIX), folder
    ).otherwise(basename)
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    file_name = F.when(path.contains("%"), decoded).otherwise(name)
    return text_df.select(file_name.alias("file_name"), F.col("value").alias("line"))


def file_names(lines: DataFrame) -> list[str]:
    """Return the sorted input file names of a ``read_lines`` result. Names must be unique."""
    name_counts = Counter(
        file.name for file in set(map(_logical_file_path, lines.inputFiles()))
    )
    duplicates = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicates:
        raise ValueError(f"several landing files are named {', '.join(duplicates)}")
    return sorted(name_counts)


def read_file_headers(lines: DataFrame, names: Sequence[str]) -> dict[str, list[str]]:
    """Read the column names from the first line of each named file, skipping empty files."""
    spark = lines.sparkSession
    parts = {name: [] for name in names}
    for uri in sorted(lines.inputFiles()):
        parts.get(_logical_file_path(uri).name, []).append(unquote(uri))

    def read_header(paths: list[str]) -> str | None:
        first_lines = (FileSystem(spark, path).first_line(path) for path in paths)
        return next((line for line in first_lines if line is not None), None)

    headers = run_concurrently(
        spark, [partial(read_header, paths) for paths in parts.values()], 32
    )
    return {
        name: line.split("\t") for name, line in zip(parts, headers) if line is not None
    }


def read_common_header(lines: DataFrame) -> list[str]:
    """Return the header shared by all ``read_lines`` input files, or raise ``SchemaError``."""
    headers = read_file_headers(lines, file_names(lines))
    expected = next(iter(headers.values()), [])
    for name, actual in headers.items():
        if actual != expected:
            raise SchemaError(f"{name} has the columns {actual}, expected {expected}")
    return expected


@contextmanager
def header_errors() -> Iterator[None]:
    """Re-raise a job failure caused by a header mismatch as a ``SchemaError``."""
    try:
        yield
    except Exception as exc:
        if match := re.search(f"{_HEADER_ERROR_PREFIX}(.*, expected .*\\])", str(exc)):
            raise SchemaError(match[1]) from exc
        raise


def is_header(line: Column, schema: StructType) -> Column:
    """Return whether a line is exactly the tab-separated column names."""
    return line == "\t".join(schema.names)


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces and tabs."""
    # The cheap comparison short-circuits the regex for nearly every line.
    return (line < "!") & line.rlike(r"^[ \t]*\z")


def is_record(line: Column, schema: StructType) -> Column:
    """Return whether a line is neither a header nor blank."""
    return ~is_header(line, schema) & ~is_blank(line)


def has_extra_fields(line: Column, schema: StructType) -> Column:
    """Return whether a line has more fields than the schema has columns."""
    return count_split_parts(line, "\t") > len(schema)


def split_records(
    lines: DataFrame, schema: StructType, quoted: bool = False
) -> DataFrame:
    """Split lines into ``(file_name, fields)`` rows, skipping headers and blank lines.

    Fields are mapped by position, so a different header would cause every value to be misread.
    The scan therefore fails, reporting the file name, on any line that contains most of the
    schema's column names but in different positions.
    """
    fields = F.col("fields")
    names = F.lit(schema.names)
    records = lines.filter(is_record(F.col("line"), schema))
    records = records.select(
        "file_name", evaluate_once(_split_line(quoted)).alias("fields")
    )
    is_header_mismatch = (
        F.arrays_overlap(fields, names)
        & (2 * F.size(F.array_intersect(fields, names)) > len(schema))
        & (F.slice(fields, 1, len(schema)) != F.slice(names, 1, F.size(fields)))
    )
    message = F.format_string(
        f"{_HEADER_ERROR_PREFIX}%s has the columns %s, expected %s",
        "file_name",
        fields.cast("string"),
        names.cast("string"),
    )
    return records.filter(F.assert_true(~is_header_mismatch, message).isNull())


def parse_records(
    lines: DataFrame,
    schema: StructType = REVIEW_SCHEMA,
    quoted: bool = False,
    markers: Sequence[str] = (),
) -> DataFrame:
    """Parse each record line into ``file_name`` and the schema's typed columns."""
    columns = []
    for position, field in enumerate(schema):
        raw_value = F.get("fields", position)
        value = parse_field(raw_value, field.dataType)
        if markers:
            value = F.when(~raw_value.isin(*markers), value)
        columns.append(value.alias(field.name))
    return split_records(lines, schema, quoted).select("file_name", *columns)


def parse_by_header(
    lines: DataFrame,
    headers: Mapping[str, list[str]],
    schema: StructType,
    quoted: bool = False,
) -> DataFrame:
    """Parse a batch of files like ``parse_records``, mapping columns by each file's header.

    Columns missing from a file are null. This takes one scan regardless of the number of layouts.
    """

    def get_positions(header: list[str]) -> list[int | None]:
        return [header.index(name) if name in header else None for name in schema.names]

    rows = [
        (file, "\t".join(header), get_positions(header))
        for file, header in headers.items()
    ]
    ddl = "file_name string, header string, at array<int>"
    layouts = create_local_dataframe(lines.sparkSession, rows, ddl)
    records = (
        lines.join(F.broadcast(layouts), "file_name")
        .filter((F.col("line") != F.col("header")) & ~is_blank(F.col("line")))
        .withColumn("fields", evaluate_once(_split_line(quoted)))
    )
    columns = [
        parse_field(F.get("fields", F.get("at", index)), field.dataType).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    return records.select("file_name", *columns)


def with_fields(
    lines: DataFrame, schema: StructType, quoted: bool = False
) -> DataFrame:
    """Add a ``fields`` column, which is null for header and blank lines."""
    return lines.withColumn(
        "fields", F.when(is_record(F.col("line"), schema), _split_line(quoted))
    )


def explode_fields(records: DataFrame, n_columns: int) -> DataFrame:
    """Explode records to one ``index`` and ``field`` row per column. Missing fields are null."""
    indexed = records.withColumn(
        "index", F.explode(array_literal(range(n_columns), "int"))
    )
    return indexed.withColumn("field", F.get("fields", "index"))


def _split_line(quoted: bool) -> Column:
    return split_quoted(F.col("line")) if quoted else split_plain(F.col("line"))


def _logical_file_path(uri: str) -> PurePosixPath:
    path = PurePosixPath(unquote(uri))
    return (
        path.parent
        if path.parent.name.endswith(_SUFFIX) and _SUFFIX not in path.name
        else path
    )


def _find_hidden_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the landing files at or below a glob pattern that Spark treats as hidden."""
    fs = FileSystem(spark, pattern)
    while paths := fs.glob(pattern):
        yield from (
            path for path in paths if re.search(r"/[_.][^/]*\.tsv(\.gz|\.bz2)?$", path)
        )
        if all(
            _SUFFIX in path.rpartition("/")[2] for path in paths
        ) and pattern.endswith("*"):
            return
        pattern = join(pattern, "*")
