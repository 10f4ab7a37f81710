"""Helpers for comparing a DataFrame with DuckDB's result on the same Parquet tables."""

import inspect
import io
import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "INTEGER[]": "array<int>",
    "VARCHAR[]": "array<string>",
}


def get_reference_sql(analysis: Callable) -> str | None:
    """Return the DuckDB reference query defined in the analysis's module, if there is one."""
    return getattr(
        inspect.getmodule(analysis), f"{analysis.__name__.upper()}_SQL", None
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each Parquet table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.read_parquet(str(path)).create_view(path.stem)
    return conn


def run_sql(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as conn:
        return conn.execute(query).fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the query's result, ignoring row order."""
    with connect(data_dir) as conn:
        expected = conn.execute(query)
        columns = [
            (name, _SPARK_TYPES[str(dtype)]) for name, dtype, *_ in expected.description
        ]
        assert result.dtypes == columns
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to about nine digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
