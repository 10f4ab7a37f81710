"""General helpers for naming, testing and building columns."""

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """A column name as SQL writes it."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """The top-level column of exactly this name, even if it holds dots or backticks."""
    return F.col(quote_identifier(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """The OR of the conditions; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def is_nan(field: StructField) -> Column:
    """Whether a column holds NaN. Only floating-point columns can; the text 'NaN' is text."""
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return F.isnan(column(field.name))
    return F.lit(False)


def is_missing(field: StructField) -> Column:
    """Whether a column is null or NaN."""
    return column(field.name).isNull() | is_nan(field)


def evaluate_once(value: Column) -> Column:
    """The value unchanged, computed once per row however many later filters read it.

    Catalyst pushes a filter below a projection by copying the projected expression into it, which
    repeats a costly parse for every condition. It pushes nothing through a generator.
    """
    return F.explode(F.array(value))


def array_literal(values: Iterable, element_type: str) -> Column:
    """A constant array, sent to the JVM in one call where ``lit`` makes one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
