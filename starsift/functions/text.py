"""Column expressions for review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_non_ascii(text: Column) -> Column:
    """Remove code points above 127, without trimming or transliterating.

    Returns null for null or empty text and an empty string for entirely non-ASCII text, so missing
    text can be distinguished from text that was fully stripped.
    """
    # Most text is already ASCII, and comparing two lengths is far cheaper than running the regex.
    has_non_ascii = F.length(text) != F.octet_length(text)
    stripped = F.regexp_replace(text, r"[^\x00-\x7F]", "")
    return F.when(has_non_ascii | ~F.is_valid_utf8(text), stripped).when(
        text != "", text
    )


def count_split_parts(text: Column, separator: str) -> Column:
    """Count the parts, including empty ones, of text split on a single-byte separator."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def word_count(text: Column) -> Column:
    """Count words as spaces plus one, preserving nulls. Tabs and newlines are not separators."""
    return count_split_parts(text, " ")
