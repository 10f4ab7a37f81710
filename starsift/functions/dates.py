"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast alone would also accept 2015-8-3, a trailing time and the year zero.
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400
_SATURDAY = 5


def parse_date(value: Column) -> Column:
    """Parse a date value or a strict yyyy-MM-dd string, returning null for invalid input."""
    text = value.cast("string")
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def year_month(day: Column) -> Column:
    """Format a date as a year-month string such as ``2015-08``."""
    return F.substring(day.cast("string"), 1, 7)


def weekend_flag(day: Column) -> Column:
    """Return 1.0 for Saturday and Sunday, and 0.0 for other days and null dates."""
    return F.when(F.weekday(day) >= _SATURDAY, 1.0).otherwise(0.0)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
