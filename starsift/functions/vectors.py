"""SQL expressions that read MLlib vectors without converting them to dense."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def active_values(vector: Column) -> Column:
    """Return a vector's stored values: its active entries if sparse, all entries if dense."""
    return F.unwrap_udt(vector)["values"]


def active_indices(vector: Column) -> Column:
    """Return the indices corresponding to ``active_values``, in ascending order."""
    dense_indices = F.sequence(F.lit(0), F.size(active_values(vector)) - 1)
    return F.coalesce(F.unwrap_udt(vector)["indices"], dense_indices)


def active_entries(vector: Column) -> Column:
    """Return the active entries as an array of ``(slot, value)`` structs for use with ``inline``."""
    entries = F.arrays_zip(active_indices(vector), active_values(vector))
    return entries.cast("array<struct<slot: int, value: double>>")


def vector_sum(vector: Column) -> Column:
    """Return the sum of a vector's entries."""
    return F.aggregate(active_values(vector), F.lit(0.0), lambda acc, x: acc + x)
