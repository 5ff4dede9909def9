"""Missing-value predicates: NULL, and NaN for floating columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(c: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN when the type is floating point."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(c: Column, dtype: T.DataType) -> Column:
    return ~is_missing(c, dtype)


def round_seconds(c: Column) -> Column:
    """Durations to two decimals, as run logs record them (exact halves round up)."""
    return F.round(c, 2)
