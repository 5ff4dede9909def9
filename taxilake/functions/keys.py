"""Lookup-key checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or more ASCII digits and nothing else; \z so that a trailing newline does not pass.
ASCII_DIGITS_PATTERN = r"^[0-9]+\z"


def ascii_digits(key: Column) -> Column:
    """True when ``key`` is one or more ASCII digits 0-9 only (no sign, space or other script's digits)."""
    return F.coalesce(key.rlike(ASCII_DIGITS_PATTERN), F.lit(False))


def int_key(key: Column) -> Column:
    """The key's number as INT when it is ASCII digits that fit INT ('007' gives 7), else NULL."""
    return F.when(ascii_digits(key), key.try_cast("int"))
