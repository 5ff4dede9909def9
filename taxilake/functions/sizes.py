"""Size units in powers of 1024."""

from __future__ import annotations

from pyspark.sql import Column

MIB = 1024**2
GIB = 1024**3


def to_mib(nbytes: Column) -> Column:
    return nbytes / float(MIB)


def to_gib(nbytes: Column) -> Column:
    return nbytes / float(GIB)
