"""Path expressions over file listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Last path component."""
    return F.substring_index(path, "/", -1)


def below_root(path: Column, root: str) -> Column:
    """The part of ``path`` below ``root`` (which ends in '/'); NULL when the path is not under the root."""
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30))


def month_directory(relative: Column) -> Column:
    """DIGITS of a leading ``source_month=DIGITS/`` directory as INT, NULL otherwise."""
    digits = F.regexp_extract(relative, r"^source_month=([0-9]+)/", 1)
    return F.when(digits != "", digits.try_cast("int"))
