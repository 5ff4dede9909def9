"""Month tokens: the YYYYMM integer key used for source months."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Monthly trip file name, optionally after a directory: yellow_tripdata_YYYY-MM.parquet, month 01-12.
# The one group captures "YYYY-MM".
MONTH_FILE_PATTERN = r"(?:^|/)yellow_tripdata_([0-9]{4}-(?:0[1-9]|1[0-2]))\.parquet\z"


def month_key(year: Column, month: Column) -> Column:
    """YYYYMM as INT."""
    return (year * 100 + month).cast("int")


def month_from_file_name(name: Column) -> Column:
    """YYYYMM (INT) from a monthly file name such as ``yellow_tripdata_2025-11.parquet``; NULL when it does not match.

    Accepts exactly what ``MONTH_FILE_PATTERN`` accepts (an optional directory, then
    ``yellow_tripdata_``, four ASCII digits, '-', a month 01-12 and ``.parquet`` at the end), but
    with fixed-position substring tests instead of a regular expression: this runs on every trip
    row, and the substring form costs about a third less per row.
    """
    ym = F.substring(name, -15, 7)  # "YYYY-MM" before ".parquet"
    year, month = F.substring(ym, 1, 4), F.substring(ym, 6, 2)
    whole_name = (F.length(name) == 31) | (F.substring(name, -32, 1) == "/")
    ok = (
        name.endswith(".parquet")
        & (F.substring(name, -31, 16) == "yellow_tripdata_")
        & whole_name
        & (F.substring(ym, 5, 1) == "-")
        & (F.translate(F.concat(year, month), "0123456789", "") == "")
        & month.between("01", "12")
    )
    return F.when(ok, month_key(year.cast("int"), month.cast("int")))


def in_month_files(name: Column, months: list[int]) -> Column:
    """Whether a file name ends like the monthly file of one of ``months`` (YYYYMM, at least one).

    True for every name from which ``month_from_file_name`` reads one of them. Parquet scans can test it on
    the stored names, so they skip the row groups of other months.
    """
    return reduce(Column.__or__, [name.endswith(f"yellow_tripdata_{m // 100:04d}-{m % 100:02d}.parquet") for m in months])


def pickup_month(ts: Column) -> Column:
    """YYYYMM of a timestamp."""
    return month_key(F.year(ts), F.month(ts))


def month_start(key: Column) -> Column:
    """First day of a YYYYMM key, as DATE."""
    return F.make_date((key / 100).cast("int"), (key % 100).cast("int"), F.lit(1))


def month_token(key: Column, sep: str = "-") -> Column:
    """Zero-padded ``YYYY<sep>MM`` token of a YYYYMM key, as used in file names ('2025-03', '2025_03')."""
    return F.format_string(f"%04d{sep}%02d", (key / 100).cast("int"), (key % 100).cast("int"))


def month_file_name(key: Column) -> Column:
    """Name of the landed monthly file of a YYYYMM key: ``yellow_tripdata_YYYY-MM.parquet``."""
    return F.concat(F.lit("yellow_tripdata_"), month_token(key, "-"), F.lit(".parquet"))
