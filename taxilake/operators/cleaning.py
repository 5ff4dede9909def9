"""Conform landed trip layouts to the canonical schema and drop incomplete rows.

Cleaning rules:

* ``source_month`` is YYYYMM taken from ``source_file`` (``yellow_tripdata_YYYY-MM.parquet``), never from
  trip timestamps, so late or stray pick-ups stay with the file that delivered them.
* Each of the ten trip columns is converted to its canonical type with ``try_cast``: integral targets
  take the value truncated toward zero (48.9 gives 48); values outside the target range, NaN and
  infinities become NULL instead of wrapping to a wrong id or failing the job.
* A row is incomplete when any of the ten is NULL or NaN after conversion. Other columns never matter.
* Nothing else is filtered: negatives, zero distances, reversed timestamps and repeated rows are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.functions.months import month_from_file_name
from taxilake.functions.values import is_missing
from taxilake.schema import CLEAN_TRIP_COLUMNS, TRIP_COLUMNS, TRIP_FIELDS

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampNTZType, T.TimestampType, T.DateType)
EPOCH = "1970-01-01 00:00:00"


class LayoutError(ValueError):
    """A trip layout lacks a required column or holds one that cannot be converted."""


def layout_problems(schema: T.StructType) -> list[str]:
    """Reasons why a layout cannot be conformed: missing columns and unconvertible types."""
    problems = []
    fields = {f.name: f.dataType for f in schema.fields}
    for name, target in TRIP_FIELDS:
        if name not in fields:
            problems.append(f"missing column {name}")
            continue
        source = fields[name]
        if isinstance(target, _TIMESTAMPS) and not isinstance(source, _TIMESTAMPS + (T.StringType,)):
            problems.append(f"{name}: {source.simpleString()} is not a timestamp")
        elif isinstance(target, _NUMERIC) and not isinstance(source, _NUMERIC + (T.StringType,)):
            problems.append(f"{name}: {source.simpleString()} is not numeric")
    return problems


def _convert(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(source, T.TimestampType) and isinstance(target, T.TimestampNTZType):
        # An instant becomes its wall-clock time in UTC, whatever the session's time zone.
        return F.to_timestamp_ntz(F.lit(EPOCH)) + F.make_dt_interval(secs=c.cast("decimal(18,6)"))
    # try_cast truncates fractions toward zero; NaN, infinities and out-of-range values give NULL.
    return c if source == target else c.try_cast(target)


def conform_layout(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project one landed layout to ``source_month`` + the ten canonical columns, converted.

    ``keep`` names extra input columns to carry along (such as ``source_file``). Raises
    ``LayoutError`` when the layout lacks a trip column or holds an unconvertible type.
    """
    problems = layout_problems(raw.schema)
    if problems:
        raise LayoutError("; ".join(problems))
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = [month_from_file_name(F.col("source_file")).alias("source_month")]
    cols += [_convert(F.col(n), types[n], t).alias(n) for n, t in TRIP_FIELDS]
    cols += [F.col(k) for k in keep]
    return raw.select(*cols)


def complete() -> Column:
    """True when none of the ten trip columns is NULL or NaN (on conformed rows)."""
    return ~reduce(lambda a, b: a | b, [is_missing(F.col(n), t) for n, t in TRIP_FIELDS])


def first_missing_column() -> Column:
    """Name of the first of the ten trip columns, in canonical order, that is NULL or NaN; NULL when none."""
    return F.coalesce(*[F.when(is_missing(F.col(n), t), F.lit(n)) for n, t in TRIP_FIELDS])


def conform_layouts(layouts: list[DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Conform every layout with its own schema and unite them by column name (repeats kept)."""
    conformed = [conform_layout(df, keep) for df in layouts]
    return reduce(lambda a, b: a.unionByName(b), conformed)


def drop_incomplete(conformed: DataFrame) -> DataFrame:
    """Keep rows whose ten trip columns are all present (not NULL, not NaN)."""
    return conformed.where(complete())


def clean_trips(layouts: list[DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips: all landed layouts, conformed, united, incomplete rows dropped.

    Columns: ``source_month`` then the ten trip columns (plus any ``keep`` columns).
    """
    return drop_incomplete(conform_layouts(layouts, keep)).select(*CLEAN_TRIP_COLUMNS, *keep)


def cleaning_audit(layouts: list[DataFrame]) -> DataFrame:
    """Rows read, kept and dropped per source month, in one pass over the landed rows.

    A month whose rows are all incomplete appears with ``rows_kept`` 0.
    """
    conformed = conform_layouts(layouts)
    return (
        conformed.groupBy("source_month")
        .agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(complete()).alias("rows_kept"))
        .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))
    )


def incomplete_rows(layouts: list[DataFrame]) -> DataFrame:
    """The rows cleaning drops, each with its ``source_file`` and first missing column.

    Columns: ``source_file``, ``missing_column``, ``source_month`` and the ten converted trip columns.
    """
    conformed = conform_layouts(layouts, keep=("source_file",))
    return conformed.where(~complete()).select(
        "source_file", first_missing_column().alias("missing_column"), "source_month", *TRIP_COLUMNS
    )
