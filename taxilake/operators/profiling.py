"""Column profiles and previews of a table as read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.functions.values import is_present


def type_name(dtype: T.DataType) -> str:
    """Spark SQL name of a type in upper case (DOUBLE, BIGINT, INT, TIMESTAMP_NTZ, ...)."""
    return dtype.simpleString().upper()


def present_counts(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and, per column ``i``, ``p<i>`` counting values that are neither NULL nor NaN.

    A single aggregate, so the whole profile costs one scan with map-side partial counts.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_present(F.col(f"`{f.name}`"), f.dataType)).alias(f"p{i}") for i, f in enumerate(df.schema.fields)]
    return df.agg(*aggs)


def profile_rows(counts: DataFrame, fields: list[T.StructField], columns: list[str], stage: str | None = None) -> DataFrame:
    """Unpivot ``present_counts`` into one row per column in ``columns`` (positions 1-based in that order)."""
    index = {f.name: i for i, f in enumerate(fields)}
    types = {f.name: f.dataType for f in fields}
    entries = [
        F.struct(
            F.lit(pos).cast("int").alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(type_name(types[name])).alias("data_type"),
            F.col("rows").alias("rows"),
            F.col(f"p{index[name]}").alias("present"),
        )
        for pos, name in enumerate(columns, start=1)
    ]
    out = counts.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    if stage is not None:
        out = out.select(F.lit(stage).alias("stage"), "*")
    return out


def profile(df: DataFrame) -> DataFrame:
    """Per column of ``df``: position, name, type, row count and present values."""
    return profile_rows(present_counts(df), df.schema.fields, df.columns)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows of the first file of a table; no other file is read."""
    first = min(df.inputFiles(), default=None)
    rows = df.sparkSession.read.schema(df.schema).parquet(first) if first else df
    return rows.orderBy("_metadata.row_index").limit(n) if first else rows.limit(n)
