"""Profiles and previews of the landed trip tables as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.operators.cleaning import LayoutError
from taxilake.operators.profiling import present_counts, preview, profile, profile_rows
from taxilake.schema import TRIP_COLUMNS
from taxilake.tables import read_table

LAYOUT_TABLES = {"current": "trip_records", "legacy": "trip_records_legacy"}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the current-layout trip table: position, name, type, row count and present values."""
    return profile(read_table(spark, data_dir, "trip_records"))


def inspect_dataset(spark: SparkSession, data_dir: str, layout: str = "current", show: bool = True) -> DataFrame:
    """Profile a landed trip table before (``raw``) and after (``projected``) projecting it to the ten trip columns.

    No conversion or row removal happens; the projection keeps the stored types. With ``show`` the
    first five stored rows of the raw and of the projected table are printed. A table lacking one of
    the ten columns raises ``LayoutError``. Both profiles come from one scan: the projection only
    selects columns, so its counts are those of the raw columns.
    """
    raw = read_table(spark, data_dir, LAYOUT_TABLES[layout])
    missing = [c for c in TRIP_COLUMNS if c not in raw.columns]
    if missing:
        raise LayoutError(f"{LAYOUT_TABLES[layout]} lacks trip columns: {', '.join(missing)}")
    if show:
        first = preview(raw)
        first.show(truncate=False)
        first.select(*TRIP_COLUMNS).show(truncate=False)
    counts = present_counts(raw)
    fields = raw.schema.fields
    return profile_rows(counts, fields, raw.columns, "raw").unionByName(
        profile_rows(counts, fields, TRIP_COLUMNS, "projected")
    )


# The stored columns of the current layout, in table order, with the Spark type each reads as.
CURRENT_LAYOUT_COLUMNS = [
    ("source_file", "STRING"), ("VendorID", "INT"), ("tpep_pickup_datetime", "TIMESTAMP_NTZ"),
    ("tpep_dropoff_datetime", "TIMESTAMP_NTZ"), ("passenger_count", "DOUBLE"), ("trip_distance", "DOUBLE"),
    ("RatecodeID", "DOUBLE"), ("store_and_fwd_flag", "STRING"), ("PULocationID", "BIGINT"), ("DOLocationID", "BIGINT"),
    ("payment_type", "BIGINT"), ("fare_amount", "DOUBLE"), ("extra", "DOUBLE"), ("mta_tax", "DOUBLE"),
    ("tip_amount", "DOUBLE"), ("tolls_amount", "DOUBLE"), ("improvement_surcharge", "DOUBLE"), ("total_amount", "DOUBLE"),
    ("congestion_surcharge", "DOUBLE"), ("Airport_fee", "DOUBLE"), ("cbd_congestion_fee", "DOUBLE"),
]


def _profile_sql(table: str, columns: list[tuple[str, str]], stage: str | None = None) -> str:
    def present(name: str, dtype: str) -> str:
        if dtype == "DOUBLE":
            # NaN through a text round trip: DuckDB's Parquet statistics may fold isnan() on the column.
            return f"COUNT(*) FILTER (WHERE {name} IS NOT NULL AND NOT isnan(CAST(CAST({name} AS VARCHAR) AS DOUBLE)))"
        return f"COUNT({name})"

    head = f"'{stage}' AS stage, " if stage else ""
    parts = [
        f"SELECT {head}CAST({pos} AS INTEGER) AS position, '{name}' AS column_name, '{dtype}' AS data_type, "
        f"COUNT(*) AS rows, {present(name, dtype)} AS present FROM {table}"
        for pos, (name, dtype) in enumerate(columns, start=1)
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql("trip_records", CURRENT_LAYOUT_COLUMNS)

INSPECT_DATASET_SQL = (
    _profile_sql("trip_records", CURRENT_LAYOUT_COLUMNS, "raw")
    + "\nUNION ALL\n"
    + _profile_sql("trip_records", [c for c in CURRENT_LAYOUT_COLUMNS if c[0] in TRIP_COLUMNS], "projected")
)
