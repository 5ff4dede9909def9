"""Trip cleaning jobs and data-quality reports over the landed trip layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.months import pickup_month
from taxilake.operators import cleaning
from taxilake.plans.inputs import clean_trips_of
from taxilake.session import materialize, new_work_dir
from taxilake.sources.trips import read_trip_layouts

# Clean trips in DuckDB: both layouts conformed by hand (DuckDB rounds a double cast to int, so
# fractions are truncated first), united, incomplete rows dropped.
CONFORMED_TRIPS_SQL = r"""
SELECT source_file,
       CASE WHEN regexp_matches(source_file, '(^|/)yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
            THEN CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})\.parquet$', 1) AS INTEGER) * 100
               + CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})\.parquet$', 2) AS INTEGER) END AS source_month,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance, CAST(RatecodeID AS DOUBLE) AS RatecodeID,
       TRY_CAST(PULocationID AS INTEGER) AS PULocationID, TRY_CAST(DOLocationID AS INTEGER) AS DOLocationID,
       CAST(payment_type AS BIGINT) AS payment_type, tip_amount, total_amount
FROM trip_records
UNION ALL
SELECT source_file,
       CASE WHEN regexp_matches(source_file, '(^|/)yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet$')
            THEN CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})\.parquet$', 1) AS INTEGER) * 100
               + CAST(regexp_extract(source_file, '([0-9]{4})-([0-9]{2})\.parquet$', 2) AS INTEGER) END AS source_month,
       tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE),
       TRY_CAST(trunc(PULocationID) AS INTEGER), TRY_CAST(trunc(DOLocationID) AS INTEGER),
       TRY_CAST(trunc(payment_type) AS BIGINT), tip_amount, total_amount
FROM trip_records_legacy
"""



def _nan(column: str) -> str:
    # NaN is tested through a text round trip: DuckDB's Parquet statistics can claim a column holds no
    # NaN and then fold isnan() on the raw column to false.
    return f"isnan(CAST(CAST({column} AS VARCHAR) AS DOUBLE))"


def _missing(column: str, floating: bool) -> str:
    return f"({column} IS NULL OR {_nan(column)})" if floating else f"{column} IS NULL"


# The ten columns in canonical order, with whether they are floating point (NaN counts as missing).
_TEN = [
    ("tpep_pickup_datetime", False), ("tpep_dropoff_datetime", False), ("passenger_count", True),
    ("trip_distance", True), ("RatecodeID", True), ("PULocationID", False), ("DOLocationID", False),
    ("payment_type", False), ("tip_amount", True), ("total_amount", True),
]

COMPLETE_TRIP_SQL = " AND ".join(f"NOT {_missing(c, f)}" for c, f in _TEN)

FIRST_MISSING_COLUMN_SQL = "CASE " + " ".join(f"WHEN {_missing(c, f)} THEN '{c}'" for c, f in _TEN) + " END"

CLEAN_TRIPS_SQL = f"""
SELECT source_month, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       PULocationID, DOLocationID, payment_type, tip_amount, total_amount
FROM ({CONFORMED_TRIPS_SQL}) AS conformed
WHERE {COMPLETE_TRIP_SQL}
"""

CLEANING_AUDIT_SQL = f"""
SELECT source_month, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE {COMPLETE_TRIP_SQL}) AS rows_kept,
       COUNT(*) - COUNT(*) FILTER (WHERE {COMPLETE_TRIP_SQL}) AS rows_dropped
FROM ({CONFORMED_TRIPS_SQL}) AS conformed
GROUP BY source_month
"""

INCOMPLETE_TRIP_ROWS_SQL = f"""
SELECT source_file, missing_column, COUNT(*) AS rows
FROM (
  SELECT source_file,
         {FIRST_MISSING_COLUMN_SQL} AS missing_column
  FROM ({CONFORMED_TRIPS_SQL}) AS conformed
  WHERE NOT ({COMPLETE_TRIP_SQL})
) AS dropped
GROUP BY source_file, missing_column
"""

LATE_TRIP_ROWS_SQL = f"""
SELECT source_month, pickup_month, COUNT(*) AS trips
FROM (SELECT source_month, CAST(year(tpep_pickup_datetime) * 100 + month(tpep_pickup_datetime) AS INTEGER) AS pickup_month
      FROM ({CLEAN_TRIPS_SQL}) AS c) AS t
WHERE pickup_month <> source_month
GROUP BY source_month, pickup_month
"""

DUPLICATE_TRIP_ROWS_SQL = """
SELECT source_file, SUM(groups)::BIGINT AS repeated_groups, SUM(extra)::BIGINT AS extra_rows
FROM (
  SELECT source_file, COUNT(*) AS groups, SUM(n - 1) AS extra
  FROM (SELECT t.*, COUNT(*) AS n FROM trip_records AS t GROUP BY ALL) AS g
  WHERE n > 1 GROUP BY source_file
  UNION ALL
  SELECT source_file, COUNT(*) AS groups, SUM(n - 1) AS extra
  FROM (SELECT t.*, COUNT(*) AS n FROM trip_records_legacy AS t GROUP BY ALL) AS g
  WHERE n > 1 GROUP BY source_file
) AS u
GROUP BY source_file
"""


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both landed layouts conformed to ``source_month`` + the ten trip columns, incomplete rows dropped."""
    return clean_trips_of(spark, data_dir)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and dropped per source month."""
    return cleaning.cleaning_audit(read_trip_layouts(spark, data_dir))


def incomplete_trip_rows(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Quarantine the rows cleaning drops, then count them per source file and first missing column.

    The dropped rows, with their missing column, are written as Parquet partitioned by source month
    to ``quarantine_dir`` (a new folder below the checkpoint root by default), so one month's rejects
    can be read alone, and the counts are read back from it, so the report always agrees with what
    was quarantined.
    """
    target = quarantine_dir or new_work_dir(spark, "quarantine")
    dropped = cleaning.incomplete_rows(read_trip_layouts(spark, data_dir))
    dropped.write.mode("errorifexists").partitionBy("source_month").parquet(target)
    return (
        spark.read.parquet(target)
        .groupBy("source_file", "missing_column")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips whose pick-up month differs from their file's month, counted per pair of months."""
    trips = clean_trips_of(spark, data_dir)
    return (
        trips.select("source_month", pickup_month(F.col("tpep_pickup_datetime")).alias("pickup_month"))
        .where(F.col("pickup_month") != F.col("source_month"))
        .groupBy("source_month", "pickup_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Per ``source_file``: groups of exact copies (all stored columns equal, NULL = NULL, NaN = NaN)
    and the copies beyond the first. Row hashes are counted first, so that only rows whose hash repeats
    are compared as a whole."""
    hashed = raw.withColumn("__hash", F.xxhash64(*raw.columns))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("__hash")
    candidates = hashed.join(materialize(repeated, "repeated_hashes"), "__hash", "left_semi")
    groups = candidates.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return groups.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("repeated_groups"), F.sum(F.col("n") - 1).alias("extra_rows")
    )


def duplicate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows sent more than once, per landed file, over every landed layout."""
    per_layout = [duplicate_rows(raw) for raw in read_trip_layouts(spark, data_dir)]
    united = reduce(lambda a, b: a.unionByName(b), per_layout)
    return united.groupBy("source_file").agg(
        F.sum("repeated_groups").alias("repeated_groups"), F.sum("extra_rows").alias("extra_rows")
    )
