"""Fixed schemas shared by the whole package."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten canonical trip columns, in their fixed order, with the type each is conformed to.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]

TRIP_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in TRIP_FIELDS])

# A clean trip: the source month (YYYYMM, from the delivering file's name) followed by the ten columns.
CLEAN_TRIP_SCHEMA = T.StructType([T.StructField("source_month", T.IntegerType(), True)] + list(TRIP_SCHEMA.fields))

CLEAN_TRIP_COLUMNS: list[str] = CLEAN_TRIP_SCHEMA.fieldNames()

# Run log of timed benchmark runs, one row per run.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("experiment", T.StringType(), True),
        T.StructField("workers", T.IntegerType(), True),
        T.StructField("run", T.IntegerType(), True),
        T.StructField("total_cores", T.IntegerType(), True),
        T.StructField("executor_memory", T.StringType(), True),
        T.StructField("time_seconds", T.DoubleType(), True),
    ]
)

# A file listing: one row per file with its full path, size and last change.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampNTZType(), True),
    ]
)

# Record of the keyed zone lookup as stored in JSON: id -> {borough, zone}.
ZONE_RECORD_SCHEMA = T.StructType(
    [T.StructField("borough", T.StringType(), True), T.StructField("zone", T.StringType(), True)]
)
