"""Trip sources.

Trip files arrive in more than one physical layout: column types drift between deliveries (for example
``passenger_count`` as BIGINT in older files and DOUBLE in newer ones) and some columns come and go. Spark
cannot read files of conflicting types as one relation, so each layout is read with its own schema and the
layouts are conformed and united by name afterwards (see ``operators.cleaning``).
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.sources.footers import read_footers
from taxilake.tables import read_table

# The two landed layouts as stored in a data folder: current files and the older (legacy) layout.
TRIP_LAYOUT_TABLES = ("trip_records", "trip_records_legacy")


def read_trip_layouts(spark: SparkSession, data_dir: str, tables=TRIP_LAYOUT_TABLES) -> list[DataFrame]:
    """One DataFrame per landed layout table, each read with its own footer schema.

    Every layout carries ``source_file``, the name of the monthly file that delivered the row.
    """
    return [read_table(spark, data_dir, t) for t in tables]


#: What Spark says of a file that is no Parquet file, is cut short, or has a column type it cannot hold.
UNREADABLE = ("is not a Parquet file", "corrupted file", "can not read class org.apache.parquet", "PARQUET_TYPE_")


def _is_unreadable(error: Exception) -> bool:
    """Whether the file itself is at fault, rather than the storage or the cluster."""
    return any(reason in str(error) for reason in UNREADABLE)


def read_landed_files(spark: SparkSession, paths: list[str]) -> tuple[list[DataFrame], list[str]]:
    """Read raw monthly files straight from a landing folder, one DataFrame per distinct layout.

    Spark tasks read the footers. Files with equal columns are then read together by a single scan; ``source_file`` is the
    file's base name taken from the scan metadata, so the month of a row always comes from its file, never its
    timestamps. Returns the frames and the paths that cannot be read (corrupt files, or types Spark refuses such as
    nanosecond timestamps); those months are left to the caller to report. Other errors, such as a storage
    that does not answer, are raised: the month would load at the next attempt.
    """
    by_layout: dict[str | None, list[str]] = {}
    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(len(paths), 1))
    try:
        footers = read_footers(listed).collect()
    except PythonException as error:
        if "FileNotFoundError" in str(error):
            spark.read.parquet(*paths)  # Spark's own error names the missing file
        raise
    for file in footers:
        by_layout.setdefault(file.layout, []).append(file.path)
    unreadable = by_layout.pop(None, [])
    frames = []
    for group in by_layout.values():
        try:
            frames.append(spark.read.parquet(*sorted(group)).withColumn("source_file", F.col("_metadata.file_name")))
        except (PySparkException, Py4JJavaError) as error:
            if not _is_unreadable(error):
                raise
            unreadable += group
    return frames, unreadable
