"""File listings as DataFrames of ``(path, bytes, modified_at)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.schema import LISTING_SCHEMA
from taxilake.session import path_exists


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``, recursively, with its size and last change.

    Uses the ``binaryFile`` source with only ``path``, ``length`` and ``modificationTime`` selected, so
    no file content is read; Spark lists large trees in parallel. Hidden and marker files (names
    starting with '.' or '_') are skipped by the file index, and zero-byte files are skipped by the
    scan, as for any Spark read; neither holds rows. A missing root is an empty listing.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], LISTING_SCHEMA)
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(
            F.col("path"),
            F.col("length").alias("bytes"),
            F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        )
    )


def rebase_listing(listing: DataFrame, from_root: str, to_root: str) -> DataFrame:
    """Rewrite paths under ``from_root`` to lie under ``to_root`` (both ending in '/')."""
    rel = F.substring(F.col("path"), len(from_root) + 1, 1 << 30)
    return listing.where(F.col("path").startswith(from_root)).withColumn("path", F.concat(F.lit(to_root), rel))
