"""Run-log source: CSV with one header line per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.schema import RUN_LOG_SCHEMA


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a run log written as CSV (a folder of part files, each with its header line)."""
    return spark.read.schema(RUN_LOG_SCHEMA).option("header", "true").csv(path)
