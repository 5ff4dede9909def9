"""Writes into the month-partitioned trip store and into the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.months import in_month_files
from taxilake.operators.cleaning import clean_trips
from taxilake.operators.rollup import refresh_rollup
from taxilake.schema import CLEAN_TRIP_COLUMNS, RUN_LOG_SCHEMA


def replace_month(spark: SparkSession, store_path: str, month: int, batch_layouts: list[DataFrame], rollup_path: str | None = None) -> int:
    """Replace source month ``month`` of the store with the clean rows of a revised delivery.

    The batch (raw rows in any landed layout) is cleaned like any delivery; rows naming another
    month are not part of this delivery and are ignored. The kept rows replace the month's
    partition through dynamic partition overwrite, so the new files are staged and the partition is
    swapped at commit while every other partition's files stay untouched. When the batch cleans to
    no rows, the month's folder is overwritten with an empty result instead. Rerunning with the same
    batch gives the same store. With ``rollup_path``, the tip rollup there is brought up to date as well.
    Returns the number of rows written.
    """
    batch_layouts = [raw.where(in_month_files(F.col("source_file"), [month])) for raw in batch_layouts]
    rows = clean_trips(batch_layouts).where(F.col("source_month") == month)
    observation = Observation("replace_month")
    observed = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    (
        observed.select(*CLEAN_TRIP_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_month")
        .parquet(store_path)
    )
    written = int(observation.get["rows"])
    if written == 0:
        empty = rows.select(*[c for c in CLEAN_TRIP_COLUMNS if c != "source_month"]).limit(0)
        empty.write.mode("overwrite").parquet(f"{store_path.rstrip('/')}/source_month={month}")
    if rollup_path:
        refresh_rollup(spark, store_path, rollup_path)
    return written


def append_runs(batch: DataFrame, log_path: str) -> None:
    """Append timed runs to the run log, a CSV folder with one header line per file.

    Appending only adds new part files; existing files, and so existing rows, are never rewritten.
    Nothing is deduplicated or rounded.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_LOG_SCHEMA.fields]
    batch.select(*cols).write.mode("append").option("header", "true").csv(log_path)
