"""A tip rollup: clean trips reduced to counts and sums per month, zone pair and code.

Every tip report except the median needs only trip counts and sums of tips and totals per key, so
they can all be answered from this table instead of the trips themselves. Its size is bounded by
months x pick-up ids x drop-off ids x codes actually seen, a few million rows for years of trips,
however many trips there are. Build it once per ingested month (partitioned by ``source_month``)
and point the reports in ``operators.tip_reports`` at it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.layout import data_files
from taxilake.session import qualify
from taxilake.sources.listings import list_files

# Grain of the rollup.
ROLLUP_KEYS = ["source_month", "PULocationID", "DOLocationID", "payment_type", "RatecodeID"]
# Measures: trip count, tip sum and total-amount sum.
ROLLUP_MEASURES = ["trips", "tip_sum", "total_sum"]


def tip_rollup(trips: DataFrame) -> DataFrame:
    """``(ROLLUP_KEYS..., trips, tip_sum, total_sum)`` from clean trips, reduced map-side first."""
    return trips.groupBy(*ROLLUP_KEYS).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tip_sum"), F.sum("total_amount").alias("total_sum")
    )


def write_rollup(trips: DataFrame, path: str) -> None:
    """Write the rollup of ``trips`` partitioned by ``source_month``, replacing only the months present."""
    (
        tip_rollup(trips)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_month")
        .parquet(path)
    )


def outdated_months(spark: SparkSession, store_path: str, rollup_path: str) -> list[int]:
    """Months of the store whose rollup is absent or older than their trips, by the files' last change."""
    def changed(path: str, pick: Callable) -> DataFrame:
        files = data_files(list_files(spark, path), qualify(spark, path)).where(F.col("source_month").isNotNull())
        return files.groupBy("source_month").agg(pick("modified_at").alias("at"))

    trips, sums = changed(store_path, F.max).alias("trips"), changed(rollup_path, F.min).alias("sums")
    older = F.col("sums.at").isNull() | (F.col("sums.at") <= F.col("trips.at"))
    return [r.source_month for r in trips.join(sums, "source_month", "left").where(older).select("source_month").collect()]


def refresh_rollup(spark: SparkSession, store_path: str, rollup_path: str) -> list[int]:
    """Bring the rollup up to date with the store and return the months that needed it.

    Only those months are read. A stop between a write to the store and this call leaves their rollup older
    than their trips, so the next call finds them.
    """
    months = outdated_months(spark, store_path, rollup_path)
    if months:
        trips = spark.read.parquet(store_path).where(F.col("source_month").isin(months))
        write_rollup(trips, rollup_path)
        filled = {r.source_month for r in trips.select("source_month").distinct().collect()}
        for month in set(months) - filled:
            nothing = tip_rollup(trips).drop("source_month").limit(0)
            nothing.write.mode("overwrite").parquet(f"{rollup_path.rstrip('/')}/source_month={month}")
    return months


def is_rollup(df: DataFrame) -> bool:
    return all(c in df.columns for c in ROLLUP_MEASURES)
