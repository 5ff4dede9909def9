"""Monthly summaries of tips, from which percentiles over any span of months follow without the trips.

A summary is a mergeable quantile sketch per month and drop-off id, a few kilobytes each. Summaries are stored by month,
so a new or replaced month renews only its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.joins import label_trips

#: Size of a sketch; its rank error stays well below one percent, also after merging.
SKETCH_SIZE = 1000


def store_tip_summaries(trips: DataFrame, path: str) -> None:
    """Summarise the months of ``trips`` and replace their summaries at ``path``; other months stay untouched."""
    sketch = F.kll_sketch_agg_double("tip_amount", F.lit(SKETCH_SIZE)).alias("tips")
    summaries = trips.groupBy("source_month", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"), sketch)
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_month").parquet(path)


def rolling_tip_percentiles(spark: SparkSession, path: str, zones: DataFrame, months: int = 12) -> DataFrame:
    """Median and 90th percentile tip per drop-off ``Borough`` over the latest ``months`` calendar months, for every month.

    Reads only the summaries at ``path``. A borough has a row for each month in which it has trips.
    """
    number = F.floor(F.col("source_month") / 100) * 12 + F.col("source_month") % 100 - 1
    stored = label_trips(spark.read.parquet(path), zones, "DOLocationID", {"Borough": "Borough"}).withColumn("number", number)
    # Each summary counts for its own month and those after it; one borough and month merges a bounded number of sketches.
    covering = F.explode(F.sequence("number", F.col("number") + months - 1)).alias("number")
    own = F.max(F.when(F.col("number") == F.col("own"), F.col("source_month"))).alias("source_month")
    spans = stored.select("Borough", "source_month", F.col("number").alias("own"), "trips", "tips", covering)
    spans = spans.groupBy("Borough", "number").agg(own, F.sum("trips").alias("trips"), F.kll_merge_agg_double("tips").alias("tips")).where("source_month is not null")
    at = lambda q, name: F.kll_sketch_get_quantile_double("tips", F.lit(q)).alias(name)
    return spans.select("Borough", "source_month", "trips", at(0.5, "median_tip"), at(0.9, "p90_tip"))
