"""Jobs that learn from earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators import tip_model
from taxilake.operators.tip_summaries import rolling_tip_percentiles as _percentiles
from taxilake.operators.tip_summaries import store_tip_summaries
from taxilake.plans.inputs import clean_trips_of, zones_of
from taxilake.session import new_work_dir


def predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip of the newest month with the tip that all earlier months lead one to expect."""
    trips = clean_trips_of(spark, data_dir)
    newest = trips.agg(F.max("source_month")).first()[0]
    model = tip_model.fit_tips(trips.where(F.col("source_month") < newest))
    return tip_model.predict_tips(trips.where(F.col("source_month") == newest), model)


def rolling_tip_percentiles(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """Median and 90th percentile tip per drop-off borough over twelve months, for every month, from stored summaries."""
    path = summaries_path or new_work_dir(spark, "tip_summaries")
    store_tip_summaries(clean_trips_of(spark, data_dir), path)
    return _percentiles(spark, path, zones_of(spark, data_dir))
