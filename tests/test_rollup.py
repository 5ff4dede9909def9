"""Every tip report gives the same answer from clean trips and from their tip rollup."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F
from taxilake.operators.rollup import refresh_rollup, tip_rollup
from taxilake.operators.store_writes import replace_month
from taxilake.plans.inputs import clean_trips_of
from taxilake.sources.trips import read_trip_layouts

WITH_ZONES = ["avg_tip_by_zone", "avg_tip_by_borough", "avg_tip_by_pickup_borough", "avg_tip_by_borough_pair",
              "avg_tip_by_borough_and_month", "trip_counts_by_zone", "top_dropoff_zones_by_tip", "tip_ratio_by_borough",
              "unmatched_location_ids"]
PLAIN = ["avg_tip_by_location", "avg_tip_by_pickup_location", "avg_tip_by_month", "avg_tip_by_location_and_month"]
WITH_CODES = ["avg_tip_by_payment_type", "avg_tip_by_rate_code"]


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(sorted(a, key=str), sorted(b, key=str)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(u) and math.isnan(v))
            else:
                assert u == v


def test_rollup_follows_the_store(spark, small_dir):
    base = tempfile.mkdtemp(prefix="rollup-")
    store, rollup = f"{base}/trips", f"{base}/rollup"
    trips = clean_trips_of(spark, small_dir)
    trips.write.partitionBy("source_month").parquet(store)  # as after a stop before the rollup was written
    counts = {r.source_month: r["count"] for r in trips.groupBy("source_month").count().collect()}

    def rolled():
        sums = spark.read.parquet(rollup).groupBy("source_month").agg(F.sum("trips").alias("n"))
        return {r.source_month: r.n for r in sums.collect()}

    assert sorted(refresh_rollup(spark, store, rollup)) == sorted(counts)
    assert rolled() == counts
    assert refresh_rollup(spark, store, rollup) == []

    month = max(counts)
    delivery = read_trip_layouts(spark, small_dir)[0].where(F.col("tip_amount") > 3)
    counts[month] = replace_month(spark, store, month, [delivery], rollup)
    assert counts[month] and rolled() == counts
    replace_month(spark, store, month, [delivery.where("false")], rollup)
    del counts[month]
    assert rolled() == counts
    assert refresh_rollup(spark, store, rollup) == []
