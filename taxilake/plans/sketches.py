"""Regression, approximate and sampled reports over clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.cleaning import clean_trips as _clean
from taxilake.operators.joins import label_trips
from taxilake.operators.stats import finite, least_squares_two, pair_key, uniform_hash
from taxilake.operators.tips import label, with_share
from taxilake.plans.inputs import clean_trips_of, zones_of
from taxilake.plans.tips import TRIPS_AND_ZONES_SQL
from taxilake.plans.trips import CLEAN_TRIPS_SQL
from taxilake.schema import CLEAN_TRIP_COLUMNS
from taxilake.sources.trips import read_trip_layouts

# Relative accuracy of the median sketch: rank error at most 1/ACCURACY of a group's size.
MEDIAN_ACCURACY = 10_000
# HyperLogLog sketch size (2^k registers); k = 14 gives about 0.8% relative standard error.
HLL_LG_K = 14

TIP_REGRESSION_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}),
d AS (SELECT tip_amount AS y, trip_distance AS a, total_amount - tip_amount AS b FROM clean_trips
      WHERE payment_type = 1 AND isfinite(trip_distance) AND isfinite(tip_amount) AND isfinite(total_amount)),
m AS (SELECT AVG(y) AS my, AVG(a) AS ma, AVG(b) AS mb FROM d),
s AS (SELECT COUNT(*) AS n, SUM((a - ma) * (a - ma)) AS saa, SUM((b - mb) * (b - mb)) AS sbb, SUM((a - ma) * (b - mb)) AS sab,
             SUM((a - ma) * (y - my)) AS say, SUM((b - mb) * (y - my)) AS sby, SUM((y - my) * (y - my)) AS syy,
             ANY_VALUE(my) AS my, ANY_VALUE(ma) AS ma, ANY_VALUE(mb) AS mb FROM d, m),
c AS (SELECT *, (say * sbb - sby * sab) / (saa * sbb - sab * sab) AS b1,
             (sby * saa - say * sab) / (saa * sbb - sab * sab) AS b2 FROM s)
SELECT 'intercept' AS term, my - b1 * ma - b2 * mb AS value, n AS rows FROM c
UNION ALL SELECT 'trip_distance', b1, n FROM c
UNION ALL SELECT 'base_amount', b2, n FROM c
UNION ALL SELECT 'r2', 1 - (syy - b1 * say - b2 * sby) / syy, n FROM c
"""

APPROX_HEAVY_DROPOFF_ZONES_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT DOLocationID, COUNT(*) AS est_trips FROM clean_trips GROUP BY DOLocationID
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM clean_trips)
"""

ZONE_PAIRS_EXACT_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT z.Borough AS pickup_borough, COUNT(*) AS trips, COUNT(DISTINCT (t.PULocationID, t.DOLocationID)) AS zone_pairs
FROM clean_trips AS t LEFT JOIN zones AS z ON z.LocationID = t.PULocationID
GROUP BY z.Borough
"""


def tip_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of tip on trip distance and pre-tip amount for card-paid clean trips."""
    trips = clean_trips_of(spark, data_dir)
    card = trips.where(
        (F.col("payment_type") == 1) & finite(F.col("trip_distance")) & finite(F.col("tip_amount")) & finite(F.col("total_amount"))
    ).select("tip_amount", "trip_distance", (F.col("total_amount") - F.col("tip_amount")).alias("base_amount"))
    return least_squares_two(card, "tip_amount", "trip_distance", "base_amount")


def approx_median_tip_by_borough(
    spark: SparkSession, data_dir: str, accuracy: int = MEDIAN_ACCURACY
) -> DataFrame:
    """Exact trip count and approximate median tip per drop-off borough (rank error at most 1/accuracy).

    Trips are labelled through a join with the zone dimension;
    ``percentile_approx`` builds mergeable quantile summaries per task, so a borough holding most
    trips is still reduced map-side.
    """
    trips = clean_trips_of(spark, data_dir).select("DOLocationID", "tip_amount")
    trips = label_trips(trips, zones_of(spark, data_dir), "DOLocationID", {"Borough": "Borough"})
    return trips.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("trips"), F.percentile_approx("tip_amount", 0.5, accuracy).alias("median_tip")
    )


def approx_distinct_zone_pairs(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact trips and estimated distinct (pick-up, drop-off) id pairs per pick-up borough.

    Each pick-up id gets a HyperLogLog sketch of its drop-off pairs in a partial aggregate; the small
    per-id result is labelled with its borough and the sketches are unioned per borough, so no trip
    is shuffled and no exact distinct set is ever held.
    """
    trips = clean_trips_of(spark, data_dir)
    per_id = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_agg(pair_key(F.col("PULocationID"), F.col("DOLocationID")), lg_k).alias("sketch"),
    )
    labelled = label(per_id, zones_of(spark, data_dir), "PULocationID", "LocationID", {"Borough": "pickup_borough"})
    return labelled.groupBy("pickup_borough").agg(
        F.sum("trips").alias("trips"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("zone_pairs")
    )


def approx_heavy_dropoff_zones(spark: SparkSession, data_dir: str, s: float = 0.01) -> DataFrame:
    """Drop-off ids receiving at least a share ``s`` of all clean trips, with their trip counts.

    Counts per id come from a partial aggregate, which is exact and as cheap as a frequency sketch
    for a key of this kind; the total is a scalar subquery over the per-id counts.
    """
    counts = clean_trips_of(spark, data_dir).groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    shared = with_share(counts, "est_trips", "share")
    return shared.where(F.col("share") >= F.lit(s)).select("DOLocationID", "est_trips")


def sample_trips_by_month(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable random sample of clean trips, each row kept independently with probability ``fraction``.

    The draw hashes each stored row's identity (file name and row position) with the seed, so the same
    seed and input give the same sample however the data is partitioned, copies of a row are drawn
    independently, and each month is sampled at the same rate.
    """
    layouts = [
        df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        for df in read_trip_layouts(spark, data_dir)
    ]
    trips = _clean(layouts, keep=("_file", "_row"))
    return trips.where(uniform_hash(F.col("_file"), F.col("_row"), seed=seed) < F.lit(fraction)).select(*CLEAN_TRIP_COLUMNS)
