"""Tip reports over the landed trip layouts of a data folder: average tip by location, zone,
borough, month, code and their combinations.

All weight every clean trip once. Labelled reports aggregate trips per fact key first and join the
small per-key result to the dimension (see ``operators.tips``). The same reports over any DataFrame
of clean trips, such as the cleaned store, are in ``operators.tip_reports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.operators import tip_reports as reports
from taxilake.plans.inputs import clean_trips_of, codes_of, zones_of
from taxilake.plans.trips import CLEAN_TRIPS_SQL
from taxilake.plans.zones import ZONES_SQL

# Common table expressions of clean trips and zones, for the statements below.
TRIPS_AND_ZONES_SQL = f"WITH clean_trips AS ({CLEAN_TRIPS_SQL}), zones AS ({ZONES_SQL})"

AVG_TIP_BY_LOCATION_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT DOLocationID, AVG(tip_amount) AS avg_tip FROM clean_trips GROUP BY DOLocationID
"""

AVG_TIP_BY_PICKUP_LOCATION_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT PULocationID, COUNT(*) AS trips, AVG(tip_amount) AS avg_tip FROM clean_trips GROUP BY PULocationID
"""

AVG_TIP_BY_ZONE_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT DOLocationID, avg_tip, z.Borough AS Borough, z.Zone AS Zone
FROM (SELECT DOLocationID, AVG(tip_amount) AS avg_tip FROM clean_trips GROUP BY DOLocationID) AS a
LEFT JOIN zones AS z ON z.LocationID = a.DOLocationID
ORDER BY avg_tip DESC, DOLocationID
"""

AVG_TIP_BY_BOROUGH_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT z.Borough AS Borough, AVG(t.tip_amount) AS avg_tip
FROM clean_trips AS t LEFT JOIN zones AS z ON z.LocationID = t.DOLocationID
GROUP BY z.Borough
ORDER BY avg_tip DESC, Borough NULLS LAST
"""

AVG_TIP_BY_PICKUP_BOROUGH_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT z.Borough AS Borough, COUNT(*) AS trips, AVG(t.tip_amount) AS avg_tip
FROM clean_trips AS t LEFT JOIN zones AS z ON z.LocationID = t.PULocationID
GROUP BY z.Borough
ORDER BY avg_tip DESC, Borough NULLS LAST
"""

AVG_TIP_BY_BOROUGH_PAIR_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, COUNT(*) AS trips, AVG(t.tip_amount) AS avg_tip
FROM clean_trips AS t
LEFT JOIN zones AS p ON p.LocationID = t.PULocationID
LEFT JOIN zones AS d ON d.LocationID = t.DOLocationID
GROUP BY p.Borough, d.Borough
"""

AVG_TIP_BY_MONTH_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT source_month, COUNT(*) AS trips, AVG(tip_amount) AS avg_tip FROM clean_trips GROUP BY source_month
ORDER BY source_month
"""

AVG_TIP_BY_BOROUGH_AND_MONTH_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT t.source_month AS source_month, z.Borough AS Borough, COUNT(*) AS trips, AVG(t.tip_amount) AS avg_tip
FROM clean_trips AS t LEFT JOIN zones AS z ON z.LocationID = t.DOLocationID
GROUP BY t.source_month, z.Borough
"""

AVG_TIP_BY_LOCATION_AND_MONTH_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT source_month, DOLocationID, COUNT(*) AS trips, AVG(tip_amount) AS avg_tip
FROM clean_trips GROUP BY source_month, DOLocationID
"""

TRIP_COUNTS_BY_ZONE_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT a.DOLocationID AS DOLocationID, z.Borough AS Borough, z.Zone AS Zone, a.trips AS trips,
       a.trips / (SELECT COUNT(*) FROM clean_trips) AS share
FROM (SELECT DOLocationID, COUNT(*) AS trips FROM clean_trips GROUP BY DOLocationID) AS a
LEFT JOIN zones AS z ON z.LocationID = a.DOLocationID
ORDER BY trips DESC, DOLocationID
"""

TOP_DROPOFF_ZONES_BY_TIP_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY avg_tip DESC, DOLocationID) AS INTEGER) AS rank,
       DOLocationID, avg_tip, Borough, Zone
FROM ({AVG_TIP_BY_ZONE_SQL}) AS r
ORDER BY rank
LIMIT 10
"""

TIP_RATIO_BY_BOROUGH_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT z.Borough AS Borough, SUM(t.tip_amount) AS total_tip, SUM(t.total_amount) AS total_amount,
       CASE WHEN SUM(t.total_amount) = 0 THEN NULL ELSE SUM(t.tip_amount) / SUM(t.total_amount) END AS tip_ratio
FROM clean_trips AS t LEFT JOIN zones AS z ON z.LocationID = t.DOLocationID
GROUP BY z.Borough
"""

_CODES = """codes AS (SELECT code_set, TRY_CAST(code AS DOUBLE) AS code_value, arg_min(label, code) AS label
                      FROM code_entries WHERE TRY_CAST(code AS DOUBLE) IS NOT NULL GROUP BY code_set, TRY_CAST(code AS DOUBLE))"""

AVG_TIP_BY_PAYMENT_TYPE_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}), {_CODES}
SELECT t.payment_type AS payment_type, c.label AS payment_label, COUNT(*) AS trips, AVG(t.tip_amount) AS avg_tip
FROM clean_trips AS t LEFT JOIN codes AS c ON c.code_set = 'payment_type' AND c.code_value = CAST(t.payment_type AS DOUBLE)
GROUP BY t.payment_type, c.label
"""

AVG_TIP_BY_RATE_CODE_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}), {_CODES}
SELECT t.RatecodeID AS RatecodeID, c.label AS rate_label, COUNT(*) AS trips, AVG(t.tip_amount) AS avg_tip
FROM clean_trips AS t LEFT JOIN codes AS c ON c.code_set = 'RatecodeID' AND c.code_value = t.RatecodeID
GROUP BY t.RatecodeID, c.label
"""

LABEL_TRIP_CODES_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}), {_CODES}
SELECT t.*, p.label AS payment_label, r.label AS rate_label
FROM clean_trips AS t
LEFT JOIN codes AS p ON p.code_set = 'payment_type' AND p.code_value = CAST(t.payment_type AS DOUBLE)
LEFT JOIN codes AS r ON r.code_set = 'RatecodeID' AND r.code_value = t.RatecodeID
"""

UNLABELLED_CODES_SQL = f"""
WITH labelled AS ({LABEL_TRIP_CODES_SQL})
SELECT 'payment_type' AS code_set, CAST(payment_type AS DOUBLE) AS code_value, COUNT(*) AS trips
FROM labelled WHERE payment_label IS NULL GROUP BY payment_type
UNION ALL
SELECT 'RatecodeID', RatecodeID, COUNT(*) FROM labelled WHERE rate_label IS NULL GROUP BY RatecodeID
"""

UNMATCHED_LOCATION_IDS_SQL = f"""{TRIPS_AND_ZONES_SQL}
SELECT role, location_id, COUNT(*) AS trips FROM (
  SELECT 'pickup' AS role, PULocationID AS location_id FROM clean_trips
  UNION ALL SELECT 'dropoff', DOLocationID FROM clean_trips) AS r
WHERE location_id NOT IN (SELECT LocationID FROM zones)
GROUP BY role, location_id
"""


def avg_tip_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per drop-off location id, unmatched ids included."""
    return reports.avg_tip_by_location(clean_trips_of(spark, data_dir))


def avg_tip_by_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per pick-up location id."""
    return reports.avg_tip_by_pickup_location(clean_trips_of(spark, data_dir))


def avg_tip_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean tip per drop-off id with its borough and zone, highest first (ties by id)."""
    return reports.avg_tip_by_zone(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def avg_tip_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: mean tip per drop-off borough, weighted by trip, highest first.

    Unmatched drop-off ids and zones with a NULL borough form one NULL row.
    """
    return reports.avg_tip_by_borough(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def avg_tip_by_pickup_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per pick-up borough, highest first."""
    return reports.avg_tip_by_pickup_borough(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def avg_tip_by_borough_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per (pick-up borough, drop-off borough)."""
    return reports.avg_tip_by_borough_pair(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def avg_tip_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per source month, in month order."""
    return reports.avg_tip_by_month(clean_trips_of(spark, data_dir))


def avg_tip_by_borough_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per source month and drop-off borough."""
    return reports.avg_tip_by_borough_and_month(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def avg_tip_by_location_and_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per source month and drop-off id."""
    return reports.avg_tip_by_location_and_month(clean_trips_of(spark, data_dir))


def trip_counts_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per drop-off id with borough, zone and share of all trips, busiest first."""
    return reports.trip_counts_by_zone(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def top_dropoff_zones_by_tip(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` drop-off ids with the highest mean tip (ties by id), ranked from 1."""
    return reports.top_dropoff_zones_by_tip(clean_trips_of(spark, data_dir), zones_of(spark, data_dir), k)


def tip_ratio_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total tips over total amounts per drop-off borough; NULL ratio when the total is 0."""
    return reports.tip_ratio_by_borough(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


def avg_tip_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per payment code with its label (NULL for unknown codes)."""
    return reports.avg_tip_by_payment_type(clean_trips_of(spark, data_dir), codes_of(spark, data_dir))


def avg_tip_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and mean tip per rate code value with its label (1.5 and other inexact values get NULL)."""
    return reports.avg_tip_by_rate_code(clean_trips_of(spark, data_dir), codes_of(spark, data_dir))


def unmatched_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips per role and location id where the id matches no zone."""
    return reports.unmatched_location_ids(clean_trips_of(spark, data_dir), zones_of(spark, data_dir))


TIP_ROLLUP_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT source_month, PULocationID, DOLocationID, payment_type, RatecodeID,
       COUNT(*) AS trips, SUM(tip_amount) AS tip_sum, SUM(total_amount) AS total_sum
FROM clean_trips GROUP BY source_month, PULocationID, DOLocationID, payment_type, RatecodeID
"""


def tip_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips reduced to counts and sums per month, zone pair, payment code and rate code.

    Every tip report except the median can be answered from this table (see ``operators.rollup``).
    """
    from taxilake.operators.rollup import tip_rollup as rollup

    return rollup(clean_trips_of(spark, data_dir))
