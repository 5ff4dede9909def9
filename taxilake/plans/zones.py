"""Zone and code lookup jobs: dimensions, key audits and the CSV-built lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.keys import int_key
from taxilake.operators import dimensions
from taxilake.operators.lookup_build import build_lookup, lookup_conflicts, write_keyed_json
from taxilake.plans.inputs import clean_trips_of, codes_of, zones_of
from taxilake.session import new_work_dir
from taxilake.sources.lookups import read_keyed_json, read_zone_entries
from taxilake.tables import read_table

# Zones in DuckDB: ASCII-digit keys that fit INT, latest entry per id wins.
ZONES_SQL = r"""
SELECT LocationID, w.borough AS Borough, w.zone AS Zone
FROM (SELECT LocationID, arg_max({'borough': borough, 'zone': zone}, entry_no) AS w
      FROM (SELECT TRY_CAST(entry_key AS INTEGER) AS LocationID, entry_no, borough, zone
            FROM zone_entries WHERE regexp_full_match(entry_key, '[0-9]+')) AS k
      WHERE LocationID IS NOT NULL
      GROUP BY LocationID) AS g
"""

ZONE_DIMENSION_SQL = ZONES_SQL

INVALID_ZONE_KEYS_SQL = r"""
WITH keyed AS (
  SELECT entry_no, entry_key, regexp_full_match(entry_key, '[0-9]+') AS digits,
         CASE WHEN regexp_full_match(entry_key, '[0-9]+') THEN TRY_CAST(entry_key AS INTEGER) END AS LocationID
  FROM zone_entries),
winners AS (SELECT LocationID, MAX(entry_no) AS winning FROM keyed WHERE LocationID IS NOT NULL GROUP BY LocationID)
SELECT entry_no, entry_key,
       CASE WHEN NOT digits THEN 'not_digits' WHEN keyed.LocationID IS NULL THEN 'out_of_range' ELSE 'superseded' END AS reason
FROM keyed LEFT JOIN winners USING (LocationID)
WHERE NOT digits OR keyed.LocationID IS NULL OR entry_no < winning
"""

ZONES_PER_BOROUGH_SQL = f"""
SELECT Borough, COUNT(LocationID) AS zones, COUNT(DISTINCT Zone) AS zone_names
FROM ({ZONES_SQL}) AS z GROUP BY Borough
"""

CODE_DIMENSION_SQL = """
SELECT code_set, code, TRY_CAST(code AS DOUBLE) AS code_value, MIN(label) AS label
FROM code_entries GROUP BY code_set, code
"""


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per numeric zone id with its borough and zone name."""
    return zones_of(spark, data_dir)


def invalid_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone lookup entries that the zone dimension drops or overrides, with the reason."""
    return dimensions.invalid_zone_keys(read_zone_entries(spark, data_dir))


def zones_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids and distinct zone names per borough."""
    return dimensions.zones_per_borough(zones_of(spark, data_dir))


def code_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and rate code lookups as one relation of code set, code, numeric value and label."""
    return codes_of(spark, data_dir)


def build_zone_lookup(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Build the keyed zone lookup from the raw zone CSV, export it as one JSON object and read it back.

    The CSV is parsed by position (id, borough, zone), blank lines and the header are skipped, and the
    last record per id wins. The export is written to ``output_path`` (a new folder below the
    checkpoint root by default); the returned rows are the export read back through the keyed-JSON
    reader, so they show exactly what a consumer of the file sees.
    """
    lookup = build_lookup(read_table(spark, data_dir, "zone_source_lines"))
    target = output_path or new_work_dir(spark, "zone_lookup")
    write_keyed_json(lookup, target)
    back = read_keyed_json(spark, target)
    return back.select(
        F.col("entry_key").alias("LocationID"), F.col("borough").alias("Borough"), F.col("zone").alias("Zone")
    )


def zone_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone ids that the raw CSV defines more than once with differing records."""
    return lookup_conflicts(read_table(spark, data_dir, "zone_source_lines"))


def rebuilt_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension built from the raw CSV: per numeric id the borough and zone of its last record."""
    built = build_lookup(read_table(spark, data_dir, "zone_source_lines"), keep_line=True)
    return (
        built.select(int_key(F.col("LocationID")).alias("LocationID"), "line_no", "Borough", "Zone")
        .where(F.col("LocationID").isNotNull())
        .groupBy("LocationID")
        .agg(F.max_by(F.struct("Borough", "Zone"), "line_no").alias("w"))
        .select("LocationID", "w.Borough", "w.Zone")
    )


def zone_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and average tip per drop-off borough, by the present zone lookup and by the one rebuilt from the CSV.

    Trips are reduced to one row per drop-off id first, so only ids are labelled twice.
    """
    ids = clean_trips_of(spark, data_dir).groupBy("DOLocationID").agg(F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"))
    sides = []
    for side, zones in (("now", zones_of(spark, data_dir)), ("new", rebuilt_zones(spark, data_dir))):
        labelled = ids.join(zones.select(F.col("LocationID").alias("DOLocationID"), "Borough"), "DOLocationID", "left")
        sides.append(labelled.select("Borough", F.struct(F.lit(side).alias("side"), "trips", "tips").alias("s")))
    rows = sides[0].union(sides[1])
    of = lambda side, value: F.sum(F.when(F.col("s.side") == side, F.col(f"s.{value}")))
    count = lambda side: F.coalesce(of(side, "trips"), F.lit(0))
    return rows.groupBy("Borough").agg(
        count("now").alias("trips_now"), (of("now", "tips") / of("now", "trips")).alias("avg_tip_now"),
        count("new").alias("trips_new"), (of("new", "tips") / of("new", "trips")).alias("avg_tip_new"),
    )


def lookup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric zone id, differences between the shipped keyed lookup and the one built from the CSV.

    ``status`` is ``json_only``, ``csv_only`` or ``changed``; ids whose borough and zone agree on both
    sides (NULL equal to NULL) are left out.
    """
    json_side = zones_of(spark, data_dir).select(
        "LocationID", F.col("Borough").alias("json_borough"), F.col("Zone").alias("json_zone"), F.lit(True).alias("in_json")
    )
    csv_side = rebuilt_zones(spark, data_dir).select(
        "LocationID", F.col("Borough").alias("csv_borough"), F.col("Zone").alias("csv_zone"), F.lit(True).alias("in_csv")
    )
    joined = json_side.join(csv_side, "LocationID", "full_outer")
    same = F.col("json_borough").eqNullSafe(F.col("csv_borough")) & F.col("json_zone").eqNullSafe(F.col("csv_zone"))
    status = (
        F.when(F.col("in_csv").isNull(), F.lit("json_only"))
        .when(F.col("in_json").isNull(), F.lit("csv_only"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(
        "LocationID", status.alias("status"), "json_borough", "json_zone", "csv_borough", "csv_zone"
    ).where(F.col("status").isNotNull())
