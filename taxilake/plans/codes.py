"""Code labelling jobs: payment and rate codes on clean trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.operators.dimensions import code_dimension, code_labels
from taxilake.plans.inputs import clean_trips_of, codes_of
from taxilake.sources.lookups import read_code_entries, read_keyed_json_codes
from taxilake.plans.tips import LABEL_TRIP_CODES_SQL, UNLABELLED_CODES_SQL
from taxilake.plans.trips import CLEAN_TRIPS_SQL
from taxilake.schema import CLEAN_TRIP_COLUMNS

__all__ = ["LABEL_TRIP_CODES_SQL", "UNLABELLED_CODES_SQL", "code_files_dimension", "code_usage", "label_trip_codes", "unlabelled_codes"]


def label_trip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean trip with the label of its payment code and of its rate code (NULL when none).

    Payment codes match on their whole-number value; rate codes match their numeric value exactly,
    so 1.5 matches nothing.
    """
    entries = read_code_entries(spark, data_dir)
    codes = code_dimension(entries)
    pay = code_labels(codes, "payment_type", "payment_label").withColumnRenamed("code_value", "pay_value")
    rate = code_labels(codes, "RatecodeID", "rate_label").withColumnRenamed("code_value", "rate_value")
    trips = clean_trips_of(spark, data_dir)
    out = trips.join(pay, trips["payment_type"].cast("double") == pay["pay_value"], "left")
    out = out.join(rate, out["RatecodeID"] == rate["rate_value"], "left")
    return out.select(*CLEAN_TRIP_COLUMNS, "payment_label", "rate_label")


def trips_per_code(trips: DataFrame) -> DataFrame:
    """Trips per ``code_set`` and ``code_value``, counted in one scan."""
    pairs = trips.groupBy("payment_type", "RatecodeID").agg(F.count(F.lit(1)).alias("trips"))
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("code_set"), F.col(c).cast("double").alias("code_value")) for c in ("payment_type", "RatecodeID")]))
    return pairs.select(each.alias("c"), "trips").groupBy("c.code_set", "c.code_value").agg(F.sum("trips").alias("trips"))


def unlabelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment and rate code values on clean trips that have no label, with their trip counts.

    One scan counts the trips per pair of codes; only these counts are split and matched with the labels.
    """
    codes = codes_of(spark, data_dir)
    counts = trips_per_code(clean_trips_of(spark, data_dir))
    labels = [code_labels(codes, c, "label").select(F.lit(c).alias("code_set"), "code_value", F.lit(True).alias("labelled")) for c in ("payment_type", "RatecodeID")]
    return counts.join(labels[0].union(labels[1]), ["code_set", "code_value"], "left").where("labelled is null").select("code_set", "code_value", "trips")


def code_files_dimension(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The code dimension from JSON files of codes and labels, given as one path per code set."""
    return code_dimension(reduce(DataFrame.union, [read_keyed_json_codes(spark, path, code_set) for code_set, path in paths.items()]))


def code_usage(spark: SparkSession, data_dir: str, paths: dict[str, str]) -> DataFrame:
    """Clean trips behind every code of the JSON lookups ``paths`` (one per code set); unused codes have 0.

    A code counts the trips whose value equals it as a number, so 1.5 counts for no whole code.
    """
    codes = code_files_dimension(spark, paths)
    counts = trips_per_code(clean_trips_of(spark, data_dir))
    return codes.join(counts, ["code_set", "code_value"], "left").select("code_set", "code", "label", F.coalesce("trips", F.lit(0)).alias("trips"))


CODE_USAGE_SQL = f"""
WITH trips AS ({CLEAN_TRIPS_SQL}),
used AS (SELECT 'payment_type' AS code_set, CAST(payment_type AS DOUBLE) AS code_value FROM trips
         UNION ALL SELECT 'RatecodeID', RatecodeID FROM trips)
SELECT c.code_set, c.code, c.label, COUNT(u.code_value) AS trips
FROM (SELECT DISTINCT * FROM code_entries) AS c LEFT JOIN used AS u ON u.code_set = c.code_set AND u.code_value = TRY_CAST(c.code AS DOUBLE)
GROUP BY ALL
"""
