"""Shared inputs of the jobs: clean trips and zones from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.operators.cleaning import clean_trips as _clean
from taxilake.operators.dimensions import code_dimension, zone_dimension
from taxilake.sources.lookups import read_code_entries, read_zone_entries
from taxilake.sources.trips import read_trip_layouts


def clean_trips_of(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return _clean(read_trip_layouts(spark, data_dir), keep)


def zones_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_dimension(read_zone_entries(spark, data_dir))


def codes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_dimension(read_code_entries(spark, data_dir))
