"""Streaming jobs over the landed trip layouts of a data folder.

The layouts are streamed from the data folder itself (one file-name filter per layout); each job
runs until every present file is processed and returns its result read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.plans.inputs import zones_of
from taxilake.schema import CLEAN_TRIP_COLUMNS
from taxilake.session import is_folder, new_work_dir
from taxilake.sources.trips import TRIP_LAYOUT_TABLES
from taxilake.streaming import trips as streaming
from taxilake.tables import read_table, table_path


def landed_layouts(spark: SparkSession, data_dir: str) -> list[streaming.LayoutStream]:
    """A table is one file in the data folder, or a folder of its own with any number of files."""
    layouts = []
    for table in TRIP_LAYOUT_TABLES:
        path, schema = table_path(data_dir, table), read_table(spark, data_dir, table).schema
        folder, names = (path, "*.parquet") if is_folder(spark, path) else (data_dir, f"{table}.parquet")
        layouts.append(streaming.LayoutStream(folder, names, schema))
    return layouts


def stream_ingest_trips(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean the landed trip files as a stream into a month-partitioned store; return the store."""
    work = work_dir or new_work_dir(spark, "stream_ingest")
    streams = streaming.read_layout_streams(spark, landed_layouts(spark, data_dir))
    streaming.start_ingest(streams, f"{work}/store", f"{work}/dropped", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/store").select(*CLEAN_TRIP_COLUMNS)


def stream_avg_tip_by_borough(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Average tip per drop-off borough, kept up to date as trip files arrive; the current result."""
    work = work_dir or new_work_dir(spark, "stream_avg_tip")
    streams = streaming.read_layout_streams(spark, landed_layouts(spark, data_dir))
    streaming.start_avg_tip_by_borough(streams, zones_of(spark, data_dir), f"{work}/result", f"{work}/checkpoint")
    return streaming.read_avg_tip_by_borough(spark, f"{work}/result")


def stream_cleaning_audit(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rows read, kept and dropped per source month, counted as trip files arrive; the current result."""
    work = work_dir or new_work_dir(spark, "stream_audit")
    streams = streaming.read_layout_streams(spark, landed_layouts(spark, data_dir))
    streaming.start_cleaning_audit(streams, f"{work}/result", f"{work}/checkpoint")
    return streaming.read_cleaning_audit(spark, f"{work}/result")
