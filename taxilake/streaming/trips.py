"""Streaming ingest and running reports over trip files as they land.

Each landed layout is a file stream with its own fixed schema, read from the landing folder with a
file-name filter; files are picked up as they arrive and every file is processed once. Progress and
aggregation state live in checkpoint folders, so a stopped job resumes where it left off without
losing or repeating rows.

Sinks:

* the cleaned store is the Parquet file sink, partitioned by ``source_month`` (exactly once through
  its commit log);
* running reports are complete-mode aggregations whose whole current result replaces a small
  Parquet table after every micro-batch (idempotent, so a replayed batch writes the same table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.operators.cleaning import complete, conform_layouts
from taxilake.operators.joins import label_trips
from taxilake.schema import CLEAN_TRIP_COLUMNS


@dataclass
class LayoutStream:
    """A landed layout: folder, file-name glob and the layout's schema."""

    folder: str
    glob: str
    schema: T.StructType


def read_layout_streams(spark: SparkSession, layouts: list[LayoutStream], files_per_batch: int | None = None) -> list[DataFrame]:
    streams = []
    for lay in layouts:
        reader = spark.readStream.schema(lay.schema).option("pathGlobFilter", lay.glob)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        streams.append(reader.parquet(lay.folder))
    return streams


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _run(query, once: bool) -> None:
    if once:
        query.awaitTermination()


def start_ingest(
    streams: list[DataFrame], store_path: str, dropped_path: str, checkpoint: str, once: bool = True
) -> list:
    """Clean arriving rows into the store; keep a running count of dropped rows per source month.

    Returns the started streaming queries. With ``once`` (trigger ``availableNow``) they process
    every file present and stop; otherwise they keep running every minute.
    """
    conformed = conform_layouts(streams)
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    store_q = (
        conformed.where(complete())
        .select(*CLEAN_TRIP_COLUMNS)
        .writeStream.format("parquet")
        .partitionBy("source_month")
        .option("checkpointLocation", f"{checkpoint}/store")
        .trigger(**trigger)
        .start(store_path)
    )
    dropped_q = (
        conformed.where(~complete())
        .groupBy("source_month")
        .agg(F.count(F.lit(1)).alias("rows_dropped"))
        .writeStream.outputMode("complete")
        .foreachBatch(_overwrite_table(dropped_path))
        .option("checkpointLocation", f"{checkpoint}/dropped")
        .trigger(**trigger)
        .start()
    )
    for q in (store_q, dropped_q):
        _run(q, once)
    return [store_q, dropped_q]


def start_avg_tip_by_borough(
    streams: list[DataFrame], zones: DataFrame, result_path: str, checkpoint: str, once: bool = True
):
    """Running ``(Borough, trips, tip_sum)`` per drop-off borough; the table is replaced after every batch.

    Trips are labelled through a stream-static join with the zone dimension.
    """
    trips = conform_layouts(streams).where(complete()).select("DOLocationID", "tip_amount")
    running = (
        label_trips(trips, zones, "DOLocationID", {"Borough": "Borough"})
        .groupBy("Borough")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tip_sum"))
    )
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    q = (
        running.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_table(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    _run(q, once)
    return q


def start_cleaning_audit(streams: list[DataFrame], result_path: str, checkpoint: str, once: bool = True):
    """Running rows read and kept per source month; the table is replaced after every batch."""
    running = conform_layouts(streams).groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if(complete()).alias("rows_kept")
    )
    trigger = {"availableNow": True} if once else {"processingTime": "1 minute"}
    q = (
        running.writeStream.outputMode("complete")
        .foreachBatch(_overwrite_table(result_path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    _run(q, once)
    return q


def read_avg_tip_by_borough(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select("Borough", (F.col("tip_sum") / F.col("trips")).alias("avg_tip"))


def read_cleaning_audit(spark: SparkSession, result_path: str) -> DataFrame:
    return spark.read.parquet(result_path).select(
        "source_month", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped")
    )
