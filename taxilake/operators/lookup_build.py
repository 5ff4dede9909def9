"""Build a keyed zone lookup from raw CSV lines, find conflicting definitions, and export as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.sources.lookups import csv_records

def data_records(lines: DataFrame) -> DataFrame:
    """CSV records after the header: the first non-blank record is the header and is skipped."""
    records = csv_records(lines)
    header_line = records.select(F.min("line_no"))
    return records.where(F.col("line_no") > header_line.scalar())


def build_lookup(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """``(LocationID STRING, Borough, Zone)``, last record per id (largest line) wins; ids are not converted."""
    winners = data_records(lines).groupBy("LocationID").agg(
        F.max_by(F.struct("line_no", "Borough", "Zone"), "line_no").alias("w")
    )
    cols = ["LocationID", F.col("w.Borough").alias("Borough"), F.col("w.Zone").alias("Zone")]
    if keep_line:
        cols.append(F.col("w.line_no").alias("line_no"))
    return winners.select(*cols)


def lookup_conflicts(lines: DataFrame) -> DataFrame:
    """Ids defined by at least two records whose ``(Borough, Zone)`` differ."""
    return (
        data_records(lines)
        .groupBy("LocationID")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("Borough", "Zone").alias("distinct_values"),
            F.max("line_no").alias("winning_line"),
        )
        .where(F.col("distinct_values") > 1)
    )


def write_keyed_json(lookup: DataFrame, path: str) -> None:
    """Write ``{LocationID: {"borough": ..., "zone": ...}, ...}`` as one JSON document in ``path``.

    A keyed object is a single document and so has a single writer, which writes one entry per line in
    key order and sorts on disk where memory does not suffice.
    Keys must be unique (``build_lookup`` guarantees it).
    """
    value = F.to_json(F.struct(F.col("Borough").alias("borough"), F.col("Zone").alias("zone")))
    name = F.get_json_object(F.to_json(F.struct(F.array("LocationID").alias("k"))), "$.k")  # '["id"]', escaped as JSON
    before = F.lag("LocationID").over(Window.orderBy("LocationID"))
    line = F.concat(F.when(before.isNull(), "{").otherwise(","), F.regexp_extract(name, r"(?s)^\[(.*)\]\z", 1), F.lit(":"), value)
    lines = lookup.select("LocationID", line.alias("value"))
    end = lookup.agg(F.when(F.count(F.lit(1)) == 0, "{}").otherwise("}").alias("value")).select(F.lit(1).alias("last"), F.lit(None).cast("string").alias("LocationID"), "value")
    lines.select(F.lit(0).alias("last"), "LocationID", "value").union(end).coalesce(1).sortWithinPartitions("last", "LocationID").select("value").write.mode("errorifexists").text(path)


def write_lookup_rows(lookup: DataFrame, path: str) -> None:
    """Write a lookup of any size as JSON Lines, one ``{"LocationID", "borough", "zone"}`` object per
    entry, written in parallel (the keyed single-document form is ``write_keyed_json``)."""
    lookup.select(
        "LocationID", F.col("Borough").alias("borough"), F.col("Zone").alias("zone")
    ).write.mode("errorifexists").json(path)
