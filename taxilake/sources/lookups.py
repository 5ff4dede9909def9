"""Lookup sources: the keyed zone lookup, the code lookups and the raw zone CSV.

Lookups are small, fixed-size dimension files. They are still read as DataFrames so that every
join against them is planned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.schema import ZONE_RECORD_SCHEMA
from taxilake.tables import read_table


def read_zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed zone lookup as rows ``(entry_no, entry_key, borough, zone)`` in object order."""
    return read_table(spark, data_dir, "zone_entries")


def read_code_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code labels as rows ``(code_set, code, label)``."""
    return read_table(spark, data_dir, "code_entries")


def read_keyed_json(spark: SparkSession, path: str) -> DataFrame:
    """Read one JSON object keyed by id, each value ``{borough, zone}``, as rows ``(entry_key, borough, zone)``.

    ``read.json`` would turn every key into a column, so the file is read whole as text and parsed
    with a map schema, then exploded. Map keys are unique by construction. A keyed JSON object is a
    single document, so this reader is meant for lookup-sized files.
    """
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", T.MapType(T.StringType(), ZONE_RECORD_SCHEMA)).alias("m"))
    return parsed.select(F.explode("m").alias("entry_key", "rec")).select(
        "entry_key", F.col("rec.borough").alias("borough"), F.col("rec.zone").alias("zone")
    )


def read_keyed_json_codes(spark: SparkSession, path: str, code_set: str) -> DataFrame:
    """Read a flat ``{code: label}`` JSON object as rows ``(code_set, code, label)``."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.from_json("value", T.MapType(T.StringType(), T.StringType())).alias("m"))
    return parsed.select(F.explode("m").alias("code", "label")).select(
        F.lit(code_set).alias("code_set"), "code", "label"
    )


# Fields of the zone CSV read by position; further fields are ignored.
CSV_FIELDS = ("LocationID", "Borough", "Zone")


_QUOTED = r'(?:[^"]++|"")*+'  # what may stand between quotes
_FIELDS = rf'(?:(?:"{_QUOTED}"[^,]*+|(?!")[^,]*+),)*+'  # whole fields
#: Lines after which a quote is open: if none was open before them, and if one was.
OPENS = rf'(?s)\A{_FIELDS}"{_QUOTED}\z'
STAYS_OPEN = rf'(?s)\A{_QUOTED}(?:\z|"[^,]*+,{_FIELDS}"{_QUOTED}\z)'


def csv_records(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Parse CSV text given as numbered physical lines into records of the first three fields.

    Rules: comma separated; double-quote quoting, with a doubled quote inside quotes standing for one
    quote; a carriage return at the end of a line belongs to no field; empty lines are skipped; a
    missing or empty field reads as ''. Values keep their spaces and case. A quoted field may span
    lines: a line after which a quote is still open continues into the next. Only a quote at the start of
    a field opens one. Whether a quote is open after a line depends on the lines before it in one of four
    ways: always open, always closed, as before, or the opposite; two distributed running sums combine
    them (see ``operators.ordering``). Returns ``(line_no, LocationID, Borough, Zone)``, ``line_no`` being the
    record's first line. The header is returned like any other record.
    """
    from taxilake.operators.ordering import running_sums

    stripped = lines.select(
        F.col(line_no).alias("line_no"), F.regexp_replace(F.col(line), r"\r\z", "").alias("text")
    )
    from_closed, from_open = F.col("text").rlike(OPENS), F.col("text").rlike(STAYS_OPEN)
    fixed = from_closed == from_open
    states = running_sums(
        stripped.withColumn("fixed", F.when(fixed, from_closed.cast("int"))), [F.col("line_no")],
        {"turns": F.when(~fixed & from_closed, 1).otherwise(0), "group": F.when(fixed, 1).otherwise(0)},
    )
    starts = states.where("fixed is not null").select("group", F.col("fixed").alias("state"), F.col("turns").alias("turns_before"))
    opened = F.coalesce("state", F.lit(0)) + F.col("turns") - F.coalesce("turns_before", F.lit(0))
    parity = states.join(starts, "group", "left").select("line_no", "text", (opened % 2).alias("open"))
    # A record ends on a line after which no quote is open; records are numbered by the ends before them.
    ends = running_sums(
        parity.withColumn("ends_here", F.when(F.col("open") == 0, 1).otherwise(0)),
        [F.col("line_no")],
        {"record": F.col("ends_here")},
        inclusive=False,
    )
    grouped = (
        ends.groupBy("record")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]), "\n").alias("text"),
        )
        .where(F.col("text") != "")
    )
    schema = ", ".join(f"c{i} STRING" for i in range(len(CSV_FIELDS)))
    parsed = grouped.select("line_no", F.from_csv("text", schema, {"escape": '"', "quote": '"'}).alias("r"))
    return parsed.select(
        "line_no", *[F.coalesce(F.col(f"r.c{i}"), F.lit("")).alias(name) for i, name in enumerate(CSV_FIELDS)]
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as numbered physical lines ``(line_no, line)``, from 1.

    The file is read as ordinary splittable text; within a split lines come in file order and
    ``monotonically_increasing_id`` grows with the split's position, so numbering the lines by it
    (a distributed global index) follows the file. Line ends ``\n``, ``\r\n`` and ``\r`` all end a
    line, so no carriage return is left on a line.
    """
    from taxilake.operators.ordering import global_index

    text = spark.read.text(path).select(F.col("value").alias("line"), F.monotonically_increasing_id().alias("__pos"))
    numbered = global_index(text, [F.col("__pos")], "__i")
    return numbered.select((F.col("__i") + 1).cast("bigint").alias("line_no"), "line")
