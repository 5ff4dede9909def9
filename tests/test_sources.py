"""Sources and small column functions: lookup files read from disk, month tokens, listings."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from taxilake.functions.months import month_file_name, month_from_file_name, month_token
from taxilake.functions.values import round_seconds
from taxilake.operators.lookup_build import build_lookup
from taxilake.sources.listings import list_files
from taxilake.sources.lookups import read_csv_lines, read_keyed_json, read_keyed_json_codes


def test_code_lookup_json(spark):
    folder = tempfile.mkdtemp(prefix="codes-")
    # Code labels made up for the test.
    with open(f"{folder}/payment_type.json", "w") as f:
        json.dump({"0": "Flexible fare", "1": "Card", "2": "Cash"}, f, indent=4)
    rows = sorted(tuple(r) for r in read_keyed_json_codes(spark, f"{folder}/payment_type.json", "payment_type").collect())
    assert rows == [("payment_type", "0", "Flexible fare"), ("payment_type", "1", "Card"), ("payment_type", "2", "Cash")]


def test_zone_lookup_json_with_header_entry(spark):
    folder = tempfile.mkdtemp(prefix="zones-")
    # Zone entries made up for the test, with a leaked header entry.
    doc = {"LocationID": {"borough": "Borough", "zone": "Zone"}, "1": {"borough": "EWR", "zone": "Newark Airport"},
           "264": {"borough": "Unknown", "zone": "NV"}}
    with open(f"{folder}/zones.json", "w") as f:
        json.dump(doc, f, indent=4)
    rows = {r.entry_key: (r.borough, r.zone) for r in read_keyed_json(spark, f"{folder}/zones.json").collect()}
    assert rows == {k: (v["borough"], v["zone"]) for k, v in doc.items()}


def test_csv_file_to_lookup(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Zone records made up for the test, with quoting, a blank line, CRLF endings and a repeated id.
    text = '"LocationID","Borough","Zone"\r\n1,"EWR","Newark"\r\n\r\n2,"Queens","A, ""B"""\r\n1,EWR,Later\r\n'
    with open(f"{folder}/zones.csv", "w", newline="") as f:
        f.write(text)
    lines = read_csv_lines(spark, f"{folder}/zones.csv")
    assert lines.count() == 5
    got = {tuple(r) for r in build_lookup(lines).collect()}
    assert got == {("1", "EWR", "Later"), ("2", "Queens", 'A, "B"')}


def test_month_functions(spark):
    df = spark.createDataFrame([(202503,), (202512,)], "m int")
    rows = df.select(month_token(F.col("m")).alias("a"), month_token(F.col("m"), "_").alias("b"),
                     month_file_name(F.col("m")).alias("f")).collect()
    assert [tuple(r) for r in rows] == [("2025-03", "2025_03", "yellow_tripdata_2025-03.parquet"),
                                        ("2025-12", "2025_12", "yellow_tripdata_2025-12.parquet")]
    names = spark.createDataFrame([("yellow_tripdata_2025-03.parquet",), ("/x/yellow_tripdata_2024-13.parquet",),
                                   ("green_tripdata_2025-01.parquet",), ("yellow_tripdata_2025-03.parquet.tmp",)], "n string")
    assert [r[0] for r in names.select(month_from_file_name(F.col("n"))).collect()] == [202503, None, None, None]
    assert spark.createDataFrame([(1.005,), (2.5,)], "x double").select(round_seconds(F.col("x"))).collect()[1][0] == 2.5


def test_listing_of_a_real_folder(spark):
    folder = tempfile.mkdtemp(prefix="listing-")
    os.makedirs(f"{folder}/source_month=202501")
    for name, size in [("source_month=202501/a.parquet", 10), ("b.parquet", 0), ("_SUCCESS", 0), (".b.parquet.crc", 4)]:
        with open(f"{folder}/{name}", "wb") as f:
            f.write(b"x" * size)
    rows = sorted((os.path.relpath(r.path.replace("file:", ""), folder), r.bytes) for r in list_files(spark, folder).collect())
    # Hidden, marker and zero-byte files hold no rows and are not listed.
    assert rows == [("source_month=202501/a.parquet", 10)]
    assert list_files(spark, f"{folder}/missing").count() == 0


def test_month_from_file_name_agrees_with_pattern(spark):
    from taxilake.functions.months import MONTH_FILE_PATTERN

    # File names made up for the test, valid and malformed.
    names = ["yellow_tripdata_2025-03.parquet", "/x/yellow_tripdata_2024-13.parquet", "/x/yellow_tripdata_2024-12.parquet",
             "green_tripdata_2025-01.parquet", "yellow_tripdata_2025-03.parquet.tmp", "yellow_tripdata_ 025-03.parquet",
             "ayellow_tripdata_2025-03.parquet", "yellow_tripdata_2025-3.parquet", "x/ayellow_tripdata_2025-03.parquet",
             "yellow_tripdata_2025-00.parquet", "yellow_tripdata_2025-1:.parquet", "yellow_tripdata_٢٠٢٥-03.parquet",
             "s3://b/k/yellow_tripdata_1999-10.parquet", "", "yellow_tripdata_2025-10.parquet\n", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    ym = F.regexp_extract(F.col("n"), MONTH_FILE_PATTERN, 1)
    by_regex = F.when(ym != "", F.substring(ym, 1, 4).cast("int") * 100 + F.substring(ym, 6, 2).cast("int"))
    rows = df.select(month_from_file_name(F.col("n")).alias("a"), by_regex.alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]
    assert [r.a for r in rows][:3] == [202503, None, 202412]
