"""Month replacement in the partitioned store and appends to the CSV run log."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import time
from pathlib import Path

from pyspark.sql import DataFrameWriter

from taxilake.operators.cleaning import clean_trips
from taxilake.operators.ingest import load_months
from taxilake.operators.store_writes import append_runs, replace_month
from taxilake.session import materialize
from taxilake.sources.runlog import read_run_log

SCHEMA = ("source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
          "payment_type bigint, tip_amount double, total_amount double")


# Trips made up for the test.
def _row(month, tip, pc=1.0):
    t = dt.datetime(2025, month, 2, 10, 0)
    return (f"yellow_tripdata_2025-{month:02d}.parquet", t, t + dt.timedelta(minutes=5), pc, 1.0, 1.0, 4, 7, 1, tip, 9.0)


def _digests(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(dirpath, n)
            out[os.path.relpath(p, folder)] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return out


def test_replace_month_only_touches_that_month(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/s"
    original = spark.createDataFrame([_row(10, 1.0), _row(11, 2.0), _row(11, 3.0), _row(12, 4.0)], SCHEMA)
    clean_trips([original]).write.partitionBy("source_month").parquet(store)
    others = {k: v for k, v in _digests(store).items() if "source_month=202511" not in k and not k.startswith("_")}

    batch = spark.createDataFrame([_row(11, 5.0), _row(11, 5.0), _row(11, 6.0, pc=None)], SCHEMA)
    assert replace_month(spark, store, 202511, [batch]) == 2
    after = {k: v for k, v in _digests(store).items() if "source_month=202511" not in k and not k.startswith("_")}
    assert after == others
    rows = sorted((r.source_month, r.tip_amount) for r in spark.read.parquet(store).collect())
    assert rows == [(202510, 1.0), (202511, 5.0), (202511, 5.0), (202512, 4.0)]

    assert replace_month(spark, store, 202511, [batch]) == 2
    assert sorted((r.source_month, r.tip_amount) for r in spark.read.parquet(store).collect()) == rows

    incomplete = spark.createDataFrame([_row(11, 7.0, pc=None)], SCHEMA)
    assert replace_month(spark, store, 202511, [incomplete]) == 0
    assert sorted((r.source_month, r.tip_amount) for r in spark.read.parquet(store).collect()) == [(202510, 1.0), (202512, 4.0)]


def test_append_runs_keeps_existing_rows(spark):
    log = tempfile.mkdtemp(prefix="runlog-") + "/log"
    schema = "experiment string, workers int, run int, total_cores int, executor_memory string, time_seconds double"
    # Timed runs made up for the test.
    first = spark.createDataFrame([("horizontal", 1, 1, 2, "2g", 110.23), ("vertical", 1, 0, 1, None, 284.02)], schema)
    append_runs(first, log)
    before = _digests(log)
    batch = spark.createDataFrame([("horizontal", 1, 1, 2, "2g", 110.23), ("memory", 3, 2, 6, "1g", None)], schema)
    append_runs(batch, log)
    after = _digests(log)
    assert all(after[k] == v for k, v in before.items() if not k.startswith(("_", ".")))
    rows = sorted(map(tuple, read_run_log(spark, log).collect()), key=str)
    assert rows == sorted(map(tuple, first.collect() + batch.collect()), key=str)
    append_runs(spark.createDataFrame([], schema), log)
    assert sorted(map(tuple, read_run_log(spark, log).collect()), key=str) == rows


def test_replace_month_with_an_older_layout_batch(spark):
    store = tempfile.mkdtemp(prefix="store-") + "/s"
    original = spark.createDataFrame([_row(10, 1.0), _row(11, 2.0)], SCHEMA)
    clean_trips([original]).write.partitionBy("source_month").parquet(store)
    legacy_schema = ("source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                     "passenger_count bigint, trip_distance double, RatecodeID bigint, PULocationID double, "
                     "DOLocationID double, payment_type double, tip_amount double, total_amount double")
    t = dt.datetime(2025, 11, 2, 10, 0)
    # A revised delivery made up for the test, in the older layout (ids as doubles, 7.9 truncates to 7).
    batch = spark.createDataFrame(
        [("yellow_tripdata_2025-11.parquet", t, t, 1, 1.0, 1, 4.0, 7.9, 1.0, 3.5, 9.0)], legacy_schema
    )
    assert replace_month(spark, store, 202511, [batch]) == 1
    rows = sorted((r.source_month, r.DOLocationID, r.tip_amount) for r in spark.read.parquet(store).collect())
    assert rows == [(202510, 7, 1.0), (202511, 7, 3.5)]


def test_written_tables_leave_no_shuffle_files(spark):
    local = Path(spark.sparkContext._temp_dir).parent.parent
    shuffled = lambda: set(local.glob("blockmgr-*/*/shuffle_*.data"))
    before = shuffled()
    assert materialize(spark.range(10_000).repartition(4, "id"), "numbers").count() == 10_000
    for _ in range(50):  # deleted in the background
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not {f for f in shuffled() - before if f.stat().st_size > 1000}


def test_months_are_written_without_a_sort(spark, monkeypatch, tmp_path):
    row = (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1), 1.0, 2.0, 1.0, 10, 20, 1, 3.0, 15.0)
    raw = spark.createDataFrame([(f"yellow_tripdata_2024-0{i % 3 + 1}.parquet", *row) for i in range(30)], SCHEMA).coalesce(1)
    written, parquet = [], DataFrameWriter.parquet

    def watch(writer, *args, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        written.append(("Sort" in plan, int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))))
        return parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watch)
    counts, rejected = load_months([raw], [202401, 202402, 202403], str(tmp_path / "store"))
    assert counts == {202401: (10, 10), 202402: (10, 10), 202403: (10, 10)} and not rejected
    assert written == [(False, 4)] and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
