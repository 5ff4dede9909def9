"""Ingest of landed months: statuses, written partitions, resumability and the size budget."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from taxilake.functions.months import in_month_files
from taxilake.operators import ingest, months
from taxilake.operators.cleaning import conform_layout
from taxilake.plans import ingest as ingest_plan
from tests.conftest import assert_same_rows, duck

STORE = "/lake/warehouse/yellow_trips/"
LANDING = "/lake/landing/yellow/"
T0 = dt.datetime(2025, 11, 3, 8, 0, 0)


# Trips made up for the test.
def _row(month, pc=1.0, pickup=T0, do=161):
    return (f"yellow_tripdata_2025-{month:02d}.parquet", pickup, pickup + dt.timedelta(minutes=9), pc, 2.5, 1.0, 10, do, 1, 2.0, 14.0)


CURRENT = ("source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
           "payment_type bigint, tip_amount double, total_amount double")
LONG_PC = CURRENT.replace("passenger_count double", "passenger_count bigint")
NO_DO = CURRENT.replace(", DOLocationID bigint", "")


def _listing(spark, paths):
    rows = [(p, 40, dt.datetime(2026, 1, 1)) for p in paths]
    return spark.createDataFrame(rows, "path string, bytes bigint, modified_at timestamp_ntz")


@pytest.fixture()
def layouts(spark):
    current = spark.createDataFrame(
        [_row(10), _row(10), _row(9, pc=None), _row(12)], CURRENT
    )
    long_pc = spark.createDataFrame(
        [tuple(list(_row(11, pc=None)[:3]) + [2] + list(_row(11)[4:])),
         tuple(list(_row(11, pickup=dt.datetime(2009, 1, 1))[:3]) + [1] + list(_row(11)[4:]))],
        LONG_PC,
    )
    no_do = spark.createDataFrame([tuple(v for i, v in enumerate(_row(8)) if i != 7)], NO_DO)
    return [current, long_pc, no_do]


def test_statuses_and_second_run(spark, layouts):
    landed = _listing(spark, [f"{LANDING}yellow_tripdata_2025-{m:02d}.parquet" for m in (8, 9, 10, 11, 12)])
    catalogued = _listing(spark, [f"{STORE}source_month=202512/part-0.parquet"])
    store = tempfile.mkdtemp(prefix="store-") + "/trips"

    def run():
        listing = ingest.store_listing(spark, store, catalogued, STORE)
        return {
            r.source_month: (r.status, r.rows_read, r.rows_kept, r.rows_dropped)
            for r in ingest.ingest_months(spark, layouts, landed, listing, store, store_root=STORE, landing_root=LANDING,
                                          min_year=2025, year=2025, budget_bytes=10**12).collect()
        }

    first = run()
    assert first[202512] == ("present", None, None, None)
    assert first[202511] == ("loaded", 2, 2, 0)
    assert first[202510] == ("loaded", 2, 2, 0)
    assert first[202509] == ("empty", 1, 0, 1)
    assert first[202508] == ("rejected", None, None, None)
    assert first[202507] == ("missing", None, None, None)
    assert len(first) == 12
    stored = spark.read.parquet(store)
    assert {r.source_month for r in stored.select("source_month").distinct().collect()} == {202510, 202511}
    # The 2009 pick-up stays with the file that delivered it.
    assert stored.where(F.year("tpep_pickup_datetime") == 2009).select("source_month").first()[0] == 202511
    before = sorted(map(tuple, stored.collect()))

    second = run()
    assert second[202511][0] == "present" and second[202510][0] == "present"
    assert second[202509][0] == "empty"
    assert sorted(map(tuple, spark.read.parquet(store).collect())) == before


def test_scan_is_pruned_by_month_file(spark):
    path = tempfile.mkdtemp(prefix="trips-") + "/t"
    in_folder = ("2025/" + _row(11)[0], *_row(11)[1:])
    spark.createDataFrame([_row(10), _row(11), in_folder, _row(12)], CURRENT).write.parquet(path)
    rows = spark.read.parquet(path).where(in_month_files(F.col("source_file"), [202511, 202512]))
    assert "StringEndsWith(source_file,yellow_tripdata_2025-11.parquet)" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 3
    counts, rejected = ingest.load_months([spark.read.parquet(path)], [202511], tempfile.mkdtemp(prefix="store-") + "/s")
    assert counts == {202511: (2, 2)} and not rejected


def test_utc_timestamps_do_not_depend_on_the_session(spark):
    raw = spark.createDataFrame([_row(11)], CURRENT)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            instants = raw.withColumn("tpep_pickup_datetime", F.expr("timestamp_micros(1762156800123456)"))
            got = conform_layout(instants).select(F.col("tpep_pickup_datetime").cast("string"), "tpep_pickup_datetime")
            assert got.first()[0] == "2025-11-03 08:00:00.123456"
            assert got.dtypes[1][1] == "timestamp_ntz"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_budget_admits_the_crossing_month(spark):
    # Pending months and sizes made up for the test.
    pending = spark.createDataFrame(
        [(202512, True, 40), (202511, True, 40), (202510, True, 40), (202509, True, 40)],
        "source_month int, landed boolean, source_bytes bigint",
    )
    admitted = lambda b: [r.source_month for r in months.months_within_budget(pending, 0, b).collect() if r.admitted]
    assert admitted(100) == [202512, 202511, 202510]
    assert admitted(80) == [202512, 202511]


def test_ingest_months_matches_duckdb(spark, data_dir):
    got = ingest_plan.ingest_months(spark, data_dir)
    assert_same_rows(got.collect(), duck(data_dir).execute(ingest_plan.INGEST_MONTHS_SQL).fetchall())


def test_until_budget_stops_once_reached(spark, layouts):
    landed = _listing(spark, [f"{LANDING}yellow_tripdata_2025-{m:02d}.parquet" for m in (8, 9, 10, 11, 12)])
    catalogued = _listing(spark, [f"{STORE}source_month=202512/part-0.parquet"])
    store = tempfile.mkdtemp(prefix="store-") + "/trips"
    got = {
        r.source_month: r.status
        for r in ingest.ingest_until_budget(spark, lambda month: layouts, landed, catalogued, store, store_root=STORE,
                                            landing_root=LANDING, min_year=2025, year=2025, budget_bytes=41).collect()
    }
    # 40 catalogued bytes are below 41, so the newest pending month loads; then the store is over.
    assert got[202511] == "loaded"
    assert got[202510] == "over_budget" and got[202509] == "over_budget" and got[202508] == "over_budget"
    assert got[202512] == "present" and got[202507] == "missing"


def test_ingest_from_a_landing_folder(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    base = tempfile.mkdtemp(prefix="landing-")
    landing, store = f"{base}/landing", f"{base}/store"
    import os

    os.makedirs(landing)

    def land(month, pc_type, pcs, drop=None):
        n = len(pcs)
        cols = {
            "VendorID": pa.array([1] * n, pa.int64()),
            "tpep_pickup_datetime": pa.array([T0] * n, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([T0] * n, pa.timestamp("us")),
            "passenger_count": pa.array(pcs, pc_type),
            "trip_distance": pa.array([1.0] * n), "RatecodeID": pa.array([1.0] * n),
            "PULocationID": pa.array([1] * n, pa.int64()), "DOLocationID": pa.array([2] * n, pa.int64()),
            "payment_type": pa.array([1] * n, pa.int64()), "tip_amount": pa.array([1.5] * n),
            "total_amount": pa.array([9.0] * n),
        }
        if drop:
            del cols[drop]
        pq.write_table(pa.table(cols), f"{landing}/yellow_tripdata_2025-{month:02d}.parquet")

    land(12, pa.float64(), [1.0, 2.0])
    land(11, pa.int64(), [1, None, 3])
    land(10, pa.float64(), [None])
    land(9, pa.float64(), [1.0], drop="DOLocationID")
    with open(f"{landing}/yellow_tripdata_2025-08.parquet.tmp", "wb") as f:
        f.write(b"partial upload")
    # A truncated monthly file, made up for the test.
    with open(f"{landing}/yellow_tripdata_2025-07.parquet", "wb") as f:
        f.write(b"PAR1 truncated")

    first = {r.source_month: (r.status, r.rows_read, r.rows_kept) for r in ingest_plan.ingest_landing_folder(spark, landing, store).collect()}
    assert first[202512] == ("loaded", 2, 2)
    assert first[202511] == ("loaded", 3, 2)
    assert first[202510] == ("empty", 1, 0)
    assert first[202509] == ("rejected", None, None)
    assert first[202508] == ("missing", None, None)
    assert first[202507] == ("rejected", None, None)
    second = {r.source_month: r.status for r in ingest_plan.ingest_landing_folder(spark, landing, store).collect()}
    assert second[202512] == "present" and second[202511] == "present" and second[202510] == "empty"
    assert spark.read.parquet(store).count() == 4


def test_landing_folder_until_the_budget_is_reached(spark, small_dir):
    from taxilake.sources.trips import read_trip_layouts

    landing, store = (tempfile.mkdtemp(prefix=p) for p in ("landing-", "store-"))
    rows = read_trip_layouts(spark, small_dir)[0].limit(50).drop("source_file").toPandas()
    for month in (10, 11, 12):
        rows.to_parquet(f"{landing}/yellow_tripdata_2025-{month}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    # A monthly file that broke off, made up for the test.
    with open(f"{landing}/yellow_tripdata_2025-09.parquet", "wb") as f:
        f.write(b"PAR1 truncated")

    def load(budget):
        return {r.source_month: r.status for r in ingest_plan.ingest_folder_until_budget(spark, landing, store, budget_bytes=budget).collect()}

    first = load(1)
    assert first[202512] == "loaded" and first[202511] == first[202510] == "over_budget" and first[202508] == "missing"
    second = load(1 << 30)
    assert second[202512] == "present" and second[202511] == second[202510] == "loaded" and second[202509] == "rejected"


def test_only_a_broken_file_counts_as_unreadable(spark):
    from pyspark.errors import AnalysisException

    from taxilake.sources.trips import read_landed_files

    folder = tempfile.mkdtemp(prefix="landing-")
    with open(f"{folder}/broken.parquet", "wb") as f:
        f.write(b"made up for the test")
    assert read_landed_files(spark, [f"{folder}/broken.parquet"]) == ([], [f"{folder}/broken.parquet"])
    with pytest.raises(AnalysisException):
        read_landed_files(spark, [f"{folder}/not-there.parquet"])


def test_rerun_after_partial_load_finishes_without_duplicates(spark, layouts):
    landed = _listing(spark, [f"{LANDING}yellow_tripdata_2025-{m:02d}.parquet" for m in (8, 9, 10, 11, 12)])
    catalogued = _listing(spark, [f"{STORE}source_month=202512/part-0.parquet"])

    def run(store, budget):
        listing = ingest.store_listing(spark, store, catalogued, STORE)
        return {r.source_month: r.status for r in ingest.ingest_months(
            spark, layouts, landed, listing, store, store_root=STORE, landing_root=LANDING,
            min_year=2025, year=2025, budget_bytes=budget).collect()}

    partial = tempfile.mkdtemp(prefix="store-") + "/trips"
    first = run(partial, 41)  # 40 catalogued bytes: only the newest pending month is admitted
    assert first[202511] == "loaded" and first[202510] == "over_budget"
    second = run(partial, 10**12)
    assert second[202511] == "present" and second[202510] == "loaded"
    whole = tempfile.mkdtemp(prefix="store-") + "/trips"
    run(whole, 10**12)
    a, b = spark.read.parquet(partial), spark.read.parquet(whole)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_refreshes_the_rollup(spark, small_dir):
    from taxilake.operators.rollup import tip_rollup
    from taxilake.plans.inputs import clean_trips_of
    from taxilake.plans.store import LANDING_ROOT, STORE_ROOT
    from taxilake.sources.trips import read_trip_layouts
    from taxilake.tables import read_table

    base = tempfile.mkdtemp(prefix="store-")
    store, rollup = f"{base}/trips", f"{base}/rollup"
    listing = ingest.store_listing(spark, store, read_table(spark, small_dir, "store_files"), STORE_ROOT)
    status = ingest.ingest_months(
        spark, read_trip_layouts(spark, small_dir), read_table(spark, small_dir, "landed_files"), listing, store,
        store_root=STORE_ROOT, landing_root=LANDING_ROOT, min_year=2025, year=2025, budget_bytes=10**12,
        rollup_path=rollup,
    )
    loaded = [r.source_month for r in status.collect() if r.status == "loaded"]
    expected = tip_rollup(clean_trips_of(spark, small_dir).where(F.col("source_month").isin(loaded)))
    got = spark.read.parquet(rollup).select(*expected.columns)
    assert got.count() == expected.count()
    joined = got.join(expected, ["source_month", "PULocationID", "DOLocationID", "payment_type", "RatecodeID", "trips"])
    assert joined.count() == expected.count()
