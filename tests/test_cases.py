"""Hand-computed cases run through the full jobs on a small data folder built by the test."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from taxilake.operators.cleaning import LayoutError, conform_layout
from taxilake.plans import profiling, tips, trips, zones

CURRENT = ("source_file string, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
           "passenger_count double, trip_distance double, RatecodeID double, PULocationID bigint, DOLocationID bigint, "
           "payment_type bigint, tip_amount double, total_amount double, congestion_surcharge double")
LEGACY = ("source_file string, VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "passenger_count bigint, trip_distance double, RatecodeID bigint, PULocationID double, DOLocationID double, "
          "payment_type double, tip_amount double, total_amount double")
T0 = dt.datetime(2025, 3, 4, 12, 0)


# Trips made up for the test: one valid trip per call, with the given changes.
def trip(do, tip, **change):
    row = dict(source_file="yellow_tripdata_2025-03.parquet", VendorID=2, tpep_pickup_datetime=T0,
               tpep_dropoff_datetime=T0 + dt.timedelta(minutes=12), passenger_count=1.0, trip_distance=2.0,
               RatecodeID=1.0, PULocationID=10, DOLocationID=do, payment_type=1, tip_amount=tip, total_amount=20.0,
               congestion_surcharge=2.5)
    row.update(change)
    return tuple(row.values())


def legacy(do, tip, **change):
    row = dict(source_file="yellow_tripdata_2023-02.parquet", VendorID=1, tpep_pickup_datetime=T0,
               tpep_dropoff_datetime=T0 + dt.timedelta(minutes=12), passenger_count=1, trip_distance=2.0, RatecodeID=1,
               PULocationID=10.0, DOLocationID=do, payment_type=1.0, tip_amount=tip, total_amount=20.0)
    row.update(change)
    return tuple(row.values())


# Zone lookup entries made up for the test: a header entry, ids with boroughs, '007' overriding 7.
ZONES = [(0, "LocationID", "Borough", "Zone"), (1, "1", "EWR", "Newark"), (2, "2", "Queens", "A"), (3, "3", "Bronx", "B"),
         (4, "4", "Manhattan", "C"), (5, "7", "Bronx", "old"), (6, "264", "Unknown", "NV"), (7, "265", "N/A", "Outside"),
         (8, "007", "Queens", "D"), (9, "12a", "Queens", "bad"), (10, "99999999999", "Queens", "too big")]


def write_folder(spark, current, legacy_rows=(), zone_rows=ZONES):
    folder = tempfile.mkdtemp(prefix="cases-")
    spark.createDataFrame(list(current), CURRENT).coalesce(1).write.parquet(f"{folder}/trip_records.parquet")
    spark.createDataFrame(list(legacy_rows), LEGACY).coalesce(1).write.parquet(f"{folder}/trip_records_legacy.parquet")
    spark.createDataFrame(zone_rows, "entry_no bigint, entry_key string, borough string, zone string").coalesce(1).write.parquet(
        f"{folder}/zone_entries.parquet")
    return folder


@pytest.fixture(scope="module")
def tip_folder(spark):
    rows = [trip(1, 10.0), trip(1, 20.0), trip(2, 2.0), trip(2, 4.0), trip(7, 9.0), trip(4, 3.0), trip(4, -1.0),
            trip(264, 0.5), trip(265, 7.0), trip(0, 2.0), trip(999, 6.0)]
    return write_folder(spark, rows)


def test_borough_means_weight_trips(spark, tip_folder):
    got = [tuple(r) for r in tips.avg_tip_by_borough(spark, tip_folder).collect()]
    assert got == [("EWR", 15.0), ("N/A", 7.0), ("Queens", 5.0), (None, 4.0), ("Manhattan", 1.0), ("Unknown", 0.5)]


def test_location_means(spark, tip_folder):
    got = {r.DOLocationID: r.avg_tip for r in tips.avg_tip_by_location(spark, tip_folder).collect()}
    assert got == {1: 15.0, 2: 3.0, 7: 9.0, 4: 1.0, 264: 0.5, 265: 7.0, 0: 2.0, 999: 6.0}


def test_zone_dimension_rules(spark, tip_folder):
    got = {r.LocationID: (r.Borough, r.Zone) for r in zones.zone_dimension(spark, tip_folder).collect()}
    assert got[7] == ("Queens", "D")
    assert set(got) == {1, 2, 3, 4, 7, 264, 265}
    reasons = {r.entry_key: r.reason for r in zones.invalid_zone_keys(spark, tip_folder).collect()}
    assert reasons == {"LocationID": "not_digits", "12a": "not_digits", "99999999999": "out_of_range", "7": "superseded"}


def test_cleaning_cases(spark):
    current = [
        trip(5, 1.0), trip(5, 1.0),
        trip(5, 1.0, passenger_count=None),
        trip(5, 1.0, trip_distance=float("nan")),
        trip(5, -1.0), trip(5, float("inf")),
        trip(5, 1.0, congestion_surcharge=None),
        trip(3000000000, 1.0),
    ]
    legacy_rows = [legacy(2.9, 1.0), legacy(float("nan"), 1.0)]
    folder = write_folder(spark, current, legacy_rows)
    clean = trips.clean_trips(spark, folder).collect()
    assert len(clean) == 6
    tips_kept = sorted(r.tip_amount for r in clean if r.source_month == 202503)
    assert tips_kept[0] == -1.0 and math.isinf(tips_kept[-1])
    assert [r.DOLocationID for r in clean if r.source_month == 202302] == [2]
    audit = {r.source_month: (r.rows_read, r.rows_kept, r.rows_dropped) for r in trips.cleaning_audit(spark, folder).collect()}
    assert audit == {202503: (8, 5, 3), 202302: (2, 1, 1)}
    missing = {(r.source_file[-15:-8], r.missing_column): r.rows for r in trips.incomplete_trip_rows(spark, folder).collect()}
    assert missing == {("2025-03", "passenger_count"): 1, ("2025-03", "trip_distance"): 1,
                       ("2025-03", "DOLocationID"): 1, ("2023-02", "DOLocationID"): 1}


def test_layout_without_a_trip_column_is_rejected(spark):
    raw = spark.createDataFrame([trip(5, 1.0)], CURRENT).drop("DOLocationID")
    with pytest.raises(LayoutError):
        conform_layout(raw)


def test_inspect_dataset_requires_ten_columns(spark):
    folder = write_folder(spark, [trip(5, 1.0)])
    spark.read.parquet(f"{folder}/trip_records.parquet").drop("tip_amount").write.parquet(f"{folder}/short/trip_records.parquet")
    with pytest.raises(LayoutError):
        profiling.inspect_dataset(spark, f"{folder}/short", "current", show=False)


def test_landed_files_grouped_by_schema(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from taxilake.operators.cleaning import clean_trips
    from taxilake.sources.trips import read_landed_files

    folder = tempfile.mkdtemp(prefix="landing-")

    def write(month, pc_type, pcs):
        n = len(pcs)
        table = pa.table({
            "VendorID": pa.array([1] * n, pa.int64()),
            "tpep_pickup_datetime": pa.array([T0] * n, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([T0] * n, pa.timestamp("us")),
            "passenger_count": pa.array(pcs, pc_type),
            "trip_distance": pa.array([1.0] * n), "RatecodeID": pa.array([1.0] * n),
            "PULocationID": pa.array([1] * n, pa.int32()), "DOLocationID": pa.array([2] * n, pa.int32()),
            "payment_type": pa.array([1] * n, pa.int64()), "tip_amount": pa.array([1.5] * n),
            "total_amount": pa.array([9.0] * n),
        })
        path = f"{folder}/yellow_tripdata_{month}.parquet"
        pq.write_table(table, path)
        return path

    paths = [write("2025-10", pa.float64(), [1.0, None]), write("2025-11", pa.int64(), [2, 3, 1]),
             write("2025-12", pa.float64(), [1.0])]
    frames, unreadable = read_landed_files(spark, paths)
    assert len(frames) == 2 and unreadable == []
    counts = {r.source_month: r["count"] for r in clean_trips(frames).groupBy("source_month").count().collect()}
    assert counts == {202510: 1, 202511: 3, 202512: 1}
