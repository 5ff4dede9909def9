"""Streaming jobs: files arriving over several runs are processed exactly once across restarts."""

from __future__ import annotations

import os
import tempfile

from taxilake.operators.cleaning import cleaning_audit, clean_trips
from taxilake.operators.dimensions import zone_dimension
from taxilake.streaming import trips as streaming
from taxilake.tables import read_table


def _land_in_parts(spark, data_dir, landing, parts=3):
    """Write each layout into the landing folder as ``parts`` files, one file per call of ``land``."""
    raws = {t: read_table(spark, data_dir, t) for t in ("trip_records", "trip_records_legacy")}
    chunks = {t: df.randomSplit([1.0] * parts, seed=3) for t, df in raws.items()}

    def land(i):
        for t, pieces in chunks.items():
            tmp = tempfile.mkdtemp(prefix="stage-")
            pieces[i].coalesce(1).write.mode("overwrite").parquet(tmp + "/p")
            name = [n for n in os.listdir(tmp + "/p") if n.endswith(".parquet")][0]
            os.replace(f"{tmp}/p/{name}", f"{landing}/{t}-part{i}.parquet")

    layouts = [
        streaming.LayoutStream(landing, "trip_records-part*.parquet", raws["trip_records"].schema),
        streaming.LayoutStream(landing, "trip_records_legacy-part*.parquet", raws["trip_records_legacy"].schema),
    ]
    return raws, land, layouts


def test_ingest_resumes_without_loss_or_repeat(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    raws, land, layouts = _land_in_parts(spark, small_dir, landing)
    expected = clean_trips(list(raws.values()))
    for i in range(3):
        land(i)
        streaming.start_ingest(
            streaming.read_layout_streams(spark, layouts), f"{work}/store", f"{work}/dropped", f"{work}/ckpt"
        )
    # A run with nothing new changes nothing.
    streaming.start_ingest(streaming.read_layout_streams(spark, layouts), f"{work}/store", f"{work}/dropped", f"{work}/ckpt")
    store = spark.read.parquet(f"{work}/store").select(*expected.columns)
    assert store.exceptAll(expected).count() == 0 and expected.exceptAll(store).count() == 0
    dropped = {r.source_month: r.rows_dropped for r in spark.read.parquet(f"{work}/dropped").collect()}
    audit = {r.source_month: r.rows_dropped for r in cleaning_audit(list(raws.values())).collect() if r.rows_dropped}
    assert dropped == audit


def test_running_reports_after_restarts(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    raws, land, layouts = _land_in_parts(spark, small_dir, landing)
    zones = zone_dimension(read_table(spark, small_dir, "zone_entries"))
    for i in range(3):
        land(i)
        streaming.start_avg_tip_by_borough(streaming.read_layout_streams(spark, layouts), zones, f"{work}/tip", f"{work}/ck1")
        streaming.start_cleaning_audit(streaming.read_layout_streams(spark, layouts), f"{work}/audit", f"{work}/ck2")
    got = sorted(tuple(r) for r in streaming.read_cleaning_audit(spark, f"{work}/audit").collect())
    assert got == sorted(tuple(r) for r in cleaning_audit(list(raws.values())).collect())
    ct = clean_trips(list(raws.values()))
    trips = ct.join(zones, zones.LocationID == ct.DOLocationID, "left")
    exact = {r.Borough: r["avg(tip_amount)"] for r in trips.groupBy("Borough").avg("tip_amount").collect()}
    running = {r.Borough: r.avg_tip for r in streaming.read_avg_tip_by_borough(spark, f"{work}/tip").collect()}
    assert running.keys() == exact.keys()
    assert all(abs(running[k] - exact[k]) < 1e-9 for k in exact)
