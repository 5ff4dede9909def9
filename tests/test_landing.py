"""Landing folders kept in step with the store, file footers, and versions of a store, on small invented trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxilake.operators.landing import load_landed_months, sync_landed_months
from taxilake.operators.versions import VersionedStore
from taxilake.schema import CLEAN_TRIP_SCHEMA
from taxilake.sources.footers import read_footers


def trips(spark, month, tips):
    at = dt.datetime(month // 100, month % 100, 1)
    return spark.createDataFrame([(month, at, at, 1.0, 1.0, 1.0, 1, 2, 1, float(t), 10.0 + t) for t in tips], CLEAN_TRIP_SCHEMA)


def land(spark, folder, month, tips, drop=()):
    """Write a monthly file as it lands; a file of that name is replaced."""
    staged = f"{folder}/../staged-{month}-{len(os.listdir(folder.parent))}"
    trips(spark, month, tips).drop("source_month", *drop).coalesce(1).write.parquet(staged)
    part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
    os.replace(f"{staged}/{part}", f"{folder}/yellow_tripdata_{month // 100}-{month % 100:02d}.parquet")


@pytest.fixture
def folders(tmp_path):
    for name in ("one", "two"):
        (tmp_path / name).mkdir()
    return [tmp_path / "one", tmp_path / "two"]


def tips_of(store):
    return sorted((r.source_month, r.tip_amount) for r in store.select("source_month", "tip_amount").collect())


def test_load_and_sync(spark, folders, tmp_path):
    one, two = folders
    land(spark, one, 199912, [1, 2])
    land(spark, two, 199912, [3])  # two files of one month count together
    land(spark, one, 202001, [])
    land(spark, one, 202002, [5], drop=["DOLocationID"])
    (one / "yellow_tripdata_2020-03.parquet").write_text("not a Parquet file at all")
    (one / "green_tripdata_2020-04.parquet").write_text("another feed")
    paths, store = [str(f) for f in folders], f"{tmp_path}/store"
    loaded = [tuple(r) for r in load_landed_months(spark, paths, store).collect()]
    assert loaded == [(199912, "loaded", 3, 3, 0), (202001, "empty", 0, 0, 0), (202002, "rejected", None, None, None), (202003, "rejected", None, None, None)]
    assert [r.status for r in load_landed_months(spark, paths, store).collect()] == ["present", "empty", "rejected", "rejected"]

    store, ledger = f"{tmp_path}/synced", f"{tmp_path}/ledger"
    land(spark, one, 202002, [5, 5])
    sync = lambda: [tuple(r) for r in sync_landed_months(spark, paths, store, ledger).collect()]
    assert sync() == [(199912, "added", 0, 3), (202001, "added", 0, 0), (202002, "added", 0, 2), (202003, "rejected", 0, 0)]
    untouched = {f: os.stat(f"{store}/source_month=199912/{f}").st_mtime_ns for f in os.listdir(f"{store}/source_month=199912")}
    land(spark, one, 202001, [7])
    land(spark, one, 202002, [])
    assert sync() == [(199912, "unchanged", 3, 3), (202001, "replaced", 0, 1), (202002, "replaced", 2, 0), (202003, "rejected", 0, 0)]
    assert tips_of(spark.read.parquet(store)) == [(199912, 1), (199912, 2), (199912, 3), (202001, 7)]
    assert untouched == {f: os.stat(f"{store}/source_month=199912/{f}").st_mtime_ns for f in os.listdir(f"{store}/source_month=199912")}
    assert {action for _, action, *_ in sync()} == {"unchanged", "rejected"}


def test_footers(spark, tmp_path):
    spark.range(1000).coalesce(1).write.option("parquet.block.size", 1).option("parquet.page.size.row.check.min", 1).parquet(f"{tmp_path}/a")
    spark.range(0).coalesce(1).write.parquet(f"{tmp_path}/b")
    (tmp_path / "c.parquet").write_bytes(b"PAR1" + b"x" * 20 + b"\x10\x00\x00\x00PAR1")
    (tmp_path / "d.parquet").write_bytes(b"")
    files = [f"file:{p}" for p in sorted(tmp_path.glob("**/*.parquet"), key=lambda p: (p.is_dir(), p)) if p.is_file()]
    found = {r.path[5:].removeprefix(str(tmp_path))[1]: r for r in read_footers(spark.createDataFrame([(f,) for f in files], "path string")).collect()}
    assert [found[k].rows for k in "abcd"] == [1000, 0, None, None]
    assert found["a"].row_groups >= 1 and found["b"].row_groups == 0 and found["a"].layout == found["b"].layout


def test_versions(spark, tmp_path):
    store = VersionedStore(spark, f"{tmp_path}/store")
    assert store.current() == 0 and store.read().count() == 0
    assert store.add(trips(spark, 202001, range(6)).repartition(3)) == 1
    assert store.add(trips(spark, 202001, [9]).union(trips(spark, 202002, [1]))) == 2
    broken = trips(spark, 202003, [1]).withColumn("tip_amount", F.raise_error(F.lit("storage lost")).cast("double"))
    with pytest.raises(Exception, match="storage lost"):
        store.add(broken)
    assert store.current() == 2
    assert store.remove_months([202002]) == 3
    assert store.compact() == 4
    assert store.restore(2) == 5
    first = [(202001, t) for t in range(6)]
    wanted = [first, first + [(202001, 9), (202002, 1)], first + [(202001, 9)], first + [(202001, 9)], first + [(202001, 9), (202002, 1)]]
    assert [tips_of(store.read(n)) for n in range(1, 6)] == wanted
    assert len(store.read(4).inputFiles()) == 1 < len(store.read(3).inputFiles())
