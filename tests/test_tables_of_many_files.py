"""Jobs over tables that are folders of part files."""

from __future__ import annotations

import pytest

from taxilake.operators.profiling import preview
from taxilake.operators.store_compare import compare_stores
from taxilake.plans import sketches, streams, tips, trips
from taxilake.plans.inputs import clean_trips_of


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for table in ("trip_records", "trip_records_legacy", "zone_entries"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return root


def test_streams(spark, folder):
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(streams.stream_ingest_trips(spark, folder)) == rows(trips.clean_trips(spark, folder))
    assert rows(streams.stream_cleaning_audit(spark, folder)) == rows(trips.cleaning_audit(spark, folder))
    live = {r.Borough: r.avg_tip for r in streams.stream_avg_tip_by_borough(spark, folder).collect()}
    assert live == {r.Borough: pytest.approx(r.avg_tip, nan_ok=True) for r in tips.avg_tip_by_borough(spark, folder).collect()}


def test_preview_reads_one_file(spark, folder):
    first = preview(spark.read.parquet(f"{folder}/trip_records.parquet"))
    assert first.count() == 5 and len(first.inputFiles()) == 1


def test_sample_does_not_depend_on_the_folder(spark, small_dir, tmp_path):
    import shutil

    for table in ("trip_records", "trip_records_legacy"):
        shutil.copy(f"{small_dir}/{table}.parquet", tmp_path)
    rows = lambda where: sorted(map(str, sketches.sample_trips_by_month(spark, where, 0.1).collect()))
    assert rows(str(tmp_path)) == rows(small_dir) != []


def test_compare_stores(spark, small_dir):
    store = clean_trips_of(spark, small_dir)
    assert compare_stores(store, store).where("only_old != 0 or only_new != 0 or old_rows != new_rows").count() == 0
    rows = spark.createDataFrame([(1, 0.0), (1, 0.0), (1, None), (2, 5.0)], "source_month int, x double")
    other = spark.createDataFrame([(1, -0.0), (1, None), (1, None), (3, 5.0)], "source_month int, x double")
    assert sorted(map(tuple, compare_stores(rows, other).collect())) == [(1, 3, 3, 1, 1), (2, 1, 0, 1, 0), (3, 0, 1, 0, 1)]
