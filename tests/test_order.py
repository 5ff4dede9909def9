"""Row order of the ranked reports (the DuckDB comparison ignores order)."""

from __future__ import annotations

from taxilake.plans import scaling, store, tips


def _desc_then_key(rows, measure, key):
    def k(r):
        return (-r[measure], (r[key] is None, r[key] if r[key] is not None else 0))
    return [tuple(r) for r in rows] == [tuple(r) for r in sorted(rows, key=k)]


def test_borough_reports_ordered(spark, data_dir):
    rows = tips.avg_tip_by_borough(spark, data_dir).collect()
    assert _desc_then_key(rows, "avg_tip", "Borough")
    assert _desc_then_key(tips.avg_tip_by_pickup_borough(spark, data_dir).collect(), "avg_tip", "Borough")


def test_zone_reports_ordered(spark, data_dir):
    assert _desc_then_key(tips.avg_tip_by_zone(spark, data_dir).collect(), "avg_tip", "DOLocationID")
    assert _desc_then_key(tips.trip_counts_by_zone(spark, data_dir).collect(), "trips", "DOLocationID")
    top = tips.top_dropoff_zones_by_tip(spark, data_dir, k=10).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r.DOLocationID for r in top] == [r.DOLocationID for r in tips.avg_tip_by_zone(spark, data_dir).collect()[:10]]


def test_months_and_paths_ordered(spark, data_dir):
    months = [r.source_month for r in tips.avg_tip_by_month(spark, data_dir).collect()]
    assert months == sorted(months)
    paths = [r.path for r in store.list_parquet_files(spark, data_dir).collect()]
    assert paths == sorted(paths)
    pending = [r.source_month for r in store.pending_months(spark, data_dir).collect()]
    assert pending == sorted(pending, reverse=True)
    summary = [(r.experiment, r.resource_count) for r in scaling.scaling_summary(spark, data_dir).collect()]
    assert summary == sorted(summary)
