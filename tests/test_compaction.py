"""Compaction into a new folder: same rows, untouched input, in-band files byte-identical."""

from __future__ import annotations

import hashlib
import math
import os
import tempfile

from pyspark.sql import functions as F

from taxilake.operators.compaction import compact_dataset, compact_until_in_band, passes_table


def _files(folder):
    out = {}
    for dirpath, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet") and not n.startswith((".", "_")):
                p = os.path.join(dirpath, n)
                out[os.path.relpath(p, folder)] = (os.path.getsize(p), hashlib.sha256(open(p, "rb").read()).hexdigest())
    return out


def _assorted(spark, folder):
    rows = spark.range(0, 60000).select(
        (F.col("id") % 7 + 202501).cast("int").alias("source_month"),
        F.col("id"),
        (F.col("id") * 0.25).alias("tip_amount"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("maybe"),
    )
    rows.where("id < 30000").coalesce(1).write.parquet(folder)
    rows.where("id >= 30000 AND id < 40000").repartition(10).write.mode("append").parquet(folder)
    rows.where("id >= 40000").repartition(2).write.mode("append").parquet(folder)
    return rows


def test_compaction_keeps_rows_and_band(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, dst = f"{base}/in", f"{base}/out"
    rows = _assorted(spark, src)
    before = _files(src)
    sizes = sorted(s for s, _ in before.values())
    lo, hi = sizes[-3] - 1, sizes[-2] + 1  # the two middling files are in band
    result = compact_dataset(spark, src, dst, lo, hi)
    assert _files(src) == before
    out = spark.read.parquet(dst)
    assert out.exceptAll(rows).count() == 0 and rows.exceptAll(out).count() == 0
    after = _files(dst)
    in_band = {k: v for k, v in before.items() if lo <= v[0] <= hi}
    assert len(in_band) == 2 and all(after[k] == v for k, v in in_band.items())
    out_of_band = sum(s for s, _ in before.values() if not lo <= s <= hi)
    assert result.output_files == math.ceil(out_of_band / hi)
    assert len(after) == len(in_band) + result.output_files


def test_compaction_of_partitioned_store(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, dst = f"{base}/in", f"{base}/out"
    rows = spark.range(0, 20000).select((F.col("id") % 3 + 202510).cast("int").alias("source_month"), "id")
    rows.repartition(12).write.partitionBy("source_month").parquet(src)
    result = compact_dataset(spark, src, dst, 10**9, 2 * 10**9)
    out = spark.read.parquet(dst)
    assert out.exceptAll(rows.select("id", "source_month")).count() == 0
    assert rows.select("id", "source_month").exceptAll(out.select("id", "source_month")).count() == 0
    assert result.output_files == 3 and len(_files(dst)) == 3


def test_repeat_until_in_band_stops(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src = f"{base}/in"
    rows = _assorted(spark, src)
    results = compact_until_in_band(spark, src, f"{base}/passes", 10**9, 2 * 10**9)
    assert 1 <= len(results) <= 2
    report = passes_table(spark, results).orderBy("pass").collect()
    assert [r["pass"] for r in report] == list(range(1, len(results) + 1))
    assert report[0]["rewritten_files"] == len(_files(src)) and report[0]["output_files"] == len(_files(results[0].output_path))
    last = spark.read.parquet(results[-1].output_path)
    assert last.exceptAll(rows).count() == 0 and rows.exceptAll(last).count() == 0


def test_rows_without_a_month_are_kept(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    rows = spark.range(3000).select("id", F.when(F.col("id") % 2 == 0, F.lit(202501)).alias("source_month"))
    rows.repartition(5).write.partitionBy("source_month").parquet(f"{base}/in")
    compact_dataset(spark, f"{base}/in", f"{base}/out", 10**9, 2 * 10**9)
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == 3000 and out.where("source_month is null").count() == 1500


def test_dataset_within_the_band_is_copied(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    spark.range(3000).repartition(3).write.parquet(f"{base}/in")
    result = compact_dataset(spark, f"{base}/in", f"{base}/out", 1, 10**9)
    assert (result.kept_files, result.output_files) == (3, 0) and _files(f"{base}/out") == _files(f"{base}/in")


def test_a_stopped_run_leaves_no_output(spark, monkeypatch):
    from taxilake.operators import compaction

    def stop(*args):
        raise RuntimeError("stopped")

    base = tempfile.mkdtemp(prefix="compact-")
    _assorted(spark, f"{base}/in")
    monkeypatch.setattr(compaction, "copy_files", stop)
    try:
        compact_dataset(spark, f"{base}/in", f"{base}/out", 1, 10**4)
    except RuntimeError:
        pass
    assert not os.path.exists(f"{base}/out")


def test_partitioned_store_with_in_band_files(spark):
    base = tempfile.mkdtemp(prefix="compact-")
    src, dst = f"{base}/in", f"{base}/out"
    rows = spark.range(0, 40000).select(
        (F.col("id") % 2 + 202510).cast("int").alias("source_month"), "id", (F.col("id") * 0.5).alias("tip_amount")
    )
    rows.where("source_month = 202510").coalesce(1).write.partitionBy("source_month").parquet(src)
    rows.where("source_month = 202511").repartition(8).write.mode("append").partitionBy("source_month").parquet(src)
    before = _files(src)
    big = max(s for s, _ in before.values())
    result = compact_dataset(spark, src, dst, big - 1, big + 1)
    after = _files(dst)
    assert result.kept_files == 1 and result.output_files == math.ceil(result.rewritten_bytes / (big + 1))
    kept = [k for k, v in before.items() if v[0] == big]
    assert kept[0].startswith("source_month=202510/") and after[kept[0]] == before[kept[0]]
    out = spark.read.parquet(dst).select("id", "tip_amount", "source_month")
    expected = rows.select("id", "tip_amount", "source_month")
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0
    assert _files(src) == before
