"""Rebalancing plans against a sequential brute force; the global index against enumerate()."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from taxilake.operators.ordering import global_index
from taxilake.operators.rebalance import pairwise_plan


def _sequential(files, lo, hi):
    out, pending = [], None
    for path, size in sorted(files):
        if lo <= size <= hi:
            out.append(("copy", [path], size))
        elif size > hi:
            out += [("split", [path], size // 2), ("split", [path], size - size // 2)]
        elif pending is None:
            pending = (path, size)
        else:
            total = pending[1] + size
            if total <= hi:
                out.append(("merge", [pending[0], path], total))
            else:
                out += [("merge_split", [pending[0], path], total // 2), ("merge_split", [pending[0], path], total - total // 2)]
            pending = None
    if pending is not None:
        out.append(("leftover", [pending[0]], pending[1]))
    return [(i, f"part_{i:04d}.parquet", a, p, b) for i, (a, p, b) in enumerate(out)]


def test_pairwise_plan_matches_sequential_pass(spark):
    rng = random.Random(5)
    for trial in range(3):
        files = [(f"/d/source_month=2025{m:02d}/f{i:03d}.parquet", rng.choice([0, 3, 9, 12, 15, 20, 31, 45])) for m in (1, 2) for i in range(rng.randint(3, 9))]
        df = spark.createDataFrame(files, "path string, bytes bigint").repartition(3)
        got = [tuple(r) for r in pairwise_plan(df, 10, 20).orderBy("output_no").collect()]
        assert [(a, b, c, list(d), e) for a, b, c, d, e in got] == _sequential(files, 10, 20)


def test_global_index_is_gap_free_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(7)
    rows = global_index(df, [F.col("k")], "i").orderBy("i").collect()
    assert [r.i for r in rows] == list(range(5000))
    assert [r.k for r in rows] == sorted(r.k for r in rows)
