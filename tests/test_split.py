"""Row halving by position, against a brute-force ranking."""

from __future__ import annotations

import pandas as pd
import pyarrow.parquet as pq
import pytest

from taxilake.operators.split import split_in_two
from taxilake.plans import store


def _brute(path: str, name: str):
    t = pq.read_table(path, columns=["source_file"]).to_pandas()
    t["position"] = range(len(t))
    t["rank"] = t.groupby("source_file").cumcount()
    t["n"] = t.groupby("source_file")["position"].transform("size")
    t["half"] = (t["rank"] >= t["n"] // 2).astype(int)
    return sorted((name, int(p), s, int(h)) for p, s, h in zip(t.position, t.source_file, t.half))


@pytest.mark.parametrize("block_rows", [7, 1000, None])
def test_split_rows_matches_brute_force(spark, data_dir, block_rows):
    got = sorted(tuple(r) for r in store.split_rows(spark, data_dir, block_rows).collect())
    assert got == _brute(f"{data_dir}/trip_records.parquet", "trip_records.parquet")


def test_five_rows_split_two_three(spark):
    rows = spark.createDataFrame([("f", p * 3, "a") for p in range(5)], "file_name string, position bigint, source_file string")
    halves = sorted((r.position, r.half) for r in split_in_two(rows, ["file_name", "source_file"], "position", 2).collect())
    assert [h for _, h in halves] == [0, 0, 1, 1, 1]


def test_rows_are_not_shuffled(spark, small_dir):
    """Also where the trips are larger than what Spark broadcasts."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60000")
    try:
        plan = store.split_rows(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rows_without_a_group_are_halved_too(spark):
    rows = spark.createDataFrame([(None, p) for p in range(4)] + [("a", 9)], "name string, position bigint")
    halves = sorted((r.position, r.half) for r in split_in_two(rows, ["name"], "position").collect())
    assert halves == [(0, 0), (1, 0), (2, 1), (3, 1), (9, 1)]
