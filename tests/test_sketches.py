"""Approximate, sampled and fitted reports checked against exact computations on the same data."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from taxilake.plans import profiling, sketches
from taxilake.plans.trips import CLEAN_TRIPS_SQL
from tests.conftest import assert_same_rows, duck


def _clean(data_dir):
    return duck(data_dir).execute(CLEAN_TRIPS_SQL).df()


def test_tip_regression_matches_closed_form_sql(spark, data_dir):
    got = sketches.tip_regression(spark, data_dir).collect()
    expected = duck(data_dir).execute(sketches.TIP_REGRESSION_SQL).fetchall()
    assert_same_rows(got, expected)


def test_tip_regression_matches_numpy_lstsq(spark, data_dir):
    df = _clean(data_dir)
    card = df[(df.payment_type == 1) & np.isfinite(df.trip_distance) & np.isfinite(df.tip_amount) & np.isfinite(df.total_amount)]
    x = np.column_stack([np.ones(len(card)), card.trip_distance, card.total_amount - card.tip_amount])
    coef, *_ = np.linalg.lstsq(x, card.tip_amount.to_numpy(), rcond=None)
    got = {r.term: r.value for r in sketches.tip_regression(spark, data_dir).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
    assert got["trip_distance"] == pytest.approx(coef[1], rel=1e-6, abs=1e-9)
    assert got["base_amount"] == pytest.approx(coef[2], rel=1e-6, abs=1e-9)


def test_approx_median_within_one_percent_of_rank(spark, data_dir):
    con = duck(data_dir)
    rows = sketches.approx_median_tip_by_borough(spark, data_dir).collect()
    zones = con.execute(sketches.ZONE_PAIRS_EXACT_SQL.split("SELECT z.Borough")[0] + "SELECT * FROM zones").df()
    clean = _clean(data_dir).merge(zones, how="left", left_on="DOLocationID", right_on="LocationID")
    assert {r.Borough for r in rows} == set(clean.Borough.where(clean.Borough.notna(), None).unique())
    for r in rows:
        tips = clean.tip_amount[clean.Borough.isna()] if r.Borough is None else clean.tip_amount[clean.Borough == r.Borough]
        assert r.trips == len(tips)
        assert (tips < r.median_tip).sum() <= 0.51 * len(tips)
        assert (tips > r.median_tip).sum() <= 0.51 * len(tips)


def test_approx_distinct_pairs_within_five_percent(spark, data_dir):
    exact = {r[0]: (r[1], r[2]) for r in duck(data_dir).execute(sketches.ZONE_PAIRS_EXACT_SQL).fetchall()}
    got = sketches.approx_distinct_zone_pairs(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        trips, pairs = exact[r.pickup_borough]
        assert r.trips == trips
        assert abs(r.zone_pairs - pairs) <= 0.05 * pairs


def test_heavy_dropoff_zones(spark, data_dir):
    got = sketches.approx_heavy_dropoff_zones(spark, data_dir).collect()
    expected = duck(data_dir).execute(sketches.APPROX_HEAVY_DROPOFF_ZONES_SQL).fetchall()
    assert_same_rows(got, expected)


def test_sample_is_repeatable_sub_multiset_within_bounds(spark, data_dir):
    f = 0.05
    a = sketches.sample_trips_by_month(spark, data_dir, fraction=f, seed=7)
    b = sketches.sample_trips_by_month(spark, data_dir, fraction=f, seed=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    clean = sketches.clean_trips_of(spark, data_dir)
    assert a.exceptAll(clean).count() == 0
    n = {r.source_month: r["count"] for r in clean.groupBy("source_month").count().collect()}
    k = {r.source_month: r["count"] for r in a.groupBy("source_month").count().collect()}
    for month, size in n.items():
        drawn = k.get(month, 0)
        assert abs(drawn - size * f) <= 4 * math.sqrt(size * f * (1 - f)) + 1, (month, drawn, size)


def _brute_profile(pdf: pd.DataFrame, columns):
    out = []
    for pos, c in enumerate(columns, start=1):
        s = pdf[c]
        present = s.notna() & ~(s.apply(lambda v: isinstance(v, float) and math.isnan(v)))
        out.append((pos, c, len(pdf), int(present.sum())))
    return out


def test_profile_columns_counts(spark, data_dir):
    pdf = pd.read_parquet(f"{data_dir}/trip_records.parquet")
    got = [(r.position, r.column_name, r.rows, r.present) for r in profiling.profile_columns(spark, data_dir).collect()]
    assert sorted(got) == _brute_profile(pdf, list(pdf.columns))
    types = {r.column_name: r.data_type for r in profiling.profile_columns(spark, data_dir).collect()}
    assert types["tpep_pickup_datetime"] == "TIMESTAMP_NTZ"
    assert types["DOLocationID"] == "BIGINT"
    assert types["tip_amount"] == "DOUBLE"


@pytest.mark.parametrize("layout,table", [("current", "trip_records"), ("legacy", "trip_records_legacy")])
def test_inspect_dataset_stages(spark, data_dir, layout, table):
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    rows = profiling.inspect_dataset(spark, data_dir, layout, show=False).collect()
    raw = sorted((r.position, r.column_name, r.rows, r.present) for r in rows if r.stage == "raw")
    projected = sorted((r.position, r.column_name, r.rows, r.present) for r in rows if r.stage == "projected")
    assert raw == _brute_profile(pdf, list(pdf.columns))
    ten = ["tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
           "PULocationID", "DOLocationID", "payment_type", "tip_amount", "total_amount"]
    assert projected == _brute_profile(pdf, ten)
