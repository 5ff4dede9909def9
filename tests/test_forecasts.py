"""Predicted tips and percentiles from stored summaries against exact figures."""

from __future__ import annotations

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from taxilake.operators import tip_summaries
from taxilake.plans import codes, forecasts
from taxilake.plans.inputs import clean_trips_of, zones_of
from tests.conftest import assert_same_rows, data_root, duck

FOLDER = "sf0.01"


def test_tips_are_predicted_better_than_by_their_mean(spark):
    data_dir = os.path.join(data_root(), FOLDER)
    trips = clean_trips_of(spark, data_dir)
    newest = trips.agg(F.max("source_month")).first()[0]
    finite = lambda r: all(math.isfinite(x) for x in (r.trip_distance, r.tip_amount, r.total_amount))
    older = [r.tip_amount for r in trips.where(F.col("source_month") < newest).collect() if math.isfinite(r.tip_amount)]
    mean = sum(older) / len(older)
    found = forecasts.predict_tips(spark, data_dir).collect()
    assert_same_rows([r[:-1] for r in found], [tuple(r) for r in trips.where(F.col("source_month") == newest).collect()])
    judged = [r for r in found if finite(r)]
    assert sum(abs(r.tip_amount - r.predicted_tip) for r in judged) <= 0.7 * sum(abs(r.tip_amount - mean) for r in judged)


def test_rolling_percentiles(spark, tmp_path):
    data_dir = os.path.join(data_root(), FOLDER)
    trips, zones = clean_trips_of(spark, data_dir), zones_of(spark, data_dir)
    borough = {r.LocationID: r.Borough for r in zones.collect()}
    tips = defaultdict(list)
    number = lambda month: month // 100 * 12 + month % 100
    for r in trips.select("DOLocationID", "source_month", "tip_amount").collect():
        tips[borough.get(r.DOLocationID), r.source_month].append(r.tip_amount)
    path = f"{tmp_path}/summaries"
    tip_summaries.store_tip_summaries(trips, path)
    before = sorted(os.listdir(f"{path}/source_month=202501"))
    tip_summaries.store_tip_summaries(trips.where("source_month = 202502"), path)
    assert before == sorted(os.listdir(f"{path}/source_month=202501"))  # a renewed month leaves the others alone
    found = tip_summaries.rolling_tip_percentiles(spark, path, zones).collect()
    assert {(r.Borough, r.source_month) for r in found} == set(tips)
    for r in found:
        span = [t for (b, m), own in tips.items() if b == r.Borough and 0 <= number(r.source_month) - number(m) < 12 for t in own]
        assert r.trips == len(span)
        for q, v in ((0.5, r.median_tip), (0.9, r.p90_tip)):
            assert v in span
            assert sum(t < v for t in span) <= (q + 0.01) * len(span) and sum(t > v for t in span) <= (1.01 - q) * len(span)


def test_code_usage(spark, tmp_path):
    data_dir = os.path.join(data_root(), FOLDER)
    labels = duck(data_dir).execute("SELECT DISTINCT code_set, code, label FROM code_entries").fetchall()
    paths = {}
    for code_set in ("payment_type", "RatecodeID"):
        paths[code_set] = f"{tmp_path}/{code_set}"
        entries = F.map_from_entries(F.collect_list(F.struct("code", "label")))
        own = spark.createDataFrame([r[1:] for r in labels if r[0] == code_set], "code string, label string")
        own.agg(F.to_json(entries)).write.text(paths[code_set])
    assert_same_rows(codes.code_usage(spark, data_dir, paths).collect(), duck(data_dir).execute(codes.CODE_USAGE_SQL).fetchall())
