"""Label joins give the same rows whether Spark broadcasts the lookup or shuffles both sides."""

from __future__ import annotations

import pytest

from taxilake.plans import codes, sketches


@pytest.fixture
def no_broadcast(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_code_labels(spark, small_dir, no_broadcast, request):
    shuffled = sorted(map(str, codes.label_trip_codes(spark, small_dir).collect()))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == sorted(map(str, codes.label_trip_codes(spark, small_dir).collect()))


def test_median(spark, small_dir, no_broadcast):
    shuffled = {r.Borough: r.trips for r in sketches.approx_median_tip_by_borough(spark, small_dir).collect()}
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert shuffled == {r.Borough: r.trips for r in sketches.approx_median_tip_by_borough(spark, small_dir).collect()}
