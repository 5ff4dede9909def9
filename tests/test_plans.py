"""Physical plans: pruned scans, pushed filters, broadcast lookups, aggregation before labels, no Python."""

from __future__ import annotations

import re

import pytest

from taxilake.plans import codes, sketches, tips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


@pytest.mark.parametrize(
    "job", [tips.avg_tip_by_borough, tips.avg_tip_by_zone, tips.avg_tip_by_location, tips.trip_counts_by_zone,
            sketches.tip_regression, codes.unlabelled_codes]
)
def test_reports_stay_in_the_jvm_and_prune(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for schema in _read_schemas(plan):
        # Columns outside the ten trip columns are never read by a report.
        for unused in ("fare_amount", "VendorID", "congestion_surcharge", "store_and_fwd_flag", "ehail_fee"):
            assert unused not in schema
    assert "IsNotNull(DOLocationID)" in plan


def test_flagship_labels_after_aggregating(spark, small_dir):
    plan = _plan(tips.avg_tip_by_borough(spark, small_dir))
    # The trip scan feeds a partial aggregate by drop-off id; the join sees only aggregated rows.
    assert re.search(r"HashAggregate\(keys=\[DOLocationID#\d+\], functions=\[partial_count", plan)
    assert "source_file" not in "".join(_read_schemas(plan))


def test_code_labels_are_broadcast(spark, small_dir):
    plan = _plan(codes.label_trip_codes(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan
