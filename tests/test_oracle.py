"""Each report against its DuckDB statement over the same tables (sf0.01 and the odd-rows copy)."""

from __future__ import annotations

import pytest

from taxilake.plans import codes, profiling, scaling, store, tips, trips, zones
from tests.conftest import assert_same_rows, duck

CASES = {
    "clean_trips": (trips.clean_trips, trips.CLEAN_TRIPS_SQL),
    "cleaning_audit": (trips.cleaning_audit, trips.CLEANING_AUDIT_SQL),
    "incomplete_trip_rows": (trips.incomplete_trip_rows, trips.INCOMPLETE_TRIP_ROWS_SQL),
    "late_trip_rows": (trips.late_trip_rows, trips.LATE_TRIP_ROWS_SQL),
    "duplicate_trip_rows": (trips.duplicate_trip_rows, trips.DUPLICATE_TRIP_ROWS_SQL),
    "zone_dimension": (zones.zone_dimension, zones.ZONE_DIMENSION_SQL),
    "invalid_zone_keys": (zones.invalid_zone_keys, zones.INVALID_ZONE_KEYS_SQL),
    "zones_per_borough": (zones.zones_per_borough, zones.ZONES_PER_BOROUGH_SQL),
    "code_dimension": (zones.code_dimension, zones.CODE_DIMENSION_SQL),
    "avg_tip_by_location": (tips.avg_tip_by_location, tips.AVG_TIP_BY_LOCATION_SQL),
    "avg_tip_by_pickup_location": (tips.avg_tip_by_pickup_location, tips.AVG_TIP_BY_PICKUP_LOCATION_SQL),
    "avg_tip_by_zone": (tips.avg_tip_by_zone, tips.AVG_TIP_BY_ZONE_SQL),
    "avg_tip_by_borough": (tips.avg_tip_by_borough, tips.AVG_TIP_BY_BOROUGH_SQL),
    "avg_tip_by_pickup_borough": (tips.avg_tip_by_pickup_borough, tips.AVG_TIP_BY_PICKUP_BOROUGH_SQL),
    "avg_tip_by_borough_pair": (tips.avg_tip_by_borough_pair, tips.AVG_TIP_BY_BOROUGH_PAIR_SQL),
    "avg_tip_by_month": (tips.avg_tip_by_month, tips.AVG_TIP_BY_MONTH_SQL),
    "avg_tip_by_borough_and_month": (tips.avg_tip_by_borough_and_month, tips.AVG_TIP_BY_BOROUGH_AND_MONTH_SQL),
    "avg_tip_by_location_and_month": (tips.avg_tip_by_location_and_month, tips.AVG_TIP_BY_LOCATION_AND_MONTH_SQL),
    "trip_counts_by_zone": (tips.trip_counts_by_zone, tips.TRIP_COUNTS_BY_ZONE_SQL),
    "top_dropoff_zones_by_tip": (tips.top_dropoff_zones_by_tip, tips.TOP_DROPOFF_ZONES_BY_TIP_SQL),
    "tip_ratio_by_borough": (tips.tip_ratio_by_borough, tips.TIP_RATIO_BY_BOROUGH_SQL),
    "avg_tip_by_payment_type": (tips.avg_tip_by_payment_type, tips.AVG_TIP_BY_PAYMENT_TYPE_SQL),
    "avg_tip_by_rate_code": (tips.avg_tip_by_rate_code, tips.AVG_TIP_BY_RATE_CODE_SQL),
    "label_trip_codes": (codes.label_trip_codes, codes.LABEL_TRIP_CODES_SQL),
    "unlabelled_codes": (codes.unlabelled_codes, codes.UNLABELLED_CODES_SQL),
    "unmatched_location_ids": (tips.unmatched_location_ids, tips.UNMATCHED_LOCATION_IDS_SQL),
    "list_parquet_files": (store.list_parquet_files, store.LIST_PARQUET_FILES_SQL),
    "dataset_size": (store.dataset_size, store.DATASET_SIZE_SQL),
    "classify_files": (store.classify_files, store.CLASSIFY_FILES_SQL),
    "compaction_plan": (store.compaction_plan, store.COMPACTION_PLAN_SQL),
    "store_layout_report": (store.store_layout_report, store.STORE_LAYOUT_REPORT_SQL),
    "landed_months": (store.landed_months, store.LANDED_MONTHS_SQL),
    "pending_months": (store.pending_months, store.PENDING_MONTHS_SQL),
    "months_within_budget": (store.months_within_budget, store.MONTHS_WITHIN_BUDGET_SQL),
    "scaling_summary": (scaling.scaling_summary, scaling.SCALING_SUMMARY_SQL),
    "scaling_efficiency": (scaling.scaling_efficiency, scaling.SCALING_EFFICIENCY_SQL),
    "scaling_means": (scaling.scaling_means, scaling.SCALING_MEANS_SQL),
    "scaling_model_fit": (scaling.scaling_model_fit, scaling.SCALING_MODEL_FIT_SQL),
    "profile_columns": (profiling.profile_columns, profiling.PROFILE_COLUMNS_SQL),
    "tip_rollup": (tips.tip_rollup, tips.TIP_ROLLUP_SQL),
    "inspect_dataset": (lambda spark, d: profiling.inspect_dataset(spark, d, show=False), profiling.INSPECT_DATASET_SQL),
}


# Spark types as DuckDB names them.
DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "string": "VARCHAR", "boolean": "BOOLEAN",
              "timestamp_ntz": "TIMESTAMP"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, data_dir, name):
    job, sql = CASES[name]
    got = job(spark, data_dir)
    rel = duck(data_dir).sql(sql)
    assert got.columns == rel.columns
    assert [DUCK_TYPES[f.dataType.simpleString()] for f in got.schema.fields] == [str(t) for t in rel.types]
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(got.collect(), expected)
