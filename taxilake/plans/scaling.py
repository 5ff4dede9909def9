"""Scaling-experiment reports over the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.operators import runs
from taxilake.tables import read_table

_RUNS = """SELECT * FROM run_log WHERE run > 0 AND time_seconds IS NOT NULL"""

SCALING_SUMMARY_SQL = f"""
WITH m AS (
  SELECT experiment, CAST(CASE WHEN experiment = 'horizontal' THEN workers ELSE total_cores END AS INTEGER) AS resource_count,
         COUNT(*) AS runs, median(time_seconds) AS median_seconds
  FROM ({_RUNS}) AS r WHERE experiment IN ('horizontal', 'vertical') GROUP BY 1, 2)
SELECT experiment, resource_count, runs, median_seconds,
       first_value(median_seconds) OVER w * first_value(resource_count) OVER w / resource_count AS ideal_seconds
FROM m WINDOW w AS (PARTITION BY experiment ORDER BY resource_count)
ORDER BY experiment, resource_count
"""

SCALING_EFFICIENCY_SQL = f"""
SELECT experiment, resource_count, first_value(median_seconds) OVER w / median_seconds AS speedup,
       first_value(median_seconds) OVER w / median_seconds * first_value(resource_count) OVER w / resource_count AS efficiency
FROM ({SCALING_SUMMARY_SQL}) AS s WINDOW w AS (PARTITION BY experiment ORDER BY resource_count)
"""

SCALING_MEANS_SQL = f"""
SELECT experiment, workers, total_cores, executor_memory, COUNT(*) AS runs, AVG(time_seconds) AS mean_seconds
FROM ({_RUNS}) AS r GROUP BY experiment, workers, total_cores, executor_memory
"""

SCALING_MODEL_FIT_SQL = f"""
SELECT experiment, COUNT(*) AS rows,
       CASE WHEN COUNT(DISTINCT total_cores) >= 2 THEN regr_intercept(time_seconds, 1.0 / total_cores) END AS serial_seconds,
       CASE WHEN COUNT(DISTINCT total_cores) >= 2 THEN regr_slope(time_seconds, 1.0 / total_cores) END AS parallel_seconds,
       CASE WHEN COUNT(DISTINCT total_cores) >= 2 AND var_pop(time_seconds) > 0
            THEN regr_r2(time_seconds, 1.0 / total_cores) END AS r2
FROM ({_RUNS}) AS r GROUP BY experiment
"""


def scaling_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median run time per resource count, with the ideal time of linear scaling."""
    return runs.scaling_summary(read_table(spark, data_dir, "run_log"))


def scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed-up and efficiency per resource count relative to the smallest configuration."""
    return runs.scaling_efficiency(runs.scaling_summary(read_table(spark, data_dir, "run_log")))


def scaling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean run time per configuration of workers, cores and executor memory."""
    return runs.scaling_means(read_table(spark, data_dir, "run_log"))


def scaling_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serial and parallel parts of run time per experiment (``time = a + b / cores``)."""
    return runs.scaling_model_fit(read_table(spark, data_dir, "run_log"))
