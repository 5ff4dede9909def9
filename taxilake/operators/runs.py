"""Summaries of benchmark run logs ``(experiment, workers, run, total_cores, executor_memory, time_seconds)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def timed_runs(log: DataFrame) -> DataFrame:
    """Measured runs: run 0 is a warm-up and blank times are left out; repeated rows count each time."""
    return log.where((F.col("run") > 0) & F.col("time_seconds").isNotNull())


def resource_count(experiment: F.Column) -> F.Column:
    """Workers for the horizontal experiment, total cores otherwise."""
    return F.when(experiment == "horizontal", F.col("workers")).otherwise(F.col("total_cores")).cast("int")


def scaling_summary(log: DataFrame, experiments=("horizontal", "vertical")) -> DataFrame:
    """Exact median time per experiment and resource count, with the ideal time of linear scaling.

    ``ideal_seconds = m0 * n0 / n`` where ``n0`` is the experiment's smallest count and ``m0`` its
    median. The window runs over the per-configuration medians (one row per configuration).
    """
    runs = timed_runs(log).where(F.col("experiment").isin(*experiments))
    med = runs.groupBy("experiment", resource_count(F.col("experiment")).alias("resource_count")).agg(
        F.count(F.lit(1)).alias("runs"), F.median("time_seconds").alias("median_seconds")
    )
    w = Window.partitionBy("experiment").orderBy("resource_count").rowsBetween(Window.unboundedPreceding, 0)
    m0 = F.first("median_seconds").over(w)
    n0 = F.first("resource_count").over(w)
    return med.withColumn("ideal_seconds", m0 * n0 / F.col("resource_count")).orderBy("experiment", "resource_count")


def scaling_efficiency(summary: DataFrame) -> DataFrame:
    """Speed-up and parallel efficiency relative to each experiment's smallest configuration."""
    w = Window.partitionBy("experiment").orderBy("resource_count").rowsBetween(Window.unboundedPreceding, 0)
    m0 = F.first("median_seconds").over(w)
    n0 = F.first("resource_count").over(w)
    speedup = m0 / F.col("median_seconds")
    return summary.select(
        "experiment", "resource_count", speedup.alias("speedup"), (speedup * n0 / F.col("resource_count")).alias("efficiency")
    )


def scaling_means(log: DataFrame) -> DataFrame:
    """Mean time per configuration of experiment, workers, cores and executor memory (NULL memory one group)."""
    return timed_runs(log).groupBy("experiment", "workers", "total_cores", "executor_memory").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("time_seconds").alias("mean_seconds")
    )


def scaling_model_fit(log: DataFrame) -> DataFrame:
    """Least-squares fit ``time = a + b / total_cores`` per experiment, with its R^2.

    ``a`` is the serial part and ``b`` the part that divides over cores. With fewer than two distinct
    core counts the fit is undetermined and ``a``, ``b`` and ``r2`` are NULL.
    """
    runs = timed_runs(log).withColumn("inv_cores", 1.0 / F.col("total_cores"))
    fit = runs.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("total_cores").alias("core_counts"),
        F.regr_intercept("time_seconds", "inv_cores").alias("a"),
        F.regr_slope("time_seconds", "inv_cores").alias("b"),
        F.regr_r2("time_seconds", "inv_cores").alias("r2"),
        F.var_pop("time_seconds").alias("var_t"),
    )
    ok = F.col("core_counts") >= 2
    return fit.select(
        "experiment",
        "rows",
        F.when(ok, F.col("a")).alias("serial_seconds"),
        F.when(ok, F.col("b")).alias("parallel_seconds"),
        F.when(ok & (F.col("var_t") > 0), F.col("r2")).alias("r2"),
    )
