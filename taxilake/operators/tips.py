"""Tip measures over clean trips.

Means over a joined attribute (borough, zone, code label) are computed as *aggregate, then label,
then re-aggregate*: trips are first reduced to ``(key, trips, tip_sum)`` per fact key with a partial
(map-side) aggregate, the small result is joined to the dimension, and the sums are added up per
attribute. The fact table is never shuffled or broadcast-joined row by row, a hot key (one drop-off
id may hold a tenth of all trips) collapses in the map-side combine, and the mean still weights
every trip once: ``sum(tip_sum) / sum(trips)`` equals the mean over the trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pre_aggregated(df: DataFrame) -> bool:
    return "trips" in df.columns and "tip_sum" in df.columns


def trip_count(df: DataFrame) -> Column:
    """Aggregate counting trips: rows of clean trips, or the ``trips`` measure of a rollup."""
    return F.sum("trips") if _pre_aggregated(df) else F.count(F.lit(1))


def tip_total(df: DataFrame) -> Column:
    return F.sum("tip_sum") if _pre_aggregated(df) else F.sum("tip_amount")


def amount_total(df: DataFrame) -> Column:
    return F.sum("total_sum") if _pre_aggregated(df) else F.sum("total_amount")


def tip_sums(trips: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., trips, tip_sum)`` per distinct key, from clean trips or from a tip rollup."""
    return trips.groupBy(*keys).agg(trip_count(trips).alias("trips"), tip_total(trips).alias("tip_sum"))


def label(sums: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, attrs: dict[str, str]) -> DataFrame:
    """Left-join per-key sums to a dimension, adding ``attrs`` (dimension column -> output name).

    Unmatched keys get NULL attributes. The dimension is assumed unique on ``dim_key``.
    """
    d = dim.select(F.col(dim_key).alias("__k"), *[F.col(c).alias(a) for c, a in attrs.items()])
    return sums.join(d, sums[fact_key] == d["__k"], "left").drop("__k")


def mean_from_sums(sums: DataFrame, *group: str, with_trips: bool = True) -> DataFrame:
    """Re-aggregate per-key sums to ``group``: ``trips`` and ``avg_tip`` weighted by trip."""
    out = sums.groupBy(*group).agg(F.sum("trips").alias("trips"), F.sum("tip_sum").alias("tip_sum"))
    out = out.withColumn("avg_tip", F.col("tip_sum") / F.col("trips")).drop("tip_sum")
    cols = [*group, "trips", "avg_tip"] if with_trips else [*group, "avg_tip"]
    return out.select(*cols)


def mean_tip_by(trips: DataFrame, *keys: str) -> DataFrame:
    """``(keys..., trips, avg_tip)``: mean tip per fact key (sum over count, as ``avg`` computes it)."""
    sums = tip_sums(trips, *keys)
    return sums.select(*keys, "trips", (F.col("tip_sum") / F.col("trips")).alias("avg_tip"))


def rank_order(measure: str, *tie_keys: str) -> list[Column]:
    """Measure descending, then the tie keys ascending with NULL last (repeatable order)."""
    return [F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in tie_keys]]


def order_small(df: DataFrame, order: list[Column]) -> DataFrame:
    """Sort a report whose rows are bounded by a dimension attribute (one row per borough or code).

    Such a result is a handful of rows, so it is sorted in a single partition; this avoids the
    sampling job a range-partitioned ``orderBy`` runs first. Use ``orderBy`` for anything larger.
    """
    return df.coalesce(1).sortWithinPartitions(*order)


def with_share(counts: DataFrame, count_col: str = "trips", name: str = "share") -> DataFrame:
    """Add ``count / total`` where the total is a scalar subquery over the same (aggregated) rows."""
    total = counts.select(F.sum(count_col))
    return counts.withColumn(name, F.col(count_col) / total.scalar())
