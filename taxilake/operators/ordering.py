"""Global positions and running sums in a sort order, computed without one task seeing every row.

The rows are range-partitioned by the sort order. Each partition computes its local positions or
running sums with a window partitioned by the partition id (so a window never holds more than one
partition), and each partition gets an offset equal to the totals of all earlier partitions. The
offsets come from a table with one row per partition (bounded by the partition count), which is
broadcast. The sorted rows are written to the checkpoint folder first, so totals and local values
are computed from the very same rows even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import checkpoint_root, materialize


def _sorted_with_partition(df: DataFrame, order: list) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.orderBy(*order).withColumn("__pid", F.spark_partition_id())


def running_sums(df: DataFrame, order: list, values: dict[str, Column], inclusive: bool = True) -> DataFrame:
    """Add, for each ``name -> value``, the running sum of ``value`` in ``order`` over the whole DataFrame.

    ``inclusive`` includes the current row; otherwise only earlier rows count. ``order`` must be a
    total order (ties would make the running sums depend on tie order).
    """
    rows = _sorted_with_partition(df, order)
    rows = materialize(rows.select("*", *[v.alias(f"__v_{k}") for k, v in values.items()]), "running_sums")
    totals = rows.groupBy("__pid").agg(*[F.sum(f"__v_{k}").alias(f"__t_{k}") for k in values])
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *[F.coalesce(F.sum(f"__t_{k}").over(before), F.lit(0)).alias(f"__o_{k}") for k in values])
    frame = (0 if inclusive else -1)
    local = Window.partitionBy("__pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, frame)
    out = rows.join(F.broadcast(offsets), "__pid")
    for k in values:
        out = out.withColumn(k, F.col(f"__o_{k}") + F.coalesce(F.sum(f"__v_{k}").over(local), F.lit(0)))
    return out.drop("__pid", *[f"__v_{k}" for k in values], *[f"__o_{k}" for k in values])


def global_index(df: DataFrame, order: list, name: str = "idx") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` over the whole DataFrame."""
    rows = _sorted_with_partition(df, order).withColumn("__mid", F.monotonically_increasing_id())
    local = F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)
    fixed = materialize(rows.withColumn("__local", local).drop("__mid"), "global_index")
    sizes = fixed.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    numbered = fixed.join(F.broadcast(offsets), "__pid").withColumn(name, F.col("__offset") + F.col("__local"))
    return numbered.drop("__pid", "__local", "__offset")
