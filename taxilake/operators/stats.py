"""Statistics over trips: a two-variable least-squares fit and sketch-based approximations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def least_squares_two(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Fit ``y = b0 + b1*x1 + b2*x2`` by least squares in one distributed aggregate.

    Means, variances and covariances come from Spark's ``avg``, ``var_pop`` and ``covar_pop``, whose
    partial states merge centred moments (numerically stable however large the values), so the
    data is scanned once and reduced map-side. The 2x2 normal equations in centred form are then
    solved in closed form. Returns rows ``(term, value, rows)`` for ``intercept``, ``x1``, ``x2``
    and ``r2`` (``1 - SSE/SST``), NULL where the rows do not determine them.
    """
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(y).alias("my"), F.avg(x1).alias("ma"), F.avg(x2).alias("mb"),
        F.var_pop(x1).alias("vaa"), F.var_pop(x2).alias("vbb"), F.var_pop(y).alias("vyy"),
        F.covar_pop(x1, x2).alias("vab"), F.covar_pop(x1, y).alias("vay"), F.covar_pop(x2, y).alias("vby"),
    )
    det = F.col("vaa") * F.col("vbb") - F.col("vab") * F.col("vab")
    b1 = F.try_divide(F.col("vay") * F.col("vbb") - F.col("vby") * F.col("vab"), det)
    b2 = F.try_divide(F.col("vby") * F.col("vaa") - F.col("vay") * F.col("vab"), det)
    solved = s.select("n", "my", "ma", "mb", "vyy", "vay", "vby", b1.alias("b1"), b2.alias("b2"))
    b0 = F.col("my") - F.col("b1") * F.col("ma") - F.col("b2") * F.col("mb")
    # Per-row averages of the sums of squares: SSE/n = vyy - b1*vay - b2*vby and SST/n = vyy.
    sse = F.col("vyy") - F.col("b1") * F.col("vay") - F.col("b2") * F.col("vby")
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), b0.alias("value")),
        F.struct(F.lit(x1).alias("term"), F.col("b1").alias("value")),
        F.struct(F.lit(x2).alias("term"), F.col("b2").alias("value")),
        F.struct(F.lit("r2").alias("term"), (F.lit(1.0) - F.try_divide(sse, F.col("vyy"))).alias("value")),
    )
    return solved.select(F.explode(terms).alias("t"), F.col("n").alias("rows")).select("t.term", "t.value", "rows")


def pair_key(a: Column, b: Column) -> Column:
    """Both INT ids packed into one BIGINT (high and low 32 bits), for sketches over pairs."""
    return F.shiftleft(a.cast("bigint"), 32).bitwiseOR(b.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))


def uniform_hash(*cols: Column, seed: int = 0) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
