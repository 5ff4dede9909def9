"""Row-level comparison of two trip stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.session import materialize

#: Buckets per month (or other value compared by) whose checksums are compared before any rows are.
BUCKETS = 1 << 14


def compare_stores(old: DataFrame, new: DataFrame, by: str = "source_month", buckets: int = BUCKETS) -> DataFrame:
    """Per value of ``by``, the rows of each store and how many only one of them holds.

    Rows are equal when all columns are (NULL equals NULL, -0.0 equals 0.0); repeats count, order and files do
    not matter. Both stores have the same columns. Rows are dealt into buckets by their hash, and first only the
    buckets' counts and sums of hashes are compared. Rows are shuffled for buckets that differ, so stores that are
    nearly the same cost little more than reading them twice.
    """
    columns = old.columns
    tagged = old.withColumn("__side", F.lit(1)).unionByName(new.withColumn("__side", F.lit(-1)))
    tagged = tagged.withColumn("__hash", F.xxhash64(*columns)).withColumn("__bucket", F.pmod("__hash", F.lit(buckets)))
    # Halves of the hash, as sums of whole ones could overflow.
    high, low = F.shiftright("__hash", 32), F.col("__hash").bitwiseAND(F.lit(0xFFFFFFFF))
    sums = tagged.groupBy(F.col(by).alias("__by"), F.col("__bucket").alias("__in")).agg(
        F.count_if(F.col("__side") == 1).alias("old_rows"), F.count_if(F.col("__side") == -1).alias("new_rows"),
        F.sum(F.col("__side") * high).alias("__high"), F.sum(F.col("__side") * low).alias("__low"),
    )
    sums = materialize(sums, "store-checksums")
    differing = sums.where("old_rows != new_rows or __high != 0 or __low != 0").select("__by", "__in")
    rows = tagged.join(differing, (F.col("__bucket") == F.col("__in")) & F.col(by).eqNullSafe(F.col("__by")), "left_semi")
    more = F.sum("__side").alias("__more")
    only = rows.groupBy(*columns).agg(more).groupBy(F.col(by).alias("__of")).agg(
        F.sum(F.greatest(F.col("__more"), F.lit(0))).alias("only_old"), F.sum(F.greatest(-F.col("__more"), F.lit(0))).alias("only_new"),
    )
    totals = sums.groupBy(F.col("__by").alias(by)).agg(F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))
    return totals.join(only, F.col(by).eqNullSafe(F.col("__of")), "left").select(
        by, "old_rows", "new_rows", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("only_old", "only_new")]
    )
