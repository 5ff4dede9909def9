"""Month planning for incremental ingest: candidates, landed files, stored months and a size budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxilake.functions.months import month_key
from taxilake.functions.paths import below_root
from taxilake.operators.layout import normalise_root

# Landing folder entries that are monthly trip files: the name directly under the landing root.
LANDED_NAME_PATTERN = r"^yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])\.parquet\z"


def candidate_months(spark: SparkSession, min_year: int, year: int) -> DataFrame:
    """Every month from January of ``min_year`` to December of ``year`` as ``source_month`` (YYYYMM)."""
    seq = F.sequence(F.make_date(F.lit(min_year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)),
                     F.expr("INTERVAL 1 MONTH"))
    days = spark.range(1).select(F.explode(seq).alias("d"))
    return days.select(month_key(F.year("d"), F.month("d")).alias("source_month"))


def landed_months(listing: DataFrame, landing_root: str) -> DataFrame:
    """Monthly trip files directly under the landing root: ``(source_month, path, bytes)``.

    Hidden, marker and temporary files, other feeds, subdirectories and impossible months are left out.
    """
    rel = below_root(F.col("path"), normalise_root(landing_root))
    year = F.regexp_extract(rel, LANDED_NAME_PATTERN, 1)
    month = F.regexp_extract(rel, LANDED_NAME_PATTERN, 2)
    return listing.where(F.coalesce(rel.rlike(LANDED_NAME_PATTERN), F.lit(False))).select(
        month_key(year.cast("int"), month.cast("int")).alias("source_month"), "path", "bytes"
    )


def stored_months(data_files: DataFrame) -> DataFrame:
    """Months with at least one data file in a month directory of the store, whatever its size."""
    return data_files.where(F.col("source_month").isNotNull()).select("source_month").distinct()


def pending_months(candidates: DataFrame, stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Candidates not yet stored, with whether their file has landed and its size; newest first."""
    pending = candidates.join(stored, "source_month", "left_anti")
    files = landed.select("source_month", F.col("bytes").alias("source_bytes"))
    return (
        pending.join(files, "source_month", "left")
        .select("source_month", F.col("source_bytes").isNotNull().alias("landed"), "source_bytes")
        .orderBy(F.col("source_month").desc())
    )


def months_within_budget(pending: DataFrame, stored_bytes, budget_bytes: int) -> DataFrame:
    """Admit landed pending months newest first while the store stays below ``budget_bytes``.

    ``bytes_before`` is the stored size plus the source sizes of all newer admitted candidates; a
    month is admitted when ``bytes_before < budget_bytes``, so the month that crosses the budget is
    still admitted and every older one is not. ``stored_bytes`` is a Column (such as a scalar
    subquery) or a number. The window runs over candidate months only (one row per month), never
    over trips.
    """
    newer = Window.orderBy(F.col("source_month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.lit(stored_bytes) if isinstance(stored_bytes, int) else stored_bytes
    landed = pending.where(F.col("landed"))
    out = landed.select(
        "source_month",
        "source_bytes",
        (before + F.coalesce(F.sum("source_bytes").over(newer), F.lit(0))).cast("bigint").alias("bytes_before"),
    )
    return out.withColumn("admitted", F.col("bytes_before") < F.lit(budget_bytes)).orderBy(F.col("source_month").desc())
