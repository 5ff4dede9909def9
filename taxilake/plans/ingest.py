"""Ingest jobs: load landed months into the month-partitioned trip store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilake.operators import ingest
from taxilake.operators.layout import normalise_root
from taxilake.operators.months import landed_months
from taxilake.plans.store import BUDGET_BYTES, LANDING_ROOT, MIN_YEAR, STORE_ROOT, YEAR
from taxilake.session import new_work_dir, qualify
from taxilake.sources.listings import list_files
from taxilake.sources.trips import read_landed_files, read_trip_layouts
from taxilake.tables import read_table


def ingest_months(
    spark: SparkSession, data_dir: str, store_path: str | None = None, min_year: int = MIN_YEAR, year: int = YEAR,
    budget_bytes: int = BUDGET_BYTES, rollup_path: str | None = None,
) -> DataFrame:
    """Resumable, size-bounded load of the landed months into the trip store; one status row per month.

    The store's current content is the catalogued ``store_files`` inventory plus whatever already
    lies in ``store_path`` (a new folder below the checkpoint root by default); landed files come from
    ``landed_files`` and their rows from the landed trip layouts.
    """
    target = store_path or new_work_dir(spark, "trip_store")
    listing = ingest.store_listing(spark, target, read_table(spark, data_dir, "store_files"), STORE_ROOT)
    return ingest.ingest_months(
        spark,
        read_trip_layouts(spark, data_dir),
        read_table(spark, data_dir, "landed_files"),
        listing,
        target,
        store_root=STORE_ROOT,
        landing_root=LANDING_ROOT,
        min_year=min_year,
        year=year,
        budget_bytes=budget_bytes,
        rollup_path=rollup_path,
    )


def ingest_until_budget(
    spark: SparkSession, data_dir: str, store_path: str | None = None, min_year: int = MIN_YEAR, year: int = YEAR,
    budget_bytes: int = BUDGET_BYTES,
) -> DataFrame:
    """Load pending months newest first, measuring the store after every month, until the budget is reached."""
    target = store_path or new_work_dir(spark, "trip_store")
    layouts = read_trip_layouts(spark, data_dir)
    return ingest.ingest_until_budget(
        spark,
        lambda month: layouts,
        read_table(spark, data_dir, "landed_files"),
        read_table(spark, data_dir, "store_files"),
        target,
        store_root=STORE_ROOT,
        landing_root=LANDING_ROOT,
        min_year=min_year,
        year=year,
        budget_bytes=budget_bytes,
    )


def _ingest_months_sql() -> str:
    from taxilake.plans.store import MONTHS_WITHIN_BUDGET_SQL, PENDING_MONTHS_SQL, _DATA_FILES_SQL
    from taxilake.plans.trips import CLEANING_AUDIT_SQL

    return f"""
WITH cand AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS source_month
              FROM range(TIMESTAMP '{MIN_YEAR}-01-01', TIMESTAMP '{YEAR + 1}-01-01', INTERVAL 1 MONTH) AS t(d)),
stored AS (SELECT DISTINCT source_month FROM ({_DATA_FILES_SQL}) AS f WHERE source_month IS NOT NULL),
pending AS ({PENDING_MONTHS_SQL}),
budget AS ({MONTHS_WITHIN_BUDGET_SQL}),
audit AS ({CLEANING_AUDIT_SQL}),
s AS (
  SELECT c.source_month,
         CASE WHEN c.source_month IN (SELECT source_month FROM stored) THEN 'present'
              WHEN NOT p.landed THEN 'missing'
              WHEN NOT b.admitted THEN 'over_budget'
              WHEN COALESCE(a.rows_kept, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status,
         COALESCE(a.rows_read, 0) AS rows_read, COALESCE(a.rows_kept, 0) AS rows_kept
  FROM cand AS c LEFT JOIN pending AS p USING (source_month) LEFT JOIN budget AS b USING (source_month)
  LEFT JOIN audit AS a USING (source_month))
SELECT source_month, status,
       CASE WHEN status IN ('loaded', 'empty') THEN rows_read END AS rows_read,
       CASE WHEN status IN ('loaded', 'empty') THEN rows_kept END AS rows_kept,
       CASE WHEN status IN ('loaded', 'empty') THEN rows_read - rows_kept END AS rows_dropped
FROM s
"""


# Status per candidate month for the catalogued store and landed tables (no layout lacks a column there).
INGEST_MONTHS_SQL = _ingest_months_sql()


def ingest_landing_folder(
    spark: SparkSession, landing_path: str, store_path: str, min_year: int = MIN_YEAR, year: int = YEAR,
    budget_bytes: int = BUDGET_BYTES, rollup_path: str | None = None,
) -> DataFrame:
    """Ingest straight from a landing folder of ``yellow_tripdata_YYYY-MM.parquet`` files into a store folder.

    Both folders are listed with Spark; only the months that will be loaded are read, each group of
    files with equal footer schemas by one scan, ``source_file`` being each row's file name. A file
    whose footer cannot be read is reported as a rejected month and the others still load.
    """
    landing_root = normalise_root(qualify(spark, landing_path))
    store_root = normalise_root(qualify(spark, store_path))
    landed = list_files(spark, landing_path)
    stored = ingest.store_listing(spark, store_path, None, store_root)
    plan = ingest.plan_months(
        spark, landed, stored, store_root=store_root, landing_root=landing_root,
        min_year=min_year, year=year, budget_bytes=budget_bytes,
    )
    wanted = {p.source_month for p in plan if not p.stored and p.landed and p.admitted}
    files = {r.path: r.source_month for r in landed_months(landed, landing_root).collect() if r.source_month in wanted}
    layouts, unreadable = read_landed_files(spark, list(files)) if files else ([], [])
    return ingest.ingest_months(
        spark, layouts, landed, stored, store_path, store_root=store_root, landing_root=landing_root,
        min_year=min_year, year=year, budget_bytes=budget_bytes, unreadable_months={files[p] for p in unreadable},
        rollup_path=rollup_path,
    )


def ingest_folder_until_budget(
    spark: SparkSession, landing_path: str, store_path: str, min_year: int = MIN_YEAR, year: int = YEAR,
    budget_bytes: int = BUDGET_BYTES,
) -> DataFrame:
    """Load the files of a landing folder newest first, one at a time, until the store reaches the budget.

    Like ``ingest_until_budget``, but each month reads only its own file.
    """
    landing_root = normalise_root(qualify(spark, landing_path))
    landed = list_files(spark, landing_path)
    files = {r.source_month: r.path for r in landed_months(landed, landing_root).collect()}
    return ingest.ingest_until_budget(
        spark, lambda month: read_landed_files(spark, [files[month]])[0], landed, None, store_path,
        store_root=normalise_root(qualify(spark, store_path)), landing_root=landing_root,
        min_year=min_year, year=year, budget_bytes=budget_bytes,
    )
