"""Trip store and landing folder reports: data files, sizes, size classes and pending months.

The store is a Parquet dataset partitioned as ``source_month=YYYYMM/``; the landing folder receives
one ``yellow_tripdata_YYYY-MM.parquet`` per month. Both are described by file listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.paths import base_name, below_root
from taxilake.operators import layout, months
from taxilake.operators.layout import normalise_root
from taxilake.session import is_folder, qualify
from taxilake.sources.footers import read_footers
from taxilake.sources.listings import list_files
from taxilake.sources.trips import TRIP_LAYOUT_TABLES
from taxilake.tables import read_table

# Default roots of the trip store and of the landing folder, as they appear in the listings.
STORE_ROOT = "/lake/warehouse/yellow_trips/"
LANDING_ROOT = "/lake/landing/yellow/"
# Default ingest window and store budget (30 GiB).
MIN_YEAR = 2025
YEAR = 2025
BUDGET_BYTES = 30 * 1024**3


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both catalogued listings (store and landing folder) as one ``(path, bytes, modified_at)`` table."""
    return read_table(spark, data_dir, "store_files").unionByName(read_table(spark, data_dir, "landed_files"))


def store_data_files(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    return layout.data_files(listings(spark, data_dir), root)


def list_parquet_files(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """Parquet data files below ``root`` and their sizes, in path order."""
    return store_data_files(spark, data_dir, root).select("path", "bytes").orderBy("path")


def dataset_size(spark: SparkSession, data_dir: str, root: str = STORE_ROOT) -> DataFrame:
    """File count, total bytes and GiB of the data files below ``root``."""
    return layout.dataset_size(store_data_files(spark, data_dir, root))


def classify_files(
    spark: SparkSession, data_dir: str, min_bytes: int = layout.MIN_FILE_BYTES, max_bytes: int = layout.MAX_FILE_BYTES
) -> DataFrame:
    """Each store data file marked merge, keep or split by its size."""
    return layout.classify(store_data_files(spark, data_dir), min_bytes, max_bytes).select("path", "bytes", "action")


def compaction_plan(
    spark: SparkSession, data_dir: str, min_bytes: int = layout.MIN_FILE_BYTES, max_bytes: int = layout.MAX_FILE_BYTES
) -> DataFrame:
    """Files to merge, keep and split, bytes to rewrite and the output files they need."""
    classified = layout.classify(store_data_files(spark, data_dir), min_bytes, max_bytes)
    return layout.compaction_plan(classified, max_bytes)


def store_layout_report(
    spark: SparkSession, data_dir: str, min_bytes: int = layout.MIN_FILE_BYTES, max_bytes: int = layout.MAX_FILE_BYTES
) -> DataFrame:
    """Per source month of the store: files, bytes and files per size class."""
    return layout.store_layout(layout.classify(store_data_files(spark, data_dir), min_bytes, max_bytes))


def landed_months(spark: SparkSession, data_dir: str, root: str = LANDING_ROOT) -> DataFrame:
    """Monthly trip files in the landing folder with their month and size."""
    return months.landed_months(read_table(spark, data_dir, "landed_files"), root)


def pending_months(
    spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR, year: int = YEAR,
    store_root: str = STORE_ROOT, landing_root: str = LANDING_ROOT,
) -> DataFrame:
    """Candidate months not yet stored, newest first, with whether and how large their file landed."""
    stored = months.stored_months(store_data_files(spark, data_dir, store_root))
    landed = months.landed_months(read_table(spark, data_dir, "landed_files"), landing_root)
    return months.pending_months(months.candidate_months(spark, min_year, year), stored, landed)


def months_within_budget(
    spark: SparkSession, data_dir: str, budget_bytes: int = BUDGET_BYTES, min_year: int = MIN_YEAR, year: int = YEAR,
    store_root: str = STORE_ROOT, landing_root: str = LANDING_ROOT,
) -> DataFrame:
    """Landed pending months, newest first, admitted while the store stays below the budget."""
    pending = pending_months(spark, data_dir, min_year, year, store_root, landing_root)
    stored_bytes = layout.dataset_size(store_data_files(spark, data_dir, store_root)).select("total_bytes").scalar()
    return months.months_within_budget(pending, stored_bytes, budget_bytes)


_DATA_FILES_SQL = rf"""
SELECT path, bytes,
       TRY_CAST(regexp_extract(substr(path, {len(STORE_ROOT) + 1}), '^source_month=([0-9]+)/', 1) AS INTEGER) AS source_month
FROM (SELECT * FROM store_files UNION ALL SELECT * FROM landed_files) AS l
WHERE starts_with(path, '{STORE_ROOT}')
  AND regexp_full_match(substr(path, {len(STORE_ROOT) + 1}), '(source_month=[0-9]+/)?[^/_.][^/]*\.parquet')
"""

LIST_PARQUET_FILES_SQL = f"SELECT path, bytes FROM ({_DATA_FILES_SQL}) AS f ORDER BY path"

DATASET_SIZE_SQL = f"""
SELECT COUNT(*) AS files, CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS total_bytes,
       COALESCE(SUM(bytes), 0) / 1073741824.0 AS total_gib
FROM ({_DATA_FILES_SQL}) AS f
"""

_ACTION_SQL = "CASE WHEN bytes < 134217728 THEN 'merge' WHEN bytes <= 268435456 THEN 'keep' ELSE 'split' END"

CLASSIFY_FILES_SQL = f"SELECT path, bytes, {_ACTION_SQL} AS action FROM ({_DATA_FILES_SQL}) AS f"

COMPACTION_PLAN_SQL = f"""
SELECT COUNT(*) FILTER (WHERE action = 'merge') AS merge_files,
       COUNT(*) FILTER (WHERE action = 'keep') AS keep_files,
       COUNT(*) FILTER (WHERE action = 'split') AS split_files,
       CAST(COALESCE(SUM(bytes) FILTER (WHERE action <> 'keep'), 0) AS BIGINT) AS rewrite_bytes,
       CAST(ceil(COALESCE(SUM(bytes) FILTER (WHERE action <> 'keep'), 0) / 268435456.0) AS BIGINT) AS output_files
FROM ({CLASSIFY_FILES_SQL}) AS c
"""

STORE_LAYOUT_REPORT_SQL = f"""
SELECT source_month, COUNT(*) AS files, CAST(SUM(bytes) AS BIGINT) AS total_bytes,
       COUNT(*) FILTER (WHERE {_ACTION_SQL} = 'merge') AS merge_files,
       COUNT(*) FILTER (WHERE {_ACTION_SQL} = 'keep') AS keep_files,
       COUNT(*) FILTER (WHERE {_ACTION_SQL} = 'split') AS split_files
FROM ({_DATA_FILES_SQL}) AS f GROUP BY source_month
"""

LANDED_MONTHS_SQL = rf"""
SELECT CAST(regexp_extract(path, '([0-9]{{4}})-([0-9]{{2}})\.parquet$', 1) AS INTEGER) * 100
       + CAST(regexp_extract(path, '([0-9]{{4}})-([0-9]{{2}})\.parquet$', 2) AS INTEGER) AS source_month, path, bytes
FROM landed_files
WHERE starts_with(path, '{LANDING_ROOT}')
  AND regexp_full_match(substr(path, {len(LANDING_ROOT) + 1}), 'yellow_tripdata_[0-9]{{4}}-(0[1-9]|1[0-2])\.parquet')
"""

PENDING_MONTHS_SQL = f"""
WITH cand AS (SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS source_month
              FROM range(TIMESTAMP '{MIN_YEAR}-01-01', TIMESTAMP '{YEAR + 1}-01-01', INTERVAL 1 MONTH) AS t(d)),
stored AS (SELECT DISTINCT source_month FROM ({_DATA_FILES_SQL}) AS f WHERE source_month IS NOT NULL),
landed AS ({LANDED_MONTHS_SQL})
SELECT c.source_month, l.bytes IS NOT NULL AS landed, l.bytes AS source_bytes
FROM cand AS c LEFT JOIN landed AS l USING (source_month)
WHERE c.source_month NOT IN (SELECT source_month FROM stored)
ORDER BY c.source_month DESC
"""

MONTHS_WITHIN_BUDGET_SQL = f"""
WITH p AS ({PENDING_MONTHS_SQL}),
s AS (SELECT COALESCE(SUM(bytes), 0) AS stored FROM ({_DATA_FILES_SQL}) AS f)
SELECT source_month, source_bytes,
       CAST((SELECT stored FROM s) + COALESCE(SUM(source_bytes) OVER (ORDER BY source_month DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS bytes_before,
       (SELECT stored FROM s) + COALESCE(SUM(source_bytes) OVER (ORDER BY source_month DESC
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) < {BUDGET_BYTES} AS admitted
FROM p WHERE landed
ORDER BY source_month DESC
"""


def split_rows(spark: SparkSession, data_dir: str, block_rows: int | None = None) -> DataFrame:
    """Halve the rows of each landed month within each stored file by stored row position.

    A group is the rows of one ``source_file`` within one stored file; its first ``floor(n/2)`` rows by
    position get half 0 and the others half 1, so five rows split as two and three.
    """
    from taxilake.operators.split import BLOCK_ROWS, split_in_two

    raw = read_table(spark, data_dir, "trip_records")
    rows = raw.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("position"), "source_file"
    )
    halves = split_in_two(rows, ["file_name", "source_file"], "position", block_rows or BLOCK_ROWS)
    return halves.select("file_name", "position", "source_file", F.col("half").cast("int").alias("half"))


def rebalance_pairwise(
    spark: SparkSession, data_dir: str, min_bytes: int = layout.MIN_FILE_BYTES, max_bytes: int = layout.MAX_FILE_BYTES
) -> DataFrame:
    """Plan of a single pairwise rebalancing pass over the store's data files in path order."""
    from taxilake.operators.rebalance import pairwise_plan

    return pairwise_plan(store_data_files(spark, data_dir), min_bytes, max_bytes)


def store_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes, rows and row groups of every Parquet file in which the trip tables are stored, files without rows included."""
    tables = []
    for name in TRIP_LAYOUT_TABLES:
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        root = normalise_root(qualify(spark, path))
        below = below_root(F.col("path"), root) if is_folder(spark, path) else base_name(F.col("path"))
        listed = list_files(spark, path).select(F.lit(name).alias("table_name"), below.alias("file_name"), "path", "bytes")
        tables.append(listed.where(r"file_name rlike '[.]parquet$' and not file_name rlike '(^|/)[_.]'"))
    files = tables[0].union(tables[1])
    return files.join(read_footers(files), "path").select("table_name", "file_name", "bytes", "rows", "row_groups")
