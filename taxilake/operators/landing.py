"""Keep the trip store in step with landing folders of monthly trip files.

``load_landed_months`` loads what the store lacks. ``sync_landed_months`` also finds months whose files were sent again: a
ledger records the files, with size and time of change, from which each month was last loaded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.months import month_from_file_name
from taxilake.functions.paths import below_root
from taxilake.operators.ingest import STATUS_SCHEMA, load_months
from taxilake.operators.layout import normalise_root
from taxilake.schema import CLEAN_TRIP_COLUMNS
from taxilake.session import path_exists, qualify
from taxilake.sources.listings import list_files
from taxilake.sources.trips import read_landed_files

_FILE_NAME_LENGTH = len("yellow_tripdata_2025-01.parquet")
LEDGER_COLUMNS = "source_month int, files array<struct<path string, bytes bigint, modified_at timestamp_ntz>>, loaded_at timestamp"
SYNC_COLUMNS = "source_month int, action string, rows_before bigint, rows_after bigint"


def landed_months(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The months with a file directly in one of ``folders``, each with all its ``files`` (path, bytes, modified_at)."""
    listings = []
    for folder in folders:
        name = below_root(F.col("path"), normalise_root(qualify(spark, folder)))
        month = F.when(F.length(name) == _FILE_NAME_LENGTH, month_from_file_name(name))
        listings.append(list_files(spark, folder).withColumn("source_month", month).where("source_month is not null"))
    file = F.struct("path", "bytes", "modified_at")
    return reduce(DataFrame.union, listings).groupBy("source_month").agg(F.sort_array(F.collect_list(file)).alias("files"))


def stored_rows(spark: SparkSession, store_path: str) -> dict[int, int]:
    """Rows per month of the store, counted from its folders and footers."""
    if not list_files(spark, store_path).limit(1).count():
        return {}
    return dict(spark.read.parquet(store_path).groupBy("source_month").count().collect())


def _load(spark: SparkSession, files: dict[int, list[str]], store_path: str) -> tuple[dict[int, tuple[int, int]], set[int]]:
    """Load whole months from their files; returns rows read and kept per month, and the months with a file at fault."""
    if not files:
        return {}, set()
    layouts, unreadable = read_landed_files(spark, [path for paths in files.values() for path in paths])
    broken = {month for month, paths in files.items() if set(paths) & set(unreadable)}
    counts, rejected = load_months(layouts, sorted(files.keys() - broken), store_path)
    return counts, rejected | broken


def load_landed_months(spark: SparkSession, folders: list[str], store_path: str) -> DataFrame:
    """Load every month of the landing folders that the store lacks; one status row per month with a file.

    ``status`` is ``present`` (in the store before), ``rejected`` (a file cannot be read, lacks a trip column or cannot be
    converted), ``empty`` (no row survives cleaning) or ``loaded``. Loaded and empty months have their row counts.
    A month is written in one step, so a run after a stop finishes the rest.
    """
    stored = stored_rows(spark, store_path)
    landed = {r.source_month: [f.path for f in r.files] for r in landed_months(spark, folders).collect()}
    counts, rejected = _load(spark, {m: paths for m, paths in landed.items() if m not in stored}, store_path)
    rows = []
    for month in sorted(landed):
        if month in stored or month in rejected:
            rows.append((month, "present" if month in stored else "rejected", None, None, None))
        else:
            read, kept = counts.get(month, (0, 0))
            rows.append((month, "loaded" if kept else "empty", read, kept, read - kept))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def sync_landed_months(spark: SparkSession, folders: list[str], store_path: str, ledger_path: str) -> DataFrame:
    """Bring the months whose files are new or were sent again up to date in the store, and no others.

    Returns a row per month with a file: ``action`` (``added``, ``replaced``, ``unchanged``, or ``rejected`` if a file is at
    fault, which leaves the month as it was) and the month's rows in the store before and after. The ledger is written after
    the store, so a run after a stop loads the same months again and ends in the same store. Run one at a time.
    """
    known = {}
    if path_exists(spark, ledger_path):
        ledger = spark.read.schema(LEDGER_COLUMNS).parquet(ledger_path)
        known = {r.source_month: r.files for r in ledger.groupBy("source_month").agg(F.max_by("files", "loaded_at").alias("files")).collect()}
    landed = {r.source_month: r.files for r in landed_months(spark, folders).collect()}
    changed = {month: files for month, files in landed.items() if known.get(month) != files}
    before = stored_rows(spark, store_path)
    counts, rejected = _load(spark, {month: [f.path for f in files] for month, files in changed.items()}, store_path)
    loaded = sorted(changed.keys() - rejected)
    for month in loaded:
        if not counts.get(month, (0, 0))[1] and before.get(month):
            _clear_month(spark, store_path, month)
    if loaded:
        entries = spark.createDataFrame([(month, landed[month]) for month in loaded], LEDGER_COLUMNS.rsplit(", ", 1)[0])
        entries.withColumn("loaded_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(ledger_path)
    rows = []
    for month in sorted(landed):
        held = before.get(month, 0)
        if month in loaded:
            rows.append((month, "replaced" if month in known else "added", held, counts.get(month, (0, 0))[1]))
        else:
            rows.append((month, "rejected" if month in rejected else "unchanged", held, held))
    return spark.createDataFrame(rows, SYNC_COLUMNS)


def _clear_month(spark: SparkSession, store_path: str, month: int) -> None:
    """Overwrite a month of which no row is left; a load without rows leaves the old ones standing."""
    columns = [c for c in CLEAN_TRIP_COLUMNS if c != "source_month"]
    none = spark.read.parquet(store_path).select(*columns).limit(0)
    none.write.mode("overwrite").parquet(f"{store_path.rstrip('/')}/source_month={month}")
