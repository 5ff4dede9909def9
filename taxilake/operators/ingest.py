"""Resumable, size-bounded ingest of landed monthly trip files into the month-partitioned store.

Planning uses file listings only: candidate months, months already stored, landed files and the
size budget (see ``operators.months``). Loading reads each landed layout with its own schema, keeps
the rows of the months to load, cleans them, and writes the kept rows partitioned by
``source_month`` with dynamic partition overwrite. Rows read and kept per month are gathered with
``DataFrame.observe`` during that same write, so the data is scanned once.

Resumability: a month is skipped when the store already holds a data file for it. Each written
month's partition is replaced as a whole at job commit, so a stopped run leaves whole months or
none, and a rerun loads exactly the months still missing. A second run writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilake.functions.months import in_month_files, month_from_file_name
from taxilake.operators import layout, months
from taxilake.operators.cleaning import complete, conform_layout, layout_problems
from taxilake.operators.rollup import refresh_rollup
from taxilake.schema import CLEAN_TRIP_COLUMNS
from taxilake.session import qualify, unsorted_folders
from taxilake.sources.listings import list_files, rebase_listing

# Most months written by one job (see ``load_months``).
MONTHS_PER_JOB = 24

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("source_month", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_kept", T.LongType(), True),
        T.StructField("rows_dropped", T.LongType(), True),
    ]
)


@dataclass
class MonthPlan:
    source_month: int
    stored: bool
    landed: bool
    admitted: bool | None


def store_listing(spark: SparkSession, store_path: str, catalogued: DataFrame | None, store_root: str) -> DataFrame:
    """Listing of the store: a catalogued inventory (paths under ``store_root``) plus the files
    actually present below ``store_path``, re-rooted under ``store_root``."""
    real = list_files(spark, store_path)
    real = rebase_listing(real, layout.normalise_root(qualify(spark, store_path)), layout.normalise_root(store_root))
    return real if catalogued is None else catalogued.unionByName(real)


def plan_months(
    spark: SparkSession, landed_listing: DataFrame, stored_listing: DataFrame, *, store_root: str, landing_root: str,
    min_year: int, year: int, budget_bytes: int,
) -> list[MonthPlan]:
    """Per candidate month: stored, landed and admitted under the budget (month metadata only)."""
    files = layout.data_files(stored_listing, store_root)
    stored = months.stored_months(files)
    landed = months.landed_months(landed_listing, landing_root)
    candidates = months.candidate_months(spark, min_year, year)
    pending = months.pending_months(candidates, stored, landed)
    stored_bytes = layout.dataset_size(files).select("total_bytes").scalar()
    budget = months.months_within_budget(pending, stored_bytes, budget_bytes).select("source_month", "admitted")
    plan = (
        candidates.join(stored.withColumn("stored", F.lit(True)), "source_month", "left")
        .join(landed.select("source_month", F.lit(True).alias("landed")), "source_month", "left")
        .join(budget, "source_month", "left")
        .orderBy(F.col("source_month").desc())
    )
    return [
        MonthPlan(r.source_month, bool(r.stored), bool(r.landed), r.admitted)
        for r in plan.collect()
    ]


def _layout_months(raw: DataFrame) -> DataFrame:
    return raw.select(month_from_file_name(F.col("source_file")).alias("source_month")).distinct()


def load_months(layouts: list[DataFrame], wanted: list[int], store_path: str) -> tuple[dict[int, tuple[int, int]], set[int]]:
    """Clean and write the rows of the ``wanted`` months into the store, one pass per chunk of months.

    Returns rows ``(read, kept)`` per loaded month and the months whose layout cannot be conformed
    (those are not loaded). Kept rows are written partitioned by ``source_month`` with dynamic
    partition overwrite, so each month's partition is swapped in whole at commit.
    """
    good, rejected_months = [], set()
    for raw in layouts:
        if layout_problems(raw.schema):
            if wanted:
                found = _layout_months(raw).where(F.col("source_month").isin(wanted)).collect()
                rejected_months.update(r.source_month for r in found)
        else:
            good.append(raw)
    to_load = [m for m in wanted if m not in rejected_months]
    counts: dict[int, tuple[int, int]] = {m: (0, 0) for m in to_load}
    if not to_load or not good:
        return counts, rejected_months
    # Months are loaded in chunks: each write job observes two counters per month of its chunk, so
    # the work per row stays bounded however long the backlog is.
    for start in range(0, len(to_load), MONTHS_PER_JOB):
        chunk = to_load[start:start + MONTHS_PER_JOB]
        conformed = [conform_layout(raw.where(in_month_files(F.col("source_file"), chunk))) for raw in good]
        counts.update(_write_months(reduce(DataFrame.unionByName, conformed), chunk, store_path))
    return counts, rejected_months


def _write_months(conformed: DataFrame, chunk: list[int], store_path: str) -> dict[int, tuple[int, int]]:
    rows = conformed.where(F.col("source_month").isin(chunk))
    metrics = []
    for m in chunk:
        this = F.col("source_month") == m
        metrics += [F.count_if(this).alias(f"read_{m}"), F.count_if(this & complete()).alias(f"kept_{m}")]
    observation = Observation("load_months")
    observed = rows.observe(observation, *metrics)
    kept = observed.where(complete()).select(*CLEAN_TRIP_COLUMNS)
    # A task reads a bounded part of the landed files, so its open files hold no more than that.
    with unsorted_folders(rows.sparkSession, len(chunk)):
        (
            kept.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_month")
            .parquet(store_path)
        )
    got = observation.get
    return {m: (int(got[f"read_{m}"]), int(got[f"kept_{m}"])) for m in chunk}


def ingest_months(
    spark: SparkSession,
    layouts: list[DataFrame],
    landed_listing: DataFrame,
    stored_listing: DataFrame,
    store_path: str,
    *,
    store_root: str,
    landing_root: str,
    min_year: int,
    year: int,
    budget_bytes: int,
    unreadable_months: set[int] | None = None,
    rollup_path: str | None = None,
) -> DataFrame:
    """Load every pending, landed, admitted month; return one status row per candidate month.

    Status, in order of precedence: ``present`` (already stored), ``missing`` (no landed file),
    ``over_budget`` (not admitted), ``rejected`` (its layout lacks a trip column or holds an
    unconvertible type, or its file is among ``unreadable_months``), ``empty`` (no rows before or
    after cleaning), else ``loaded``. Row counts are given for loaded and empty months and NULL
    otherwise. With ``rollup_path``, the tip rollup there is brought up to date with the store, months of
    earlier runs included.
    """
    plan = plan_months(
        spark, landed_listing, stored_listing, store_root=store_root, landing_root=landing_root,
        min_year=min_year, year=year, budget_bytes=budget_bytes,
    )
    unreadable = unreadable_months or set()
    wanted = [p.source_month for p in plan if not p.stored and p.landed and p.admitted and p.source_month not in unreadable]
    counts, rejected_months = load_months(layouts, wanted, store_path)
    rejected_months |= unreadable
    if rollup_path:
        refresh_rollup(spark, store_path, rollup_path)

    out = []
    for p in plan:
        if p.stored:
            out.append((p.source_month, "present", None, None, None))
        elif not p.landed:
            out.append((p.source_month, "missing", None, None, None))
        elif not p.admitted:
            out.append((p.source_month, "over_budget", None, None, None))
        elif p.source_month in rejected_months:
            out.append((p.source_month, "rejected", None, None, None))
        else:
            read, kept_n = counts.get(p.source_month, (0, 0))
            status = "loaded" if kept_n > 0 else "empty"
            out.append((p.source_month, status, read, kept_n, read - kept_n))
    return spark.createDataFrame(out, STATUS_SCHEMA)


UNTIL_BUDGET_SCHEMA = T.StructType(
    [
        T.StructField("source_month", T.IntegerType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("bytes_before", T.LongType(), True),
        T.StructField("rows_read", T.LongType(), True),
        T.StructField("rows_kept", T.LongType(), True),
    ]
)


def ingest_until_budget(
    spark: SparkSession,
    read_month: Callable[[int], list[DataFrame]],
    landed_listing: DataFrame,
    catalogued: DataFrame | None,
    store_path: str,
    *,
    store_root: str,
    landing_root: str,
    min_year: int,
    year: int,
    budget_bytes: int,
) -> DataFrame:
    """Load pending landed months newest first, one month per job, re-measuring the store after each.

    Before each month the store is listed again and its real size summed; once it reaches
    ``budget_bytes`` loading stops and the remaining months are reported ``over_budget``. Unlike
    ``ingest_months``, which plans the budget once from source-file sizes, this follows the size
    actually written. Status per candidate month: present, missing, loaded, empty, rejected or
    over_budget; ``bytes_before`` is the measured store size before the month was considered.
    ``read_month`` gives the layouts that hold a month; a month without any that can be read is rejected.
    """
    def measured_bytes() -> int:
        listing = store_listing(spark, store_path, catalogued, store_root)
        return int(layout.dataset_size(layout.data_files(listing, store_root)).first()["total_bytes"])

    # Which months are stored and landed does not change while loading; only the size does.
    listing = store_listing(spark, store_path, catalogued, store_root)
    plan = plan_months(
        spark, landed_listing, listing, store_root=store_root, landing_root=landing_root,
        min_year=min_year, year=year, budget_bytes=budget_bytes,
    )
    todo = [p.source_month for p in plan if not p.stored and p.landed]
    results: dict[int, tuple] = {}
    for i, month in enumerate(todo):
        stored_bytes = measured_bytes()
        if stored_bytes >= budget_bytes:
            for m in todo[i:]:
                results[m] = (m, "over_budget", stored_bytes, None, None)
            break
        layouts = read_month(month)
        counts, rejected = load_months(layouts, [month], store_path)
        if month in rejected or not layouts:
            results[month] = (month, "rejected", stored_bytes, None, None)
        else:
            read, kept_n = counts.get(month, (0, 0))
            results[month] = (month, "loaded" if kept_n else "empty", stored_bytes, read, kept_n)
    for p in plan:
        if p.source_month not in results:
            results[p.source_month] = (p.source_month, "present" if p.stored else "missing", None, None, None)
    rows = sorted(results.values(), key=lambda r: -r[0])
    return spark.createDataFrame(rows, UNTIL_BUDGET_SCHEMA)
