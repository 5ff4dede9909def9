"""File-layout planning over listings of ``(path, bytes, modified_at)``.

A listing may come from ``sources.listings.list_files`` (a real directory) or from a catalogued
inventory table. Everything here is plain column logic and aggregation over the listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.functions.paths import below_root, month_directory

# Target file size band: files below MIN are merged, above MAX split; both bounds are in band.
MIN_FILE_BYTES = 128 * 1024**2
MAX_FILE_BYTES = 256 * 1024**2

# Below the root: an optional source_month=DIGITS directory, then one name that does not start with
# '_' or '.' and ends in '.parquet'.
DATA_FILE_PATTERN = r"^(source_month=[0-9]+/)?[^/_.][^/]*\.parquet\z"


def normalise_root(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def data_files(listing: DataFrame, root: str) -> DataFrame:
    """The Parquet data files of the dataset at ``root``: ``(path, bytes, modified_at, source_month)``.

    A data file lies directly under the root or under one ``source_month=DIGITS`` directory, has a
    name ending in '.parquet', and no part below the root starts with '_' or '.' (so staging,
    temporary, hidden and marker files are left out). Zero-byte files count. ``source_month`` is the
    directory's DIGITS, NULL for files directly under the root.
    """
    root = normalise_root(root)
    rel = below_root(F.col("path"), root)
    return listing.where(F.coalesce(rel.rlike(DATA_FILE_PATTERN), F.lit(False))).select(
        "path", "bytes", "modified_at", month_directory(rel).alias("source_month")
    )


def size_action(nbytes: Column, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES) -> Column:
    """'merge' below ``min_bytes``, 'keep' within ``[min_bytes, max_bytes]``, 'split' above ``max_bytes``."""
    return F.when(nbytes < min_bytes, F.lit("merge")).when(nbytes <= max_bytes, F.lit("keep")).otherwise(F.lit("split"))


def classify(files: DataFrame, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    return files.withColumn("action", size_action(F.col("bytes"), min_bytes, max_bytes))


def _action_counts() -> list[Column]:
    return [F.count_if(F.col("action") == a).alias(f"{a}_files") for a in ("merge", "keep", "split")]


def compaction_plan(classified: DataFrame, max_bytes: int = MAX_FILE_BYTES) -> DataFrame:
    """One row: files per action, bytes to rewrite (merge + split files) and output files needed."""
    rewrite = F.coalesce(F.sum(F.when(F.col("action") != "keep", F.col("bytes"))), F.lit(0)).cast("bigint")
    plan = classified.agg(*_action_counts(), rewrite.alias("rewrite_bytes"))
    return plan.withColumn("output_files", F.ceil(F.col("rewrite_bytes") / F.lit(max_bytes)).cast("bigint"))


def store_layout(classified: DataFrame) -> DataFrame:
    """Per source month: files, total bytes and files per action."""
    return classified.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("total_bytes"), *_action_counts()
    )


def dataset_size(files: DataFrame) -> DataFrame:
    """One row: file count, total bytes (0 when empty) and GiB."""
    total = F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")
    out = files.agg(F.count(F.lit(1)).alias("files"), total.alias("total_bytes"))
    return out.withColumn("total_gib", F.col("total_bytes") / F.lit(float(1024**3)))
