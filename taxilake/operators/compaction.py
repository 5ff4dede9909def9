"""Rewrite a Parquet dataset toward files of a target size band, into a new folder.

Files within ``[min_bytes, max_bytes]`` are carried over unchanged (byte copies, done in parallel by
Spark tasks). The rows of all out-of-band files of one partition (``source_month=...`` folder, or
the root of a flat dataset) are rewritten into ``ceil(their bytes / max_bytes)`` Snappy Parquet
files. Rows go to output files by a deterministic hash of their stored identity (file, row
position) and ``repartitionById``, so each output file is written by exactly one task and a retried
task routes every row exactly as before. The input folder is never modified.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.paths import below_root
from taxilake.operators.layout import MAX_FILE_BYTES, MIN_FILE_BYTES, classify, normalise_root
from taxilake.session import materialize, path_exists, qualify, rename
from taxilake.sources.listings import list_files


@dataclass
class CompactionResult:
    output_path: str
    kept_files: int
    rewritten_files: int
    rewritten_bytes: int
    output_files: int


def copy_files(spark: SparkSession, pairs: list[tuple[str, str]]) -> int:
    """Copy files byte for byte, spread over Spark tasks; returns the number copied."""
    if not pairs:
        return 0

    # Self-contained so that executors need nothing from this package to run it.
    def copy_batches(batches):
        import pandas as pd
        import pyarrow.fs as pafs

        def arrow_uri(path):
            # Hadoop writes local paths as file:/x; Arrow expects file:///x.
            if path.startswith("file:/") and not path.startswith("file:///"):
                return "file:///" + path[len("file:/"):].lstrip("/")
            return path

        for pdf in batches:
            sizes = []
            for src, dst in zip(pdf["src"], pdf["dst"]):
                src_fs, src_path = pafs.FileSystem.from_uri(arrow_uri(src))
                dst_fs, dst_path = pafs.FileSystem.from_uri(arrow_uri(dst))
                dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                pafs.copy_files(src_path, dst_path, source_filesystem=src_fs, destination_filesystem=dst_fs)
                sizes.append(dst_fs.get_file_info(dst_path).size)
            yield pd.DataFrame({"dst": pdf["dst"], "bytes": sizes})

    df = spark.createDataFrame(pairs, "src string, dst string").repartition(len(pairs))
    return df.mapInPandas(copy_batches, "dst string, bytes bigint").count()


def stored_files(listing: DataFrame, root: str) -> DataFrame:
    """Every non-empty Parquet file that Spark reads below ``root``: ``path``, ``bytes`` and its ``folder``.

    Any partition folder counts, also the one of NULL values; names starting with '_' or '.' do not.
    """
    below = below_root(F.col("path"), root)
    visible = below.rlike(r"\.parquet\z") & ~below.rlike(r"(^|/)[_.]") & (F.col("bytes") > 0)
    folder = F.regexp_replace(below, r"[^/]*\z", "")
    return listing.where(F.coalesce(visible, F.lit(False))).select("path", "bytes", folder.alias("folder"))


def compact_dataset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    min_bytes: int = MIN_FILE_BYTES,
    max_bytes: int = MAX_FILE_BYTES,
) -> CompactionResult:
    """Write a compacted copy of the Parquet dataset at ``input_path`` into the new folder ``output_path``.

    One partition folder is rewritten after the other, so the driver holds the file names of one at a
    time. The copy is built under another name next to ``output_path`` and renamed when it is complete, so
    a run that stops early leaves nothing that looks finished.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"{output_path} exists; compaction writes into a new folder")
    root = normalise_root(qualify(spark, input_path))
    staging = f"{output_path.rstrip('/')}.incomplete-{uuid.uuid4().hex[:12]}"
    out_root = normalise_root(qualify(spark, staging))
    files = materialize(classify(stored_files(list_files(spark, input_path), root), min_bytes, max_bytes), "compaction-files")
    result = CompactionResult(output_path, 0, 0, 0, 0)
    for folder in [r.folder for r in files.select("folder").distinct().orderBy("folder").collect()]:
        listed = files.where(F.col("folder") == folder).collect()
        keep = [r.path for r in listed if r.action == "keep"]
        rewrite = [r for r in listed if r.action != "keep"]
        if rewrite:
            size = sum(r.bytes for r in rewrite)
            outputs = math.ceil(size / max_bytes)
            rows = spark.read.parquet(*[r.path for r in rewrite])
            part = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(outputs)).cast("int")
            rows.repartitionById(outputs, part).write.mode("append").option("compression", "snappy").parquet(out_root + folder)
            result.rewritten_files += len(rewrite)
            result.rewritten_bytes += size
            result.output_files += outputs
        result.kept_files += copy_files(spark, [(path, out_root + path[len(root):]) for path in keep])
    if not result.kept_files + result.rewritten_files:
        spark.read.parquet(input_path).limit(0).write.parquet(staging)
    rename(spark, staging, output_path)
    return result


def compact_until_in_band(
    spark: SparkSession, input_path: str, work_path: str, min_bytes: int = MIN_FILE_BYTES, max_bytes: int = MAX_FILE_BYTES
) -> list[CompactionResult]:
    """Repeat ``compact_dataset`` passes (each into ``work_path/pass-<k>``) until every data file is in
    band or a pass would change nothing. Returns one result per pass run."""
    results: list[CompactionResult] = []
    current = input_path
    while True:
        root = normalise_root(qualify(spark, current))
        files = classify(stored_files(list_files(spark, current), root), min_bytes, max_bytes)
        groups = files.where(F.col("action") != "keep").groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
        # A pass that would rewrite k files into k files of equal size changes nothing.
        changing = groups if not results else groups.where(F.col("files") != F.ceil(F.col("bytes") / max_bytes))
        if not changing.limit(1).count():
            return results
        results.append(compact_dataset(spark, current, f"{work_path.rstrip('/')}/pass-{len(results) + 1}", min_bytes, max_bytes))
        current = results[-1].output_path


def passes_table(spark: SparkSession, results: list[CompactionResult]) -> DataFrame:
    """One row per compaction pass: its number from 1, files kept and rewritten, bytes rewritten and files written for them."""
    rows = [(i, r.kept_files, r.rewritten_files, r.rewritten_bytes, r.output_files) for i, r in enumerate(results, 1)]
    return spark.createDataFrame(rows, "pass int, kept_files long, rewritten_files long, rewritten_bytes long, output_files long")
