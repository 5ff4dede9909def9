"""Session helpers: where jobs may write their intermediate and output folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Size of the batches in which Python steps get their rows.
ARROW_BYTES = "4m"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also set as Spark's checkpoint folder.

    Jobs that write (ingest, compaction, streams, quarantines) and ``DataFrame.checkpoint()`` put
    their folders below it, so on a cluster they land on shared storage that survives the loss of
    an executor. The setting belongs to whoever builds the session (spark-defaults,
    ``spark-submit --conf``). Only a local session without it gets a scratch folder of its own; a
    cluster session without it is refused, since a machine-local folder is not shared.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder (HDFS, object store) before running writing jobs"
            )
        root = tempfile.mkdtemp(prefix="taxilake-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder below the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/taxilake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shuffles_removed(spark: SparkSession):
    """Within it, the shuffle files of a query are deleted when it ends, not when Spark's driver collects its garbage.

    For queries that run once: a second run would shuffle again.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def unsorted_folders(spark: SparkSession, most: int):
    """Within it, a task that writes rows into up to ``most`` partition folders keeps a file open in each, and sorts no rows.

    A sort would hold the task's rows in memory. Spark begins to sort as soon as a task has as many files open as the setting
    says, not when it needs one more.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most + 1))


def materialize(df, name: str):
    """Write ``df`` as Parquet to a new folder below the checkpoint root and read it back.

    Cuts the lineage with a single computation (``DataFrame.checkpoint`` computes its input once to
    count it and again to save it), and the written table survives the loss of executors. What was shuffled for it is
    deleted at once. Python steps get their rows in batches of a few MB, of which a task holds several copies.
    """
    path = new_work_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession), setting(df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BYTES):
        df.write.mode("errorifexists").parquet(path)
    table = df.sparkSession.read.parquet(path)
    table._written_to = path
    return table


def discard(table) -> None:
    """Delete a table that :func:`materialize` wrote in this session and that nothing reads any more."""
    path = table._written_to
    hpath = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (such as ``file:/x`` or ``hdfs://nn/x``), as listings report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder a new name, which must not exist yet."""
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p) for p in (path, new_path))
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())
