"""A trip store that changes in one step and keeps its old versions.

Data folders are only ever added, one per write, with a subfolder per month. A version is a small table that lists the month
folders that belong to it; it appears by a rename once all its data is written. Readers therefore see a whole version,
a write that fails leaves the current one as it was, and restoring a version copies only its list.
One writer at a time.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.functions.paths import below_root
from taxilake.operators.layout import MAX_FILE_BYTES, normalise_root
from taxilake.schema import CLEAN_TRIP_COLUMNS, CLEAN_TRIP_SCHEMA
from taxilake.session import qualify, rename
from taxilake.sources.listings import list_files

VERSION_COLUMNS = "source_month int, write string"


class VersionedStore:
    """The versions of a trip store in the folder ``path``; they are numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify(spark, path).rstrip("/")

    def current(self) -> int:
        """Number of the newest version, 0 if there is none."""
        names = list_files(self.spark, f"{self.path}/versions").select(F.regexp_extract("path", r"/version-([0-9]+)/[^/]*\z", 1).try_cast("int").alias("number"))
        return names.agg(F.max("number")).first()[0] or 0

    def _folders(self, version: int) -> list[tuple[int, str]]:
        """Month and write of every folder of a version: as many as months, unless several writes added to one."""
        if not version:
            return []
        return [tuple(r) for r in self.spark.read.schema(VERSION_COLUMNS).parquet(f"{self.path}/versions/version-{version}").collect()]

    def read(self, version: int | None = None) -> DataFrame:
        """The clean trips of a version, by default the newest."""
        return self._read(self._folders(self.current() if version is None else version))

    def _read(self, folders: list[tuple[int, str]]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], CLEAN_TRIP_SCHEMA)
        paths = [f"{self.path}/data/write={write}/source_month={month}" for month, write in folders]
        return self.spark.read.option("basePath", f"{self.path}/data").parquet(*paths).select(*CLEAN_TRIP_COLUMNS)

    def _publish(self, folders: list[tuple[int, str]]) -> int:
        number = self.current() + 1
        staged = f"{self.path}/versions/_staged-{uuid.uuid4().hex}"
        self.spark.createDataFrame(folders, VERSION_COLUMNS).coalesce(1).write.parquet(staged)
        rename(self.spark, staged, f"{self.path}/versions/version-{number}")
        return number

    def _written(self, write: str) -> list[tuple[int, str]]:
        root = normalise_root(f"{self.path}/data/write={write}")
        month = F.regexp_extract(below_root(F.col("path"), root), r"^source_month=([0-9]+)/", 1).try_cast("int")
        return [(r.month, write) for r in list_files(self.spark, root).select(month.alias("month")).where("month is not null").distinct().collect()]

    def add(self, trips: DataFrame) -> int:
        """Add clean trips to those of the newest version."""
        write = uuid.uuid4().hex
        trips.select(*CLEAN_TRIP_COLUMNS).sortWithinPartitions("source_month").write.partitionBy("source_month").parquet(f"{self.path}/data/write={write}")
        return self._publish(self._folders(self.current()) + self._written(write))

    def remove_months(self, months: list[int]) -> int:
        """Leave out whole months; their data stays for older versions."""
        return self._publish([f for f in self._folders(self.current()) if f[0] not in months])

    def restore(self, version: int) -> int:
        """Make an old version the newest one again."""
        return self._publish(self._folders(version))

    def compact(self, max_bytes: int = MAX_FILE_BYTES) -> int:
        """Merge the files of every month that has more than its size calls for.

        Tasks take over whole ranges of the old files, so no row is shuffled.
        """
        folders = self._folders(self.current())
        root = normalise_root(f"{self.path}/data")
        place = below_root(F.col("path"), root)
        listed = list_files(self.spark, f"{self.path}/data").select(
            F.regexp_extract(place, r"^write=([^/]+)/source_month=([0-9]+)/", 2).try_cast("int").alias("source_month"),
            F.regexp_extract(place, r"^write=([^/]+)/", 1).alias("write"), "bytes",
        )
        own = self.spark.createDataFrame(folders, VERSION_COLUMNS)
        sizes = listed.join(own, ["source_month", "write"]).groupBy("source_month").agg(F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))
        write = uuid.uuid4().hex
        merged = set()
        for month, files, size in sizes.collect():
            wanted = math.ceil(size / max_bytes)
            if files > wanted:
                rows = self._read([f for f in folders if f[0] == month]).drop("source_month")
                rows.coalesce(wanted).write.parquet(f"{root}write={write}/source_month={month}")
                merged.add(month)
        return self._publish([f for f in folders if f[0] not in merged] + [(month, write) for month in sorted(merged)])
