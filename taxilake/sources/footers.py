"""Parquet footers, read by Spark tasks: row counts and column layouts without reading any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

FOOTER_COLUMNS = "path string, rows bigint, row_groups bigint, layout string"


def read_footers(files: DataFrame) -> DataFrame:
    """Read the footer of every file in the column ``path``.

    Returns ``path``, ``rows``, ``row_groups`` and ``layout``, which is equal for files with the same columns and types. A file
    that is no Parquet file, or is cut short, has NULL in all but ``path``. A storage that does not answer fails the job.
    Only the end of each file is fetched, through Arrow's file systems.
    """
    # Self-contained so that executors need nothing from this package to run it.
    def footer(path: str) -> tuple:
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        # Hadoop writes local paths as file:/x; Arrow expects file:///x.
        uri = "file:///" + path[len("file:"):].lstrip("/") if path.startswith("file:") else path
        system, name = pafs.FileSystem.from_uri(uri)
        with system.open_input_file(name) as file:
            size = file.size()
            tail = file.read_at(8, size - 8) if size >= 12 else b""
            length = int.from_bytes(tail[:4], "little") + 8
            if tail[4:] != b"PAR1" or length > size:
                return path, None, None, None
            end = file.read_at(length, size - length)
        try:
            found = pq.read_metadata(pa.BufferReader(b"PAR1" + end))
        except (pa.ArrowException, OSError):  # the bytes are here, so they are at fault
            return path, None, None, None
        columns = [found.schema.column(i) for i in range(len(found.schema))]
        layout = ", ".join(f"{c.path} {c.physical_type} {c.logical_type}" for c in columns)
        return path, found.num_rows, found.num_row_groups, layout

    def read(batches):
        import pandas as pd

        for batch in batches:
            rows = pd.DataFrame([footer(path) for path in batch["path"]], columns=["path", "rows", "row_groups", "layout"])
            yield rows.astype({"rows": "Int64", "row_groups": "Int64"})

    return files.select("path").mapInPandas(read, FOOTER_COLUMNS)
