"""Arrow-batched Python steps: a function over whole documents, applied batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of input that a function gets at once.
PART_BYTES = 4 << 20


def text_bytes(column: str) -> Column:
    """The UTF-8 bytes of a text column; NULL stays NULL."""
    return F.col(column).cast("string").cast("binary")


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str, part_bytes: int = PART_BYTES) -> DataFrame:
    """Apply ``function`` to the Arrow batches of ``df``, in parts of about ``part_bytes``; it returns the output columns by name.

    A task holds one batch at a time, so its memory does not depend on the size of the table.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(batch.num_rows * part_bytes // max(batch.nbytes, 1), 1)
            for start in range(0, batch.num_rows, rows):
                if out := function(batch.slice(start, rows)):
                    yield pa.RecordBatch.from_arrays([_array(out[n]) for n in names], names=names)
        pa.default_memory_pool().release_unused()  # the process goes on to other tasks

    return df.mapInArrow(run, schema)


def _array(values) -> pa.Array:
    return values if isinstance(values, pa.Array) else pa.array(values)
