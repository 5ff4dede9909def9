"""Shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone. No ring table is kept, and when
shards are appended only the documents that belong into the new ones move, which is the least possible.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.operators.ordering import global_index
from taxilake.session import materialize


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in ``range(shards)`` of each 64-bit key.

    A key's shard is the last of its pseudo-random jumps 0 = j0 < j1 < ... that lies below
    ``shards``. The next jump after shard b exceeds n with probability (b + 1) / n.
    """
    state = np.asarray(keys).astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state)) if shards > 1 else np.arange(0)
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        jump = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = jump < shards
        moving = moving[inside]
        shard[moving] = jump[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column with the shard of a key of any type; equal keys, NULL included, share a shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document into one of ``shards`` shards by its id and number it within its shard.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within the shard, by id) and ``grown_shard`` (the shard if one more is
    appended). A NULL text counts as an empty one; rows with equal or NULL ids share a shard; an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),  # spreads rows that are equal in all else
    )
    placed = materialize(
        rows.select("*", shard_of(F.col("doc_id"), shards).alias("shard"), shard_of(F.col("doc_id"), shards + 1).alias("grown_shard")),
        "shards",
    )
    numbered = global_index(placed, [F.col("shard"), F.col("doc_id"), F.col("text_crc32"), F.col("row")], "position")
    first = numbered.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return numbered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"), "grown_shard"
    )
