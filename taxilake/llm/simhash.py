"""SimHash near-duplicates: fingerprints within a few bits of each other, joined on shared blocks.

A fingerprint of 64 bits is cut into blocks. If two fingerprints differ in at most d bits, at most d
blocks differ, so with d + 2 blocks at least two whole blocks agree. Fingerprints are therefore joined on
every pair of blocks, and the join's candidates are verified by their Hamming distance.

A family of thousands of near copies shares its blocks, and comparing all its pairs would grow with the
square of its size. In such crowded buckets fingerprints are linked through the values next to them:
two of them are within two bits exactly if some value is within one bit of both.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taxilake.llm.arrow import map_batches, text_bytes
from taxilake.llm.components import connected_components
from taxilake.session import materialize

BITS = 64
#: Buckets of up to so many fingerprints are compared pair by pair.
SMALL_BUCKET = 8


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one whole text over its lower-case word shingles, repeats included; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = partial(xxh64_intdigest, seed=42)
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(line[a:b]) for a, b in spans], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):  # bounds the memory that the bits of a very long text take
        block = hashes[part : part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``doc_id`` and ``fingerprint`` (a signed 64-bit integer), one per input row."""
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
        return {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(values.view(np.int64))}

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _blocks(count: int) -> list[int]:
    """Masks of ``count`` blocks that together cover all bits."""
    edges = [BITS * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]


def near_links(values: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``high``, ``low`` that connect all distinct values of ``fingerprint`` within ``max_bits`` bits.

    Within crowded buckets not every close pair has a link of its own, but close values are always
    connected. ``max_bits`` is 0, 1 or 2.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = [a | b for a, b in combinations(_blocks(max_bits + 2), 2)]
    value = F.col("fingerprint")
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), value.bitwiseAND(F.lit(_signed(mask)).cast("long")).alias("bits")) for i, mask in enumerate(masks)
    ]))
    members = values.select(value, keys.alias("key")).select("fingerprint", "key.blocks", "key.bits")
    sizes = members.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(members.join(sizes, ["blocks", "bits"]), "simhash-buckets")

    small = members.where(F.col("size") <= SMALL_BUCKET).drop("size")
    other = small.withColumnRenamed("fingerprint", "low")
    pairs = small.withColumnRenamed("fingerprint", "high").join(other, ["blocks", "bits"]).where("high > low")
    verified = pairs.where(F.bit_count(F.col("high").bitwiseXOR(F.col("low"))) <= max_bits).select("high", "low")

    crowded = members.where(F.col("size") > SMALL_BUCKET).select("fingerprint").distinct()
    if max_bits == 0:
        return verified
    # Values within one bit: for a distance of two the value between them, for one the other itself.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)).cast("long") for i in range(BITS)])
    around = crowded.select("fingerprint", F.explode(flips).alias("flip"))
    around = around.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    if max_bits == 1:
        around = around.select("fingerprint", "between").join(crowded.select(F.col("fingerprint").alias("between")), "between", "left_semi")
        return verified.union(around.select(F.col("fingerprint").alias("high"), F.col("between").alias("low")))
    least = around.groupBy("between").agg(F.min("fingerprint").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return verified.union(around.join(least, "between").where("fingerprint != low").select(F.col("fingerprint").alias("high"), "low"))


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed integer) and ``component_id``, the
    smallest id that can be reached. Texts without words, NULL included, have fingerprint 0 and are linked
    like any other. A NULL id gets the component of its text; repeated rows share theirs; an empty table
    gives an empty result.
    """
    prints = materialize(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    values = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-values")
    roots = connected_components(near_links(values.select("fingerprint"), max_bits))
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
