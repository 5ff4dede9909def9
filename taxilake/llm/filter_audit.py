"""What each filter of a set removes, for every order in which the filters can run.

The sets of filters that have already run form a lattice: from each set, an edge leads to every set with one filter more.
An order of all filters is a path from the empty set to the full one. What a filter removes depends only on the edge, not
on how the path came there, so a corpus is first reduced to counts per set of failed filters, then to removals per
edge. Counting forwards how many paths reach a set, and backwards how many lead on from it, weights every edge with
the number of orders that use it: the weighted removals are a filter's Shapley value. The steps of a single order
are read from the same edges.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.arrow import map_batches, text_bytes
from taxilake.session import materialize

#: A: short; B: few different words; C: many capitals; D: markup; E: the text of an earlier document.
FILTERS = "ABCDE"
_MARKUP = re.compile(rb"[#$%&*|]")
_NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
_CONTINUATION = bytes(range(0x80, 0xC0))


def failed_filters(text: bytes) -> int:
    """The filters A to D that a text fails, as bits in their order."""
    words = text.split()
    capitals, characters = len(text.translate(None, _NO_CAPITALS)), len(text.translate(None, _CONTINUATION))
    fails = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * characters, _MARKUP.search(text)
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def path_weights(filters: int) -> dict[tuple[int, int], int]:
    """How many orders of all filters use each edge, given as the set that has run (as bits) and the filter that runs next."""
    full = (1 << filters) - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in reversed(range(full)):
        leave[state] = sum(leave[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return {(state, f): reach[state] * leave[state | 1 << f] for state in range(full) for f in range(filters) if not state >> f & 1}


def order_steps(counts: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """Every step of every order of the filters.

    ``counts`` has a row for each set of failed filters and the columns all, good and toxic documents.
    """
    sets = np.arange(len(counts))
    total = int(counts[:, 0].sum())
    weights = path_weights(len(filters))
    removed = {(state, f): counts[(sets & state == 0) & (sets >> f & 1 == 1)].sum(axis=0).tolist() for state, f in weights}
    shapley = [sum(weights[edge] * removed[edge][0] for edge in weights if edge[1] == f) for f in range(len(filters))]
    rows = []
    for order in permutations(range(len(filters))):
        state, kept = 0, total
        for step, f in enumerate(order, 1):
            gone, good, toxic = removed[state, f]
            kept -= gone
            rows.append(("".join(filters[i] for i in order), step, kept, gone, removed[0, f][0] - gone, int(counts[1 << f, 0]), good, toxic, shapley[f]))
            state |= 1 << f
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Documents per ``part`` and set of ``failed`` filters (as bits), and how many of them are labelled good and toxic."""
    kind = docs.schema[id_col].dataType.simpleString()

    def judge(batch: pa.RecordBatch) -> dict:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        digests = pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())
        return {"doc_id": batch.column("doc_id"), "part": batch.column("part"), "failed": pa.array(map(failed_filters, texts), pa.int32()), "digest": digests}

    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    texts = docs.select(F.col(id_col).alias("doc_id"), part, text_bytes(text_col).alias("text"))
    rows = materialize(map_batches(texts, judge, f"doc_id {kind}, part string, failed int, digest binary"), "failed-filters")
    # The first document of a text is found again by text and id together, so no join key is more frequent than an id.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "same")
    is_first = (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first"))
    copy = F.when(F.col("same").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    judged = rows.join(firsts, is_first, "left").select("doc_id", "part", F.col("failed").bitwiseOR(copy).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("of")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(marks, F.col("doc_id") == F.col("of"), "left")
    return marked.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Report every step of all 120 orders of the five filters, for each value of ``part_col`` (NULL counts as empty).

    Columns: ``part``, ``filter_order``, ``step``, then documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter, but removed before), ``unique_fails`` (failing no other), ``good_lost`` and ``toxic_lost`` (removed by
    it and labelled so), and ``shapley``, the filter's removals summed over all orders. ``labels`` has the columns ``doc_id``,
    ``quality`` and ``toxic``; repeated labels count once, 1 before 0. NULL texts are empty and long ones read whole. Of equal
    rows with the smallest id of a text none is a copy; a row without an id is one if any row with an id has its text. An
    empty table gives an empty result.
    """
    def steps(key: tuple, counted: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(FILTERS), 3), np.int64)
        counts[counted["failed"]] = counted[["documents", "good", "toxic"]]
        found = order_steps(counts)
        found.insert(0, "part", key[0])
        return found

    # A part has at most 32 rows here, one per set of failed filters.
    schema = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return failure_counts(docs, labels, id_col, text_col, part_col).groupBy("part").applyInPandas(steps, schema)
