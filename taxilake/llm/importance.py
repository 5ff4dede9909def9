"""Draw documents that resemble a target collection (importance resampling over hashed word features).

Both collections are reduced to counts in a fixed number of feature buckets. The log ratio of a bucket's share in
the target to its share in the corpus is the gain of its features, kept in one small array that scores every text.
Adding Gumbel noise to the scores and taking the highest draws documents without replacement, each with a chance in
proportion to the exponential of its weight. The noise depends on the document's id alone, so reruns draw the same.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.arrow import map_batches, text_bytes
from taxilake.llm.radix import radix_places
from taxilake.session import materialize

BUCKETS = 10_000
#: Gains, weights and noise are whole numbers, in thousandths.
SCALE = 1000
#: ASCII letters in lower case, digits and all bytes beyond ASCII; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def feature_buckets(text: bytes | None, run_words: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run of up to ``run_words`` of them."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = words + [b" ".join(words[i : i + size]) for size in range(2, run_words + 1) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", run_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batch: pa.RecordBatch) -> dict:
        total = np.zeros(buckets, np.int64)
        for text in batch.column("text").to_pylist():
            total += np.bincount(feature_buckets(text, run_words, buckets)[1], minlength=buckets)
        found = np.flatnonzero(total)
        return {"bucket": pa.array(found.astype(np.int32)), "features": pa.array(total[found])}

    counted = map_batches(texts.select(text_bytes(text_col).alias("text")), count, "bucket int, features long")
    total = np.zeros(buckets, np.int64)
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        total[bucket] = features
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of every bucket's smoothed share in the target to that in the corpus, in thousandths, floored."""
    sizes = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(SCALE * math.log((t + 1) * sizes[0] / ((s + 1) * sizes[1]))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, run_words: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of words and features of every text and its weight, the floored mean gain of its features (0 without any)."""
    kind = docs.schema[id_col].dataType.simpleString()

    def weigh(batch: pa.RecordBatch) -> dict:
        found = [(n, len(b), int(gains[b].sum()) // max(len(b), 1)) for n, b in (feature_buckets(t, run_words, len(gains)) for t in batch.column("text").to_pylist())]
        words, features, weights = (pa.array(column, pa.int64()) for column in zip(*found))
        return {"doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": weights}

    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    return map_batches(rows, weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20, run_words: int = 1, buckets: int = BUCKETS,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` with the best chances.

    Returns every document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank``
    (from 1, by falling score, then rising id; NULL if not drawn). Whole numbers must serve as ids. NULL and empty texts
    have no features and weight 0; long texts are read whole. Documents without an id get no score and are never drawn.
    Repeated rows each take part. An empty target gives every feature the gain of an unseen one; an empty table of
    documents gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, run_words, buckets), bucket_counts(target, target_text_col, run_words, buckets))
    weights = importance_weights(docs, gains, run_words, id_col, text_col)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    # The lowest key comes first: the inverted bits of a score fall as the score rises.
    scored = materialize(weights.withColumn("score", F.col("weight") + noise).withColumn("__falling", F.bitwise_not("score")), "scores")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    placed = radix_places(scored.where(eligible), ["__falling", "doc_id"])
    drawn_rows = placed.count() * percent // 100
    ranked = placed.withColumn("rank", F.when(F.col("place") < drawn_rows, F.col("place") + 1)).drop("place")
    return ranked.unionByName(scored.where(~eligible | F.col("score").isNull()).withColumn("rank", F.lit(None).cast("long"))).drop("__falling")
