"""Language identification by nearest centroid.

A text becomes a vector of hashed letter trigrams, weighted by TF-IDF and scaled to length one. Each
language has several centroids, found by clustering sample documents, since one language is written in
several manners. A text gets the language of the centroid with the largest cosine. It is rejected when it
lies further from that centroid than a text of its length would by chance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.llm.arrow import map_batches, text_bytes

DIMENSIONS = 4096
CENTROIDS = 4
#: The model is fitted on about this many labelled documents, shared evenly among the languages.
SAMPLE_DOCUMENTS = 4000
#: A text is rejected if its cosine is below this share of what its length lets expect.
REJECT_BELOW = 0.5
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter's code point, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def trigram_counts(text: bytes | None) -> np.ndarray:
    """Counts of the hashed letter trigrams of a whole text, runs of other characters counting as one gap."""
    codes = np.frombuffer((text or b"").decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    letters = np.concatenate(([0], _letters()[codes], [0])).astype(np.uint32)
    letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
    if len(letters) < 3:
        return np.zeros(DIMENSIONS, np.int64)
    mixed = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return np.bincount(mixed >> np.uint32(20), minlength=DIMENSIONS)


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` (rows of length one) with the language of each, ``idf``, and per centroid how much a
    text's vector scatters: the scatter's squared length is ``scatter / trigrams``."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    scatter: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is accepted."""
        total = int(counts.sum())
        if not total:
            return UNDETERMINED, 0.0, False
        if not self.languages:
            return UNDETERMINED, 0.0, False
        vector = counts * self.idf
        cosines = self.centroids @ (vector / np.linalg.norm(vector))
        best = int(np.argmax(cosines))
        expected = 1 / np.sqrt(1 + self.scatter[best] / total)
        cosine = float(min(max(cosines[best], 0.0), 1.0))
        return self.languages[best], cosine, bool(cosine >= REJECT_BELOW * expected)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from mutually distant starting rows."""
    centres = [rows.mean(0)]
    for _ in range(min(k, len(rows)) - 1):
        nearest = np.max(rows @ (np.array(centres) / np.linalg.norm(centres, axis=1, keepdims=True)).T, axis=1)
        centres.append(rows[int(np.argmin(nearest))])
    centres = np.array(centres)
    for _ in range(10):
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        owner = np.argmax(rows @ centres.T, axis=1)
        centres = np.array([rows[owner == i].mean(0) if (owner == i).any() else centres[i] for i in range(len(centres))])
    return centres[np.bincount(owner, minlength=len(centres)) > 0]


def fit_languages(docs: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn centroids from a repeatable sample of about ``SAMPLE_DOCUMENTS`` labelled documents.

    ``usable`` limits which rows may be learned from. Rows without a language are never used. Without any
    labelled row the model knows no language.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.lit(True) if usable is None else usable))
    labelled = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.xxhash64(id_col, F.lit("sample")).alias("draw"), text_bytes(text_col).alias("text"))
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n")).limit(SAMPLE_DOCUMENTS).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0))
    share = SAMPLE_DOCUMENTS / len(sizes)
    limits = F.create_map(*[x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(min(1.0, share / n)))])
    drawn = F.pmod(F.col("draw"), F.lit(1 << 20)) < limits[F.col("lang")] * (1 << 20)

    def run(batch: pa.RecordBatch) -> dict:
        rows = [np.minimum(trigram_counts(t), 65535).astype(np.uint16).tobytes() for t in batch.column("text").to_pylist()]
        return {"lang": batch.column("lang"), "counts": pa.array(rows, pa.binary())}

    sample = map_batches(labelled.where(drawn).select("lang", "text"), run, "lang string, counts binary").toArrow()
    langs = np.array(sample.column("lang").to_pylist(), object)
    counts = np.array([np.frombuffer(x, np.uint16) for x in sample.column("counts").to_pylist()], np.float32).reshape(-1, DIMENSIONS)
    filled = counts.sum(1) > 0
    langs, counts = langs[filled], counts[filled]
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    rows = counts * idf.astype(np.float32)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
    names, centroids = [], []
    for lang in sorted(set(langs)):
        for centre in _cluster(rows[langs == lang], CENTROIDS):
            names.append(lang)
            centroids.append(centre / np.linalg.norm(centre))
    centroids = np.array(centroids, np.float64).reshape(-1, DIMENSIONS)
    shares = centroids / idf
    shares /= np.maximum(shares.sum(1, keepdims=True), 1e-12)  # how often each trigram occurs
    scatter = (idf**2 * shares).sum(1) / np.maximum(((idf * shares) ** 2).sum(1), 1e-12)
    return LanguageModel(names, centroids, idf, scatter)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``accepted``.
    Texts without a letter, NULL included, get ``und``, score 0 and are not accepted.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))

    def run(batch: pa.RecordBatch) -> dict:
        langs, scores, accepted = zip(*[model.predict(trigram_counts(t)) for t in batch.column("text").to_pylist()])
        return {"doc_id": batch.column("doc_id"), "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64()), "accepted": pa.array(accepted, pa.bool_())}

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")
