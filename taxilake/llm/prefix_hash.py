"""Document fingerprints from prefix hashes.

The polynomial hashes of all prefixes of a text, taken modulo a prime, give the hash of any span by one
subtraction. So two spans are compared in constant time, and the longest common start or end of two texts
is found by binary search. A fingerprint keeps the hashes of a text's starts and ends at lengths that
grow by a constant factor: the same search then works between fingerprints, without the texts. Hashes of a
few short spans from anywhere inside, chosen by their value, tell texts that differ at both ends only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.arrow import text_bytes
from taxilake.session import new_work_dir

PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1220703125)
#: Ratio of the lengths at which a fingerprint keeps hashes.
GROWTH = 2**0.25
#: Characters of a short span, how many spans a fingerprint keeps (the least hash of each class), and how many are hashed at once.
SPAN = 32
CLASSES = 16
SPANS_AT_ONCE = 1 << 18


class _Powers:
    """Powers of a base modulo its prime, and of the base's inverse, computed as far as needed."""

    def __init__(self, base: int, prime: int):
        self.prime = np.uint64(prime)
        self.bases = base, pow(base, -1, prime)
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, size: int) -> list[np.ndarray]:
        while len(self.tables[0]) < size:
            done = len(self.tables[0])
            for i, base in enumerate(self.bases):
                step = np.uint64(pow(base, done, int(self.prime)))
                self.tables[i] = np.concatenate((self.tables[i], self.tables[i] * step % self.prime))
        return self.tables


_POWERS = [_Powers(base, prime) for base, prime in zip(BASES, PRIMES)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PrefixHashes:
    """Answers which spans of texts are equal."""

    def __init__(self, text: str):
        codes = code_points(text) + np.uint64(1)
        self.size = len(codes)
        self.sums = []
        for powers in _POWERS:
            sums = np.zeros(self.size + 1, np.uint64)
            np.cumsum(codes * powers.upto(self.size)[0][: self.size] % powers.prime, out=sums[1:])
            self.sums.append(sums)

    def spans(self, starts, ends) -> np.ndarray:
        """Hashes of the spans [start, end); equal texts have equal hashes wherever they stand."""
        starts, ends = np.asarray(starts, np.int64), np.asarray(ends, np.int64)
        halves = []
        for powers, sums in zip(_POWERS, self.sums):
            back = powers.upto(self.size + 1)[1][starts]
            halves.append((sums[ends] - sums[starts]) % powers.prime * back % powers.prime)
        return halves[0] << np.uint64(31) | halves[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest common text from ``start`` here and ``other_start`` there."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans([start], [start + middle])[0] == other.spans([other_start], [other_start + middle])[0]:
                low = middle
            else:
                high = middle - 1
        return low


_GRID = np.unique(np.round(GROWTH ** np.arange(180)).astype(np.int64))


def inner_hashes(hashes: PrefixHashes) -> np.ndarray:
    """The least hash of each class among those of all spans of ``SPAN`` characters; the highest value where a class has none."""
    least = np.full(CLASSES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, hashes.size - SPAN + 1, SPANS_AT_ONCE):
        starts = np.arange(first, min(first + SPANS_AT_ONCE, hashes.size - SPAN + 1))
        mixed = hashes.spans(starts, starts + SPAN) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        np.minimum.at(least, (mixed % np.uint64(CLASSES)).astype(np.int64), mixed)
    return least


def _digits(hashes: np.ndarray) -> str:
    """Sixteen bits of each hash as four hexadecimal digits."""
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: str) -> str:
    """The text's length and hash, then short hashes of its starts and ends at growing lengths, and of spans inside."""
    hashes = PrefixHashes(text)
    size = hashes.size
    lengths = _GRID[: np.searchsorted(_GRID, size, "right")]
    ends = np.concatenate(([size], lengths, np.full(len(lengths), size)))
    starts = np.concatenate((np.zeros(1 + len(lengths), np.int64), size - lengths))
    found = hashes.spans(starts, ends)
    inner = _digits(inner_hashes(hashes)) if size >= SPAN else ""
    return f"{size:x}:{int(found[0]):016x}:{_digits(found[1:])}:{inner}"


def likeness(one: str, other: str) -> float:
    """How much two texts have in common, from their fingerprints; 1 for equal texts only, 0 for nothing found.

    This is the greater of two shares. One is the common start and end as a share of the longer text: the common
    lengths are found by binary search among the kept ones, so it is at most the true share, and no less than
    that divided by ``GROWTH``. The other is the share of kept spans that agree, an estimate of how many of all
    short spans the texts share.
    """
    (size, whole, short, inner), (other_size, other_whole, other_short, other_inner) = one.split(":"), other.split(":")
    if (size, whole) == (other_size, other_whole):
        return 1.0
    sides = []
    for side in (0, 1):
        a, b = (s[len(s) // 2 * side : len(s) // 2 * (side + 1)] for s in (short, other_short))
        low, high = 0, min(len(a), len(b)) // 4
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[4 * middle - 4 : 4 * middle] == b[4 * middle - 4 : 4 * middle] else (low, middle - 1)
        sides.append(int(_GRID[low - 1]) if low else 0)
    shorter, longer = sorted((int(size, 16), int(other_size, 16)))
    pairs = [(inner[i : i + 4], other_inner[i : i + 4]) for i in range(0, min(len(inner), len(other_inner)), 4)]
    pairs = [(a, b) for a, b in pairs if (a, b) != (_NO_SPAN, _NO_SPAN)]
    agreeing = sum(a == b for a, b in pairs) / max(len(pairs), 1)
    # Different texts differ in one character at least.
    return min(max(min(sum(sides), shorter) / longer, agreeing), (longer - 1) / longer)


_NO_SPAN = _digits(np.full(1, np.iinfo(np.uint64).max, np.uint64))


def edited(text: str, next_text: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``next_text``."""
    third = len(text) // 3
    return text[: len(text) - third] + next_text[:third]


def _compare(text: str, own: str, next_text: str, next_print: str) -> tuple:
    import hashlib

    changed = edited(text, next_text)
    changed_print = fingerprint(changed) if changed != text else own
    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, own, changed_print, likeness(own, changed_print), likeness(own, next_print)


_RESULTS = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_SCHEMA = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and measure how far the fingerprint tells small edits from other texts.

    Documents are taken by descending id. Each is compared with the next one and with a copy of itself
    whose last third comes from the next one; after the last comes the first. Returns one row per input
    row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. NULL counts as an empty text, NULL ids come last, rows with equal ids are ordered by
    their text, and a single document is its own next one.

    The texts are shuffled once, into ranges of ids. A task reads its range in order and keeps only the
    document before. The first of each range meets its neighbour from the range below afterwards.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_bytes(text_col), F.lit(b"")).alias("text"))
    rows = rows.repartitionByRange(F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *_RESULTS, "part", "text", "last_text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            found = []
            for text in batch.column("text").to_pylist():
                text = text.decode("utf-8", "replace")
                own = fingerprint(text)
                if before is None:
                    first = batch.column("doc_id").slice(0, 1), text
                else:
                    found.append(_compare(text, own, *before))
                before = text, own
            if found:
                ids = batch.column("doc_id").slice(batch.num_rows - len(found))
                blank = [pa.nulls(len(found), t) for t in (pa.int32(), pa.string(), pa.string())]
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, zip(*found), _TYPES), *blank], names=names)
        if first:
            edge = [pa.array([x], t) for x, t in ((TaskContext.get().partitionId(), pa.int32()), (first[1], pa.string()), (before[0], pa.string()))]
            yield pa.RecordBatch.from_arrays([first[0], *[pa.nulls(1, t) for t in _TYPES], *edge], names=names)

    path = new_work_dir(docs.sparkSession, "fingerprints")
    found = rows.mapInArrow(run, f"doc_id {kind}, {_SCHEMA}, part int, text string, last_text string")
    found.write.option("compression", "zstd").parquet(path)  # halves the hexadecimal digits
    table = docs.sparkSession.read.parquet(path)
    edges = table.where("part is not null")
    # One row per range, without its texts: the range below, and for the lowest one the highest.
    order = Window.orderBy("part")
    below = edges.select("part").select("part", F.lag("part").over(order).alias("below"), F.max("part").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("top"))
    below = below.select("part", F.coalesce("below", "top").alias("below"))
    pairs = edges.select("doc_id", "part", "text").join(below, "part").join(edges.select(F.col("part").alias("below"), "last_text"), "below")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = zip(batch.column("text").to_pylist(), batch.column("last_text").to_pylist())
                found = [_compare(a, fingerprint(a), b, fingerprint(b)) for a, b in texts]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*found), _TYPES)], names=names[:7])

    met = pairs.select("doc_id", "text", "last_text").mapInArrow(meet, f"doc_id {kind}, {_SCHEMA}")
    return table.where("part is null").select("doc_id", *_RESULTS).union(met)
