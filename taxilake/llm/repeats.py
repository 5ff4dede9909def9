"""Passages that repeat across documents, found with compact windows.

A text is read as a row of five-word shingles, and a hash function gives each shingle a value. The shingle
with the least value of a stretch stands for every part of the stretch that contains it. The Cartesian
tree of the values describes all these parts at once: each node is a compact window (left, centre, right).
Two documents that share a passage of ``min_words`` words have windows with the same centre in the tree,
wide enough to hold the passage. Only nodes as wide as the shortest passage matter, which are few: about
one per 23 words for passages of 50.

Windows with the same centre shingle and context are joined with the earliest of them, so a passage that a third of
all documents share makes one link each and not one for every pair. The documents of a link are verified on the
words around it. This finds copies with edits. Equal passages need no comparison: the windows divide a text's stretches of
``min_words`` words among them, and each stretch is joined with the document with the smallest id that has it.

Most windows have no partner. A bitmap of the keys that occur in several texts, sent to all tasks, tells which
windows to write at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taxilake.llm.arrow import map_batches, text_bytes
from taxilake.session import discard, materialize

SHINGLE = 5
MIN_WORDS = 50
SIMILARITY = 0.8
#: Hash functions; each finds an exact repeat, several find one with edits.
FUNCTIONS = 3
#: Shingles that a passage may lack in a row: two changed words next to each other, or a few apart.
GAP = 12
#: Shingles around the overlap of two windows that are verified as well: an edit can cut a window short.
MARGIN = 25
#: Bytes of text whose windows are computed at once.
PART_BYTES = 2 << 20
#: Size of the bitmaps of repeated keys: 32 MB.
BITS = 1 << 28
_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    x = (values ^ np.uint64(salt * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * _ODD


def shingles(text: bytes | None) -> np.ndarray:
    """Hashes of the lower-case five-word shingles of a text, in order."""
    words = (text or b"").lower().split()
    if len(words) < SHINGLE:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    size = len(words) - SHINGLE + 1
    joined = hashes[:size].copy()
    for i in range(1, SHINGLE):
        joined = (joined ^ (joined >> np.uint64(31))) * _ODD + hashes[i : size + i]
    return joined


def cartesian_windows(centres: list[int], values: list[int], begin: int, end: int) -> tuple[list[int], list[int]]:
    """First and last position of the stretch in which each centre has the least value.

    ``centres`` are the top nodes of the Cartesian tree over [begin, end], in order of position; as every
    ancestor of a node is among them, so are the nearest smaller values that bound its stretch.
    """
    left, right = [begin] * len(centres), [end] * len(centres)
    open_: list[int] = []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            right[open_.pop()] = centres[i] - 1
        if open_:
            left[i] = centres[open_[-1]] + 1
        open_.append(i)
    return left, right


def compact_windows(texts: list[np.ndarray], width: int, salt: int) -> tuple[np.ndarray, ...]:
    """All compact windows of at least ``width`` shingles: text number, centre, left, right (positions)."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    total = int(sizes.sum())
    if total < width:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    # The low bits hold the position: it breaks ties to the left, and a minimum tells its place.
    bits = np.uint64(total.bit_length())
    order = _mix(np.concatenate(texts), salt) >> bits << bits | np.arange(total, dtype=np.uint64)
    padded = np.concatenate((order, np.full(-total % width, np.iinfo(np.uint64).max))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(padded, axis=1).ravel()
    least = np.minimum(ahead[: total - width + 1], behind[width - 1 : total])
    starts = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts)), sizes)
    whole = text_of[: total - width + 1] == text_of[width - 1 :]
    centres = (least[whole] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    centres = centres[np.concatenate(([True], centres[1:] != centres[:-1]))] if len(centres) else centres
    owner = text_of[centres]
    left, right = np.zeros(len(centres), np.int64), np.zeros(len(centres), np.int64)
    bounds = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1], [True]))) if len(owner) else [0]
    places, values = centres.tolist(), order[centres].tolist()
    for low, high in zip(bounds, bounds[1:]):
        begin = int(starts[owner[low]])
        left[low:high], right[low:high] = cartesian_windows(places[low:high], values[low:high], begin, begin + int(sizes[owner[low]]) - 1)
    return owner, centres - starts[owner], left - starts[owner], right - starts[owner]


def stretch_hashes(text: np.ndarray, width: int) -> np.ndarray:
    """Hash of every stretch of ``width`` shingles, by the place of its first."""
    if len(text) < width:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(text), _ODD))))
    upto = np.concatenate(([np.uint64(0)], np.cumsum(text * powers[:-1])))
    back = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(text) - width, np.uint64(pow(int(_ODD), -1, 1 << 64))))))
    return _mix((upto[width:] - upto[:-width]) * back, 11)


def _context_keys(joined: np.ndarray, owner_start: np.ndarray, centre: np.ndarray, left: np.ndarray, right: np.ndarray, function: int) -> list[np.ndarray]:
    """Two keys of every window: its centre shingle with one that follows, and with one that comes before.

    Windows with a common phrase at the centre but other contexts have other keys; an edit on one side changes one key.
    """
    key = _mix(joined[owner_start + centre], 101 + function)
    beside = (np.minimum(centre + 2 * SHINGLE, right), np.maximum(centre - 2 * SHINGLE, left))
    return [_mix(key ^ _mix(joined[owner_start + place], 7 + side), 5) for side, place in enumerate(beside)]


def _windows(texts: list[np.ndarray], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """For every hash function its windows and their context keys.

    Equal passages have a key of the first function in common, wherever in them the centre is. For the other functions,
    which find passages with edits, what follows the centre is enough.
    """
    joined, starts = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    for function in range(FUNCTIONS):
        owner, centre, left, right = compact_windows(texts, width, function + 1)
        keys = _context_keys(joined, starts[owner], centre, left, right, function)
        yield function, owner, centre, left, right, keys[:1] if function else keys


def _has(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    places = keys % np.uint64(BITS)
    return (bits[(places >> np.uint64(6)).astype(np.int64)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _repeated_bits(keys: DataFrame) -> np.ndarray:
    """A bitmap of the values that occur in several rows of ``key``. Its size is fixed.

    It only spares work: a key in it may still be unique, but no repeated key lacks. Unique keys take no place in it.
    """
    place = F.pmod("key", F.lit(BITS)).alias("place")
    repeated = keys.groupBy("key").count().where("count > 1").select(place)
    parts = repeated.groupBy(F.shiftright("place", 6).alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits"))
    # Written first, as what is shuffled for a result that is fetched directly stays on disk for as long as the session runs.
    written = materialize(parts, "repeated-bits")
    found = written.toArrow()
    discard(written)
    bits = np.zeros(BITS // 64, np.uint64)
    bits[found["part"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def shared_windows(docs: DataFrame, width: int) -> DataFrame:
    """Windows that may have a partner in another document, with their context keys (NULL if unshared). Windows of the first
    hash function also have the hashes of all their stretches of ``width`` shingles, the first of which starts at ``first``,
    and a hash of these, ``content``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def keys_of(batch: pa.RecordBatch) -> dict | None:
        texts = [shingles(t) for t in batch.column("text").to_pylist()]
        found = [(owner, key) for _, owner, *_, keys in _windows(texts, width) for key in keys]
        owner, key = (np.concatenate(x) for x in zip(*found))
        once = np.unique(key + owner.astype(np.uint64) * _ODD, return_index=True)[1]
        return {"key": pa.array(key[once].view(np.int64))} if len(once) else None  # a text that repeats itself has no partner yet

    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_bits(map_batches(docs.select("text"), keys_of, "key long", PART_BYTES)))

    def keep(batch: pa.RecordBatch) -> dict | None:
        texts = [shingles(t) for t in batch.column("text").to_pylist()]
        hashes = [stretch_hashes(t, width) for t in texts]
        parts = []
        for function, owner, centre, left, right, keys in _windows(texts, width):
            shared = [_has(repeated.value, key) for key in keys]
            pick = np.flatnonzero(np.logical_or.reduce(shared))
            owner, centre, left, right = owner[pick], centre[pick], left[pick], right[pick]
            # Each stretch has one least shingle, so the windows of one function divide the stretches of a text.
            first, last = np.maximum(left, centre - width + 1), np.minimum(centre, right - width + 1)
            stretches = [hashes[o][a : b + 1] for o, a, b in zip(owner, first, last)] if not function else [None] * len(pick)
            # The first and the last stretch overlap at the centre, so they tell all between them.
            ends = np.array([(s[0], s[-1]) for s in stretches], np.uint64).reshape(-1, 2) if not function else np.zeros((len(pick), 2), np.uint64)
            content = _mix(_mix(ends[:, 0], 13) ^ ends[:, 1] ^ (last - first).astype(np.uint64), 17)
            keys = [np.where(s, k, 0)[pick] for s, k in zip(shared, keys)]
            parts.append((owner, centre, centre - left, right - centre, first, keys[0], keys[1] if not function else np.zeros_like(keys[0]), content, stretches))
        owner, centre, before, after, first, follows, precedes, content = (np.concatenate(x) for x in list(zip(*parts))[:8])
        if not len(owner):
            return None
        small = lambda values: pa.array(values.astype(np.int32))
        key = lambda values: pa.array(values.view(np.int64), mask=values == 0)
        stretches = [None if s is None else s.view(np.int64) for part in parts for s in part[8]]
        return {
            "doc_id": batch.column("doc_id").take(pa.array(owner)), "centre": small(centre), "reach_left": small(before), "reach_right": small(after),
            "follows": key(follows), "precedes": key(precedes), "first": small(first), "content": pa.array(content.view(np.int64)),
            "stretches": pa.array(stretches, pa.list_(pa.int64())),
        }

    schema = f"doc_id {kind}, centre int, reach_left int, reach_right int, follows long, precedes long, first int, content long, stretches array<long>"
    windows = materialize(map_batches(docs, keep, schema, PART_BYTES), "shared-windows")
    repeated.destroy()
    return windows


def _distinct_windows(windows: DataFrame) -> DataFrame:
    """Each ``content`` once, with its stretches and the smallest and the largest id that have it."""
    rows = windows.where("stretches is not null").groupBy("content")
    return materialize(rows.agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last"), F.first("stretches").alias("stretches")), "distinct-windows")


def _earlier_stretches(distinct: DataFrame) -> DataFrame:
    """For every ``content`` the places of its stretches that a document with a smaller id than its ``origin`` has."""
    repeated = distinct.sparkSession.sparkContext.broadcast(_repeated_bits(distinct.select(F.explode("stretches").alias("key"))))
    kind = distinct.schema["origin"].dataType.simpleString()

    def keep(batch: pa.RecordBatch) -> dict | None:
        lists = batch.column("stretches")
        sizes, hashes = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        pick = np.flatnonzero(_has(repeated.value, hashes.view(np.uint64)))
        if not len(pick):
            return None
        row = pa.array(owner[pick])
        return {"stretch": pa.array(hashes[pick]), "content": batch.column("content").take(row), "origin": batch.column("origin").take(row), "place": pa.array(place[pick].astype(np.int32))}

    places = materialize(map_batches(distinct.select("content", "origin", "stretches"), keep, f"stretch long, content long, origin {kind}, place int"), "shared-stretches")
    repeated.destroy()
    earliest = places.groupBy("stretch").agg(F.min("origin").alias("copy_of"), F.max("origin").alias("last")).where("copy_of != last").drop("last")
    linked = places.join(earliest, "stretch").where("origin != copy_of")
    found = materialize(linked.groupBy("content").agg(F.collect_set(F.struct("place", "copy_of")).alias("earlier")), "earlier-stretches")
    discard(places)
    return found


def equal_passages(windows: DataFrame, width: int) -> DataFrame:
    """Passages of which every stretch of ``width`` shingles stands in one document with a smaller id, the smallest that has it.

    Windows with the same content are looked up once, so copies cost a row per window and not one per stretch.
    """
    distinct = _distinct_windows(windows)
    known = distinct.select("content", "origin", "last", F.size("stretches").alias("size")).join(_earlier_stretches(distinct), "content", "left")
    known = known.where("origin != last or earlier is not null")
    # The document of each stretch, by its place in the window: the origin, unless an earlier one has the stretch.
    others = F.map_from_entries(F.coalesce("earlier", F.array().cast(known.schema["earlier"].dataType)))
    sources = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.coalesce(F.element_at(others, i), F.col("origin")))
    starts = F.filter(F.sequence(F.lit(0), F.col("size") - 1), lambda i: (i == 0) | (F.get("sources", i) != F.get("sources", i - 1)))
    part = lambda start, i: F.struct(start.alias("from"), (F.coalesce(F.get("starts", i + 1), F.col("size")) - 1).alias("to"), F.get("sources", start).alias("copy_of"))
    parts = known.withColumn("sources", sources).withColumn("starts", starts).select("content", F.transform("starts", part).alias("parts"))
    rows = windows.where("stretches is not null").select("doc_id", "first", "content").join(materialize(parts, "window-sources"), "content")
    linked = rows.select("doc_id", "first", F.inline("parts")).where("doc_id != copy_of")
    linked = linked.select("doc_id", "copy_of", (F.col("first") + F.col("from")).alias("first"), (F.col("first") + F.col("to")).alias("last"))
    # Adjoining parts form a passage; rows with equal ids may repeat one.
    ordered = Window.partitionBy("doc_id", "copy_of").orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    run = F.sum(F.when(F.col("first") <= F.col("reached") + 1, 0).otherwise(1)).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    runs = linked.withColumn("reached", reached).withColumn("run", run).groupBy("doc_id", "copy_of", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    first, end = F.col("first").cast("long").alias("first_word"), (F.col("last") + F.lit(width + SHINGLE - 1)).cast("long").alias("end_word")
    passages = materialize(runs.select("doc_id", first, end, "copy_of", F.lit(1.0).alias("similarity")), "equal-passages")
    discard(distinct)
    return passages


def _outside(rows: DataFrame, known: DataFrame, doc_id: Column, first: Column, end: Column) -> DataFrame:
    """The rows whose words ``first`` to ``end`` do not lie within one passage of ``known``."""
    listed = known.groupBy(F.col("doc_id").alias("__of")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("__listed"))
    within = F.exists("__listed", lambda p: (p["first_word"] <= first) & (p["end_word"] >= end))
    return rows.join(listed, doc_id == F.col("__of"), "left").where(~F.coalesce(within, F.lit(False))).drop("__of", "__listed")


def similar_pairs(windows: DataFrame, width: int, known: DataFrame) -> DataFrame:
    """Pairs ``high``, ``low`` of documents whose windows share a key and overlap around the centre by ``width`` shingles.

    Every window meets the earliest one with its key. Pairs have the stretch of shingles in each document that
    their windows span. What lies within a passage of ``known`` is listed already and makes no pair.
    """
    window = F.struct("doc_id", "centre", "reach_left", "reach_right")
    both = windows.select(F.explode(F.array("follows", "precedes")).alias("key"), window.alias("mine")).where("key is not null")
    earliest = both.groupBy("key").agg(F.min("mine").alias("theirs"), F.max("mine.doc_id").alias("last")).where("theirs.doc_id != last").drop("last")
    left, right = (F.least(f"mine.{reach}", f"theirs.{reach}").alias(reach) for reach in ("reach_left", "reach_right"))
    pairs = both.join(earliest, "key").where("mine.doc_id != theirs.doc_id").select("mine", "theirs", left, right).where(F.col("reach_left") + F.col("reach_right") + 1 >= width)
    pairs = _outside(pairs, known, F.col("mine.doc_id"), F.col("mine.centre") - F.col("reach_left"), F.col("mine.centre") + F.col("reach_right") + SHINGLE)
    first = lambda side, name: F.greatest(F.min(F.col(f"{side}.centre") - F.col("reach_left")) - MARGIN, F.lit(0)).alias(f"{name}_first")
    last = lambda side, name: (F.max(F.col(f"{side}.centre") + F.col("reach_right")) + MARGIN + SHINGLE).alias(f"{name}_last")
    grouped = pairs.groupBy(F.col("mine.doc_id").alias("high"), F.col("theirs.doc_id").alias("low"))
    return materialize(grouped.agg(first("mine", "high"), last("mine", "high"), first("theirs", "low"), last("theirs", "low")), "similar-pairs")


def _equal_length(one: np.ndarray, two: np.ndarray) -> int:
    """How many leading values two arrays have in common."""
    size, start, step = min(len(one), len(two)), 0, 64
    while start < size:
        different = np.flatnonzero(one[start : min(start + step, size)] != two[start : min(start + step, size)])
        if len(different):
            return start + int(different[0])
        start, step = start + step, 2 * step
    return size


def equal_stretches(text: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches of a text that the other has too: first shingle, the one after the last, and shift to the other's.

    Where the other has a shingle at several places, the one nearest to the shift before is taken. A stretch at a new
    shift is extended backwards as well, as its beginning may have been found elsewhere.
    """
    if not len(text) or not len(other):
        return []
    order = np.argsort(other, kind="stable")
    ranked = other[order]
    low, high = np.searchsorted(ranked, text), np.searchsorted(ranked, text, "right")
    matches = np.flatnonzero(high > low)
    found, at, shift = [], 0, 0
    while at < len(matches):
        first = int(matches[at])
        places = order[low[first] : high[first]]
        near = int(np.searchsorted(places, first + shift))
        place = int(min(places[max(near - 1, 0) : near + 1], key=lambda p: abs(int(p) - first - shift)))
        shift = place - first
        end = first + _equal_length(text[first:], other[place:])
        found.append((first - _equal_length(text[:first][::-1], other[:place][::-1]), end, shift))
        at = int(np.searchsorted(matches, end))
    return found


def common_passages(text: np.ndarray, other: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, float]]:
    """Stretches of a text that nearly equal one of the other, both given as shingles.

    Returns first word, word after the last, and similarity: the shingles that both stretches have, as a
    share of those that either has. Equal stretches form a passage if they are close to each other in both
    texts. Where that passage is not similar enough, it is parted at its widest gap and each part tried again.
    """
    runs: list[list[tuple[int, int, int]]] = []
    for stretch in equal_stretches(text, other):
        if runs and stretch[0] - runs[-1][-1][1] < GAP and abs(stretch[2] - runs[-1][-1][2]) <= GAP:
            runs[-1].append(stretch)
        else:
            runs.append([stretch])
    found = []
    while runs:
        run = runs.pop()
        first, end = run[0][0], run[-1][1]
        if end - first + SHINGLE - 1 < min_words:
            continue
        mine, theirs = set(text[first:end].tolist()), set(other[first + run[0][2] : end + run[-1][2]].tolist())
        similarity = len(mine & theirs) / len(mine | theirs)
        if similarity >= SIMILARITY:
            found.append((first, end + SHINGLE - 1, similarity))
        elif len(run) > 1:
            widest = max(range(1, len(run)), key=lambda i: max(run[i][0] - run[i - 1][1], 0) + abs(run[i][2] - run[i - 1][2]))
            runs += [run[:widest], run[widest:]]
    return sorted(found)


def similar_passages(docs: DataFrame, pairs: DataFrame, min_words: int) -> DataFrame:
    """Compare the stretches that :func:`similar_pairs` names, word by word."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> dict:
        """The words of the later document's stretch, so that whole texts go no further."""
        stretches = [b" ".join(t.lower().split()[a:b]) for t, a, b in zip(*(batch.column(c).to_pylist() for c in ("text", "high_first", "high_last")))]
        return {c: batch.column(c) for c in ("high", "low", "high_first", "low_first", "low_last")} | {"words": pa.array(stretches, pa.binary())}

    def verify(batch: pa.RecordBatch) -> dict | None:
        found, read, other = [], None, None
        columns = (batch.column(c).to_pylist() for c in ("words", "text", "high_first", "low_first", "low_last"))
        for i, (words, text, shift, first, last) in enumerate(zip(*columns)):
            if text != read:  # the links of an earlier document stand together
                read, other = text, shingles(text)
            passages = common_passages(shingles(words), other[first : max(last - SHINGLE + 1, 0)], min_words)
            found += [(i, shift + begin, shift + end, similarity) for begin, end, similarity in passages]
        if not found:
            return None
        row, first, end, similarity = zip(*found)
        return {
            "doc_id": batch.column("high").take(pa.array(row)), "first_word": pa.array(first, pa.int64()), "end_word": pa.array(end, pa.int64()),
            "copy_of": batch.column("low").take(pa.array(row)), "similarity": pa.array(similarity),
        }

    later = map_batches(docs.join(pairs, F.col("doc_id") == F.col("high")).drop("doc_id"), cut, f"high {kind}, low {kind}, high_first int, low_first int, low_last int, words binary")
    both = docs.join(later, F.col("doc_id") == F.col("low")).drop("doc_id")
    return map_batches(both, verify, f"doc_id {kind}, first_word long, end_word long, copy_of {kind}, similarity double")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find passages of at least ``min_words`` words that nearly equal one of a document with a smaller id.

    Returns a row per passage: ``doc_id``, ``first_word``, ``end_word`` (words from 0, the end excluded), ``copy_of``
    (the other document) and ``similarity`` (0.8 to 1). The document with the smallest id that has a passage
    is not listed for it, so deleting all listed passages keeps one copy of each. Rows without an id or a text
    have no passages; long texts are read whole; rows with equal ids count as one document and are not compared with
    each other; an empty table gives an empty result.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    width = max(min_words - SHINGLE + 1, 1)
    windows = shared_windows(rows, width)
    equal = equal_passages(windows, width)
    pairs = similar_pairs(windows, width, equal)
    discard(windows)
    similar = similar_passages(rows, pairs, min_words).distinct()
    return equal.union(_outside(similar, equal, F.col("doc_id"), F.col("first_word"), F.col("end_word")))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and the white space between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    gone = np.zeros(len(places), bool)
    for first, end in spans:
        gone[first:end] = True
    out, kept_until = [], 0
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8), [0]))))
    for first, end in zip(edges[::2], edges[1::2]):
        out.append(text[kept_until : places[first][0]])
        kept_until = places[end - 1][1]
    return b"".join(out) + text[kept_until:]


def cut_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Delete ``passages`` (as :func:`repeated_passages` lists them) from the texts of ``docs``.

    All columns stay; documents of which no word is left are left out, other rows are unchanged.
    """
    spans = passages.groupBy(F.col("doc_id").alias("__of")).agg(F.collect_set(F.struct("first_word", "end_word")).alias("__spans"))
    rows = docs.join(spans, F.col(id_col) == F.col("__of"), "left")

    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list) -> str | None:
        left = cut_words(text.encode(), [(s["first_word"], s["end_word"]) for s in spans])
        return left.decode() if left.split() else None

    whole = rows.where("__spans is null").select(*docs.columns)
    changed = rows.where("__spans is not null").withColumn(text_col, cut(F.col(text_col), "__spans")).where(F.col(text_col).isNotNull())
    return whole.union(changed.select(*docs.columns))
