"""Importance resampling against a plain computation, and the radix sort against a comparing one."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from taxilake.llm import importance, radix
from tests.llm.rows import odd_rows, sentence, table


def plain(rows, target, percent, seed, buckets=importance.BUCKETS):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    features = lambda text: [zlib.crc32(w.encode()) % buckets for w in re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(lower))]
    docs = [(i, features(t)) for i, t, *_ in rows]
    s, t = Counter(b for _, x in docs for b in x), Counter(b for text in target for b in features(text))
    sizes = s.total() + buckets, t.total() + buckets
    found = []
    for i, x in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * sizes[0] / ((s[b] + 1) * sizes[1]))) for b in x) // max(len(x), 1)
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        found.append([i, len(x), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in found if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(map(tuple, found))


def test_draws_what_a_plain_computation_draws(spark):
    rng = random.Random(4)
    rows = odd_rows() + [(i, sentence(rng, rng.randint(15, 60), "abcd" if i % 4 else "wxyz"), "en", "a") for i in range(-50, 150)]
    target = [sentence(rng, 40, "wxyz") for _ in range(20)] + [None, ""]
    found = importance.resample(table(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"), 30, 2024).drop("n_words").collect()
    assert Counter(map(tuple, found)) == plain(rows, target, 30, 2024)
    # Every fourth text resembles the target; without weights, about 13 of them would be drawn.
    assert sum(r["rank"] is not None and r["doc_id"] % 4 == 0 for r in found) > 20


def test_runs_of_words():
    words, buckets = importance.feature_buckets(b"A b, c", 2, 1000)
    assert words == 3 and buckets.tolist() == [zlib.crc32(x) % 1000 for x in (b"a", b"b", b"c", b"a b", b"b c")]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    assert importance.resample(table(spark, []), none, 10, 1).count() == 0
    assert importance.resample(table(spark, odd_rows()), none, 50, 1).count() == len(odd_rows())


def test_radix_places(spark, monkeypatch):
    monkeypatch.setattr(radix, "BLOCK_BITS", 4)  # many blocks
    rng = random.Random(6)
    ends = [-(1 << 63), (1 << 63) - 1]
    rows = [(rng.randint(-5, 5), rng.choice(ends + [0, 7, -7, 5000])) for _ in range(400)]
    placed = radix.radix_places(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(placed, key=lambda r: r.place)] == sorted(rows)
    assert sorted(r.place for r in placed) == list(range(400))
