"""Each operator against a plain computation over small invented documents, odd rows included."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash

from taxilake.llm import components, language, licenses, mixing, pitman_yor, prefix_hash, quality, repeats, sharding, simhash
from tests.llm.rows import odd_rows, sentence, table

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_rows()).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def test_empty_tables(spark, none):
    from pyspark.sql import functions as F

    assert quality.quality_rules(none).count() == 0
    assert language.identify_languages(none, language.fit_languages(none)).count() == 0
    assert mixing.mix_sources(none, [5, 2, 1], 1.5).count() == 0
    assert pitman_yor.score_texts(none, pitman_yor.fit_words(none, F.lit(True))).count() == 0
    assert sharding.assign_shards(none, 8).count() == 0
    assert simhash.simhash_components(none).count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert repeats.repeated_passages(none).count() == 0
    assert prefix_hash.fingerprint_documents(none).count() == 0


def test_quality_counts(docs):
    found = quality.quality_rules(docs).collect()
    assert len(found) == len(odd_rows())

    def counts(text):
        words = WORDS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)

    assert sorted(tuple(r[1:6]) for r in found) == sorted(counts(t) for _, t, _, _ in odd_rows())
    assert quality.measure(b"a b c d a b c\n# x\n# x\n\n")[:5] == (11, 11, 2, 1, 6)


def test_quality_limits_follow_the_source(spark):
    rng = random.Random(1)
    # Source "t" writes tables, where bars are usual; in "p" a text full of them stands out.
    rows = [(i, sentence(rng, 80), "en", "p") for i in range(300)]
    rows += [(1000 + i, sentence(rng, 80).replace(" ", " | "), "en", "t") for i in range(300)]
    rows.append((5000, sentence(rng, 80).replace(" ", " | "), "en", "p"))
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_rules(table(spark, rows)).collect()}
    assert not kept.pop(5000)
    assert all(kept.values())


@pytest.mark.parametrize("size", [60, 150])
def test_quality_limits_of_small_sources(spark, size):
    rng = random.Random(11)
    rows = [(i, sentence(rng, 80), "en", "p") for i in range(600)]
    rows += [(1000 + i, sentence(rng, 80).replace(" ", " | "), "en", "t") for i in range(size)]
    assert all(r["kept"] for r in quality.quality_rules(table(spark, rows)).collect())


def test_quality_limits_follow_the_spread(spark):
    rng = random.Random(12)

    def text(capitals: int) -> str:
        words = sentence(rng, 100).split()
        return " ".join(w.capitalize() if i < capitals else w for i, w in enumerate(words))

    # Both sources have ten capitals a text in the middle; only in "wide" they vary.
    rows = [(i, text(10 + i % 2), "en", "narrow") for i in range(300)]
    rows += [(1000 + i, text(i % 21), "en", "wide") for i in range(300)]
    same = text(45)
    rows += [(5000, same, "en", "narrow"), (5001, same, "en", "wide")]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality_rules(table(spark, rows)).collect()}
    assert not kept.pop(5000)
    assert all(kept.values())


def test_sketch_quartiles(spark):
    from pyspark.sql import functions as F

    frame = spark.range(10_000).select(F.lit("g").alias("g"), (F.col("id") / 7).alias("v"))
    row = quality.sketch_quartiles(quality.quantile_sketches(frame, ["g"], {"v": F.col("v")}), ["g"]).first()
    assert row["rows"] == 10_000
    assert row["q1"] == pytest.approx(2500 / 7, rel=0.011) and row["q3"] == pytest.approx(7500 / 7, rel=0.011)


def test_language(spark, docs):
    rng = random.Random(2)
    letters = {"aa": "abcdefgh", "bb": "klmnopqrs"}
    rows = [(i, sentence(rng, 40, letters[lang]), lang, "s") for i, lang in enumerate(["aa", "bb"] * 60)]
    model = language.fit_languages(table(spark, rows))
    new = [(i, sentence(rng, 15, letters[lang]), None, "s") for i, lang in enumerate(["aa", "bb"] * 20)] + [(99, sentence(rng, 40, "αβγδεζ"), None, "s")]
    found = {r["doc_id"]: r for r in language.identify_languages(table(spark, new), model).collect()}
    assert not found.pop(99)["accepted"]
    assert all(r["lang_pred"] == ("aa", "bb")[i % 2] and r["accepted"] and 0 < r["score"] <= 1 for i, r in found.items())
    odd = language.identify_languages(docs, model).collect()
    assert sum(r["lang_pred"] == "und" for r in odd) == 5 and len(odd) == len(odd_rows())


def test_mixing(spark, docs):
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randint(1, 60)), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(1500)]
    found = mixing.mix_sources(table(spark, rows), [5, 2, 1], 1.5).collect()
    again = mixing.mix_sources(table(spark, rows).repartition(5), [5, 2, 1], 1.5).collect()
    assert sorted(found) == sorted(again)
    source = {i: s for i, _, _, s in rows}
    words = {i: len(WORDS.findall(t)) for i, t, _, _ in rows}
    taken, targets, sizes = Counter(), {}, Counter()
    for r in found:
        assert r["size"] == words[r["doc_id"]]
        taken[source[r["doc_id"]]] += r["taken"]
        sizes[source[r["doc_id"]]] += r["size"]
        targets[source[r["doc_id"]]] = r["target"]
        assert r["taken"] <= 2 * r["size"]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in targets:
        assert targets[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - targets[s]) <= 60
    odd = mixing.mix_sources(docs, [5, 2, 1], 1.5).collect()
    assert sorted(r["size"] for r in odd) == sorted(len(WORDS.findall(t or "")) for _, t, _, _ in odd_rows())


def test_language_model(spark, docs):
    from pyspark.sql import functions as F

    rng = random.Random(4)
    words = [sentence(rng, 1) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, range(300, 0, -1), k=60)) + (" " + sentence(rng, 2)), "en", "s") for i in range(200)]
    frame, training = table(spark, rows), F.col("doc_id") % 4 != 0
    model = pitman_yor.fit_words(frame, training)
    counts = Counter(w for i, t, _, _ in rows if i % 4 for w in [*t.split(), ""])
    assert (model.tokens, model.kinds) == (counts.total(), len(counts))
    # All known words and the unknown one share a probability of one.
    known, unknown = 0.0, set()
    for r in model.vocabulary.collect():
        if r["count"]:
            known += 10 ** r["log_chance"]
        else:
            unknown.add(10 ** r["log_chance"])
    assert len(unknown) == 1 and known + unknown.pop() == pytest.approx(1)
    found = pitman_yor.score_texts(frame, model).collect()
    for r in found:
        tokens = [*rows[r["doc_id"]][1].split(), ""]
        assert (r["n_tokens"], r["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in tokens))
    held = [r for r in found if r["doc_id"] % 4 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert pitman_yor.score_texts(docs, model).count() == len(odd_rows())


def test_language_model_knows_the_order_of_words(spark):
    from pyspark.sql import functions as F

    rng = random.Random(6)
    follows = {w: rng.sample(range(60), 3) for w in range(60)}
    rows = []
    for i in range(120):
        chain = [rng.randrange(60)]
        while len(chain) < 80:
            chain.append(rng.choice(follows[chain[-1]]))
        rows.append((2 * i, " ".join(f"w{w}" for w in chain), "en", "s"))
        rows.append((2 * i + 1, " ".join(f"w{w}" for w in rng.sample(chain, 80)), "en", "s"))
    frame = table(spark, rows)
    model = pitman_yor.fit_words(frame, F.col("doc_id") % 8 == 0)
    scores = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(frame, model).collect()}
    assert all(scores[i] > scores[i + 1] + 10 for i in range(0, 240, 2))
    # After every word, the known words and the unknown one share a probability of one.
    words = {r["key"]: r for r in model.vocabulary.collect()}
    own = Counter()
    for r in model.pairs.collect():
        own[r["context"]] += r["own"]
    tokens = [(a, b) for i, t, _, _ in rows for a, b in zip(["\n", *t.split()], [*t.split(), "\n"])]
    once = {pair for pair, n in Counter(tokens).items() if n == 1}
    used = [(a, b) for i, t, _, _ in rows if i % 8 == 0 for a, b in zip(["\n", *t.split()], [*t.split(), "\n"])]
    single = Counter(a for a, b in used if (a, b) in once)
    for key, r in words.items():
        if r["count"]:
            assert own[key] + single[r["word"].decode()] * (1 - model.discount) + r["opening"] == pytest.approx(pitman_yor.STRENGTH + r["count"])


def test_rare_words_are_looked_up(spark, monkeypatch):
    from pyspark.sql import functions as F

    rows = [(i, f"a b c{i} c{i % 3}", "en", "s") for i in range(9)]
    model = pitman_yor.fit_words(table(spark, rows), F.lit(True))
    whole = sorted(pitman_yor.score_texts(table(spark, rows), model).collect())
    monkeypatch.setattr(pitman_yor, "COMMON_WORDS", 2)
    monkeypatch.setattr(pitman_yor, "COMMON_PAIRS", 1)
    parts = sorted(pitman_yor.score_texts(table(spark, rows), model).collect())
    assert [tuple(r) for r in parts] == [pytest.approx(tuple(r)) for r in whole]


def test_sharding(spark, docs):
    found = sharding.assign_shards(docs, 3).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _, _ in odd_rows())
    assert sorted((r["size"], r["text_crc32"]) for r in found) == expected
    many = [r["n"] for r in spark.range(20_000).groupBy(sharding.shard_of("id", 8).alias("s")).count().withColumnRenamed("count", "n").collect()]
    assert len(many) == 8 and max(many) < 1.1 * min(many)


def _simhash(text):
    words = [w.encode() for w in WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, docs):
    found = simhash.simhash_components(docs).collect()
    assert sorted(r["fingerprint"] % 2**64 for r in found) == sorted(_simhash(t) for _, t, _, _ in odd_rows())
    assert {r["component_id"] for r in found if r["doc_id"] in (2, 3, 1)} == {1}


@pytest.mark.parametrize("bits", [1, 2])
def test_near_links_connect_what_all_pairs_connect(spark, bits):
    rng = random.Random(6)
    # A crowded family around one value, pairs, and values without neighbours.
    values = {0b1011 ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}
    for _ in range(100):
        v = rng.getrandbits(64)
        values |= {v, v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(signed, 2):
        if ((a ^ b) % 2**64).bit_count() <= bits:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), bits)
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert {v: found.get(v, v) for v in signed} == {v: find(v) for v in signed}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (7, 7), (None, 3)], "high long, low long")
    found = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {60: 50}


def test_license_expressions():
    assert licenses.to_postfix("(MIT OR Apache-2.0) AND GPL-2.0 WITH x-exception") == ["mit", "apache-2.0", "or", "gpl-2.0", "x-exception", "with", "and"]
    assert licenses.evaluate(licenses.to_postfix("GPL-2.0 OR MIT AND BSD-3-Clause")) == ({"gpl-2", "mit", "bsd-3-clause"}, True)
    assert licenses.evaluate(licenses.to_postfix("GPL-2.0 WITH Classpath-exception-2.0 AND MIT")) == ({"gpl-2", "mit"}, False)
    for wrong in ("", "AND MIT", "(MIT", "all of it"):
        with pytest.raises(ValueError):
            licenses.to_postfix(wrong)


@pytest.mark.parametrize("line, labels, permissive", [
    ("MIT OR", "mit", True),
    ("MIT and all others", "mit", True),
    ("GPL-2.0-only WITH Linux-syscall-note */ and more", "gpl-2", False),
    ("Apache-2.0. See under apache license version 2", "apache-2", True),
    ("(MIT OR GPL-3.0-or-later) AND (ISC", "gpl-3,mit", True),
    ("MIT */ or GPL-3.0", "mit", True),
    ("nothing known", "", None),
])
def test_license_tags_followed_by_prose(line, labels, permissive):
    found = licenses.scan(f"/* SPDX-License-Identifier: {line}\nnext line".encode())
    assert found["labels"] == labels and found["permissive"] is permissive


def test_license_phrases_like_a_plain_search():
    rng = random.Random(21)
    parts = ["under", "the", "mit", "license", "MIT license", "under the MIT license", "apache license version 2", "cc by nc", "CC-BY", "nc", "é", "2"]
    for _ in range(300):
        text = "".join(rng.choice(parts) + rng.choice([" ", "\n", ", ", "-"]) for _ in range(rng.randint(0, 40)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [i for i in range(len(words)) for p in licenses.BASE_PHRASES if words[i : i + len(p.split())] == p.split()]
        found = licenses.scan(text.encode())
        assert (found["n_base"], found["first_word"], found["last_word"]) == (len(places), min(places, default=None), max(places, default=None))


def test_license_scan(docs):
    text = "Released under the\nMIT-License. Apache License, Version 2; under the mit license!\n// SPDX-License-Identifier: ISC OR GPL-3.0"
    found = licenses.scan(text.encode())
    assert (found["n_base"], found["first_word"], found["last_word"]) == (3, 1, 9)
    assert found["base_labels"] == "apache-2,mit" and found["labels"] == "apache-2,gpl-3,isc,mit" and found["permissive"]
    assert licenses.scan(b"sunder the mit licenses")["n_base"] == 0
    words = [len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())) for _, t, _, _ in odd_rows()]
    assert sorted(r["n_words"] for r in licenses.scan_licenses(docs).collect()) == sorted(words)


def test_repeated_passages(spark, docs):
    rng = random.Random(7)
    passage, other = sentence(rng, 55), sentence(rng, 300)
    near = other.split()
    near[150] = "changed"
    rows = [(i, sentence(rng, 200), "en", "s") for i in range(60)]
    for i in (4, 17, 33, 50):  # the same passage at different places
        rows[i] = (i, f"{sentence(rng, 10 * i)} {passage}\n{sentence(rng, 30)}", "en", "s")
    rows += [(70, other, "en", "s"), (71, " ".join(near), "en", "s"), (72, sentence(rng, 30), "en", "s"), (73, rows[72 - 10][1] if len(rows) > 62 else "", "en", "s")]
    frame = table(spark, rows[:63]).repartition(4)
    found = repeats.repeated_passages(frame).collect()
    assert {r["doc_id"] for r in found} == {17, 33, 50, 71}
    for r in found:
        if r["doc_id"] != 71:
            assert r["first_word"] == 10 * r["doc_id"] and r["end_word"] == r["first_word"] + 55 and r["copy_of"] < r["doc_id"]
    cut = {r["doc_id"]: r["text"] for r in repeats.cut_passages(frame, repeats.repeated_passages(frame)).collect()}
    assert set(cut) == {r[0] for r in rows[:63]} - {71} and sum(passage in t for t in cut.values()) == 1
    assert all(cut[i] == t for i, t, _, _ in rows[:63] if i not in (17, 33, 50, 71))
    assert {r["doc_id"] for r in repeats.repeated_passages(docs).collect()} == {7}


def test_every_exact_passage_is_listed(spark):
    rng = random.Random(13)
    line, before, after = sentence(rng, 45), sentence(rng, 8), sentence(rng, 7)
    # Every document has the line; only 20, 55 and 90 share the words around it, and 55 has them twice.
    rows = [(i, f"{sentence(rng, 60)} {line} {sentence(rng, 60)}", "en", "s") for i in range(100)]
    for i in (20, 55, 90):
        rows[i] = (i, f"{sentence(rng, 60)} {before} {line} {after} {sentence(rng, 60)}", "en", "s")
    rows[55] = (55, f"{rows[55][1]} {before} {line} {after}", "en", "s")
    found = repeats.repeated_passages(table(spark, rows).repartition(6)).where("copy_of = 20").collect()
    assert {(r["doc_id"], r["first_word"], r["end_word"]) for r in found} == {(55, 60, 120), (55, 180, 240), (90, 60, 120)}


def test_unique_windows_take_no_place_in_the_bitmap(spark):
    keys = spark.range(50_000).selectExpr("xxhash64(id) AS key")
    bits = repeats._repeated_bits(keys.union(keys.where("key % 1000 = 0")))
    repeated = {r["key"] % repeats.BITS for r in keys.where("key % 1000 = 0").collect()}
    assert int(np.bitwise_count(bits).sum()) == len(repeated)
    assert repeats._has(bits, np.array(sorted(repeated), np.uint64)).all()


def test_the_bitmap_leaves_no_shuffle_files(spark):
    status = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in status.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = shuffled()
    repeats._repeated_bits(spark.range(50_000).selectExpr("xxhash64(id % 40000) AS key").repartition(3))
    assert not shuffled() - before


def test_copies_name_the_earliest_document_of_each_stretch(spark):
    rng = random.Random(21)
    one, two = sentence(rng, 80), sentence(rng, 90)
    # The whole of 30 returns in 40 and 41; its first part stands in 20 already.
    rows = [(20, f"{sentence(rng, 40)} {one}", "en", "s"), *((i, f"{one} {two}", "en", "s") for i in (30, 40, 41))]
    found = {(r["doc_id"], r["copy_of"], r["first_word"], r["end_word"]) for r in repeats.repeated_passages(table(spark, rows)).where("similarity = 1").collect()}
    # The copies are near-equal to 30 as a whole, too.
    assert found == {(30, 20, 0, 80), *((i, *rest) for i in (40, 41) for rest in ((20, 0, 80), (30, 31, 170), (30, 0, 170)))}


def test_passages_side_by_side_in_one_text_only():
    rng = random.Random(12)
    one, two, three = (sentence(rng, 60).split() for _ in range(3))
    apart = [sentence(rng, 100).split() for _ in range(3)]
    edited = [*one[:30], "changed", *one[31:]]
    text = [*edited, *two, *apart[0], *three]
    other = [*one, *apart[1], *two, *apart[2], *three]
    found = repeats.common_passages(*(repeats.shingles(" ".join(words).encode()) for words in (text, other)))
    assert [(first, end) for first, end, _ in found] == [(0, 60), (60, 120), (220, 280)]


def test_compact_windows_are_all_wide_stretches():
    import numpy as np

    rng = np.random.default_rng(8)
    texts = [rng.integers(0, 50, n).astype(np.uint64) for n in (0, 3, 40, 90)]
    found = set(zip(*(x.tolist() for x in repeats.compact_windows(texts, 10, 1))))
    values = repeats._mix(np.concatenate(texts), 1) >> np.uint64(8)
    expected, at = set(), 0
    for number, text in enumerate(texts):
        v = values[at : at + len(text)].tolist()
        at += len(text)
        for c in range(len(v)):
            left = next((i + 1 for i in range(c - 1, -1, -1) if v[i] <= v[c]), 0)
            right = next((i - 1 for i in range(c + 1, len(v)) if v[i] < v[c]), len(v) - 1)
            if right - left + 1 >= 10:
                expected.add((number, c, left, right))
    assert found == expected


def test_prefix_hashes():
    one, two = prefix_hash.PrefixHashes("xxabcabcde"), prefix_hash.PrefixHashes("abcabcdz漢")
    assert one.spans([2, 5], [5, 8])[0] == one.spans([2, 5], [5, 8])[1]
    assert one.common_extension(2, two, 0) == 7 and one.common_extension(0, two, 0) == 0
    assert prefix_hash.likeness(prefix_hash.fingerprint(""), prefix_hash.fingerprint("")) == 1
    text = sentence(random.Random(9), 500)
    near = prefix_hash.likeness(prefix_hash.fingerprint(text), prefix_hash.fingerprint(text[:1000] + "#" + text[1001:]))
    assert 0.8 < near < 1


def test_likeness_of_edited_texts():
    rng = random.Random(13)
    like = lambda a, b: prefix_hash.likeness(prefix_hash.fingerprint(a), prefix_hash.fingerprint(b))
    for size in (40, 300, 3000):
        text, other = sentence(rng, size), sentence(rng, size)
        assert like(text, "#" + text[1:-1] + "#") > 0.7  # only the ends differ
        assert like(text, other) < 0.1
        spans = lambda t: {t[i : i + prefix_hash.SPAN] for i in range(len(t) - prefix_hash.SPAN + 1)}
        moved = text[len(text) // 2 :] + other[: len(text) // 4] + text[: len(text) // 2]
        share = len(spans(text) & spans(moved)) / len(spans(text) | spans(moved))
        assert abs(like(text, moved) - share) < 0.45  # sixteen samples
    assert like("a", "b") == 0 and like("", "b") == 0 and like("x" * 100, "x" * 101) < 1


def test_fingerprints_meet_the_next_document(spark, docs):
    rng = random.Random(10)
    rows = [(i * 3, sentence(rng, rng.randint(0, 50)), "en", "s") for i in range(100)]
    found = prefix_hash.fingerprint_documents(table(spark, rows).repartition(7)).collect()
    assert len(found) == len(rows)
    for r in found:
        i = r["doc_id"] // 3
        own, after = rows[i][1], rows[i - 1][1]
        text = own[: len(own) - len(own) // 3] + after[: len(own) // 3]
        assert r["edited_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert r["near_edited"] == prefix_hash.likeness(r["fingerprint"], prefix_hash.fingerprint(text))
        assert r["near_next"] == prefix_hash.likeness(r["fingerprint"], prefix_hash.fingerprint(rows[i - 1][1]))
    odd = prefix_hash.fingerprint_documents(docs).collect()
    assert sorted(r["n_chars"] for r in odd) == sorted(len(t or "") for _, t, _, _ in odd_rows())
