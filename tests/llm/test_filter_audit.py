"""The filter audit against running every order of the filters on small invented documents."""

import random
import re
from collections import Counter
from itertools import permutations

from taxilake.llm import filter_audit
from tests.llm.rows import odd_rows, sentence, table


def failures(rows):
    """Source, failed filters and id of every document, found plainly."""
    least = {}
    for i, text, *_ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    for i, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in least and (i is None or least[text] < i),
        }
        yield source or "", {f for f in fails if fails[f]}, i


def steps(rows, labels):
    found, judged = [], list(failures(rows))
    for part in {p for p, *_ in judged}:
        mine, shapley, steps = [r for r in judged if r[0] == part], Counter(), []
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                lost = [sum(labels.get(r[2], (0, 0))[k] for r in gone) for k in (0, 1)]
                fail = sum(f in r[1] for r in mine)
                steps.append((part, "".join(order), step, len(left), len(gone), fail - len(gone), sum(r[1] == {f} for r in mine), *lost))
        found += [(*s, shapley[s[1][s[2] - 1]]) for s in steps]
    return sorted(found)


def test_every_step_of_every_order(spark):
    rng = random.Random(2)
    rows = odd_rows()
    for i in range(100, 180):
        text = sentence(rng, rng.choice([20, 60]), "ab" if i % 3 else "abcdefghijklm") + rng.choice(["", " #", " ABCDEFGHIJKLMNOPQR"])
        rows += [(i, text, "en", rng.choice("ab"))] + [(i + 500, text, "en", "c")] * (i % 2)
    marks = {i: (i % 2, i % 5 == 0) for i in range(100, 700, 3)}
    labels = spark.createDataFrame([(i, *map(int, m)) for i, m in marks.items()] * 2 + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit.audit_filters(table(spark, rows), labels).collect())) == steps(rows, marks)


def test_no_documents(spark):
    assert filter_audit.audit_filters(table(spark, []), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_path_weights_sum_to_all_orders():
    weights = filter_audit.path_weights(5)
    assert len(weights) == 80
    assert all(sum(w for (_, g), w in weights.items() if g == f) == 120 for f in range(5))
