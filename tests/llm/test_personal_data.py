"""Personal data: patterns against plain expressions, label probabilities against enumeration. All data is made up."""

import random
import re
from itertools import product

import numpy as np

from taxilake.llm import personal_data
from tests.llm.rows import odd_rows, sentence, table

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind: int, found: str) -> bool:
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == 1:
        return all(int(p) < 256 for p in found.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "1", "23", "255", "4111 1111 1111 1111", "+1", " ", "(", ")", "-", "_", "%", "é", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        plain = sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m[0]))
        assert personal_data.pattern_spans(text) == plain


def test_repeats_in_other_notation_are_found(spark):
    rng = random.Random(8)
    rows = [(i, f"{sentence(rng, 30)} +1 (0{i}) 555-77{i} {sentence(rng, 30)} 48{i}207{i}", "en", "a") for i in range(10, 60)]
    rows.append((100, "Call +1 (017) 555-7713 or é " + sentence(rng, 300) + " 017 555 7713, not 018 555 9914", "en", "a"))
    docs = table(spark, rows + odd_rows())
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).collect()
    assert len(found) == len(rows) + len(odd_rows())
    spans = {r["doc_id"]: r["spans"] for r in found}
    at = rows[-1][1].index("017 555")
    assert spans[100] == f"phone:5:22,phone:{at}:{at + 12}"
    assert all(spans[i].count(":") == 2 for i in range(10, 60))
    assert spans[None] == spans[1] == spans[2] == ""


def test_no_documents(spark):
    none = table(spark, [])
    assert personal_data.find_personal_data(none, personal_data.fit_field(none)).count() == 0


def test_probabilities_of_a_tree():
    rng = np.random.default_rng(1)
    weights, edges, potentials = rng.normal(size=(5, 3)), np.array([(0, 1), (1, 2), (1, 3), (3, 4)]), rng.normal(size=(4, 3, 3))
    exact = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        score = sum(weights[i, x] for i, x in enumerate(labels)) + sum(p[labels[i], labels[j]] for (i, j), p in zip(edges, potentials))
        for i, x in enumerate(labels):
            exact[i, x] += np.exp(score)
    assert np.allclose(personal_data.probabilities(weights, edges, potentials), exact / exact.sum(axis=1, keepdims=True), atol=1e-3)
