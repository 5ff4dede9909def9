"""Find personal data in texts: fixed patterns, and a skip-chain conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual notation. The same number often
returns without its plus sign, or with other separators. So everything in a text that looks like a number of some length or
an address is a token of a random field, with one of the four kinds or none as its label. A token's look and the word
before it give each label a weight. Neighbouring tokens are joined by an edge, and so are distant tokens that end in the
same digits or have the same mailbox: these skip edges carry labels through the whole text. What the patterns found is known;
loopy belief propagation works out the other labels.

The weights are log ratios of counts over the whole corpus, taken piece by piece: labels by look, by word before, and by pair
of neighbours. These tables have a fixed size, whatever the corpus.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.arrow import map_batches

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LABELS = len(KINDS) + 1
#: The share of unmatched tokens that may be personal data after all, spread over the kinds.
MISSED = 0.05
#: Log odds that tokens joined by a skip edge have the same label.
SAME = 6.0
#: Count that pulls the weights of rare looks, words and pairs towards those of all tokens.
PRIOR = 20.0
LEAST_PROBABILITY = 0.7
STEPS = 50

# The run before an @ is taken whole, found or not, so that long texts are read only once.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.+-])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}(?!\w)")
_ADDRESS = re.compile(r"(?<![\w.+-])[\w.+-]{1,64}(?: ?[(\[]at[)\]] ?|@)[\w.-]{1,255}", re.IGNORECASE)
_NOT_DIGIT = re.compile(r"[^0-9]+")
_SEPARATORS = " -.("
_LOOKS, _WORDS = 32 * 16 * 2, 64


class Token(NamedTuple):
    """A stretch of text that may be personal data; ``label`` is NONE unless a pattern found it."""

    start: int
    end: int
    label: int
    look: int
    word: int
    key: str


def luhn(digits: str) -> bool:
    """Whether the last digit of a card number checks the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """What the patterns find: start, kind and end, in order."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _token(text: str, start: int, end: int, label: int) -> Token:
    part = text[start:end]
    digits = _NOT_DIGIT.sub("", part)
    mailbox = re.split(r"@| ?[(\[]at", part, maxsplit=1, flags=re.IGNORECASE)
    if len(mailbox) > 1:
        look, key = 31 * 32 + ("@" in part), mailbox[0].lower()
    else:
        separators = sum(1 << i for i, s in enumerate(_SEPARATORS) if s in part)
        look, key = min(len(digits), 30) * 32 + separators * 2 + (len(digits) >= 14 and luhn(digits)), digits[-7:]
    before = text[max(start - 40, 0) : start].split()
    word = zlib.crc32(before[-1].strip(":.,;").lower().encode()) % _WORDS if before else 0
    return Token(start, end, label, look, word, key)


def tokens(text: str, spans: list[tuple[int, int, int]]) -> list[Token]:
    """What the patterns found and what else looks like personal data, in order."""
    found = [_token(text, start, end, kind) for start, kind, end in spans]
    covered = sorted((start, end) for start, _, end in spans)
    at = 0
    others = [m.span() for m in _NUMBER.finditer(text)]
    if "@" in text or "at)" in text.lower() or "at]" in text.lower():
        others += [m.span() for m in _ADDRESS.finditer(text)]
    reach = 0
    for start, end in sorted(others):
        while at < len(covered) and covered[at][0] < end:
            reach, at = max(reach, covered[at][1]), at + 1
        if start >= reach:
            found.append(_token(text, start, end, NONE))
            reach = end
    return sorted(found)


class Field(NamedTuple):
    """Log weights of each label by look and by word before, and of each pair of labels of neighbours."""

    looks: np.ndarray
    words: np.ndarray
    pairs: np.ndarray


def fit_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Count over all texts how looks, words before and neighbours go with what the patterns find."""

    def count(batch: pa.RecordBatch) -> dict | None:
        seen: Counter = Counter()
        for text in batch.column("text").to_pylist():
            labelled = tokens(text, pattern_spans(text)) if text else []
            for t in labelled:
                seen.update([(0, t.look, t.label), (1, t.word, t.label)])
            seen.update((2, one.label, two.label) for one, two in zip(labelled, labelled[1:]))
        if not seen:
            return None
        table, row, label = (pa.array(column, pa.int32()) for column in zip(*seen))
        return {"table": table, "row": row, "label": label, "tokens": pa.array(seen.values(), pa.int64())}

    counted = map_batches(docs.select(F.col(text_col).cast("string").alias("text")), count, "table int, row int, label int, tokens long")
    tables = [np.zeros((size, LABELS)) for size in (_LOOKS, _WORDS, LABELS)]
    for table, row, label, number in counted.groupBy("table", "row", "label").agg(F.sum("tokens")).collect():
        tables[table][row, label] = number
    looks, words, pairs = tables
    share = (looks.sum(axis=0) + 1) / (looks.sum() + LABELS)
    given = lambda counts: (counts + PRIOR * share) / (counts.sum(axis=1, keepdims=True) + PRIOR)
    missed = np.append(np.full(len(KINDS), MISSED / len(KINDS)), 0)
    pairs = pairs + pairs.T  # the order of neighbours says nothing
    return Field(np.log((1 - MISSED) * given(looks) + missed), np.log(given(words) / share), np.log(given(pairs) / share))


def probabilities(weights: np.ndarray, edges: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Probability of every label of every node, by loopy belief propagation in logarithms.

    ``weights`` has a row per node, ``edges`` the two nodes of every edge and ``potentials`` its weights per pair of labels.
    """
    source, target = np.concatenate((edges, edges[:, ::-1])).T
    potentials = np.concatenate((potentials, potentials.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), weights.shape[1]))

    def beliefs() -> np.ndarray:
        total = weights.copy()
        np.add.at(total, target, messages)
        return total

    for _ in range(STEPS):
        sent = np.logaddexp.reduce((beliefs()[source] - messages[back])[:, :, None] + potentials, axis=1)
        sent -= np.logaddexp.reduce(sent, axis=1, keepdims=True)
        settled = not len(sent) or np.abs(sent - messages).max() < 1e-4
        messages = (messages + sent) / 2
        if settled:
            break
    total = beliefs()
    return np.exp(total - np.logaddexp.reduce(total, axis=1, keepdims=True))


def label_tokens(found: list[Token], field: Field) -> list[int]:
    """The label of every token of a text; what a pattern found keeps its kind."""
    if all(t.label != NONE for t in found):
        return [t.label for t in found]
    known = np.full((LABELS, LABELS), -30.0)
    np.fill_diagonal(known, 0)
    weights = np.array([known[t.label] if t.label != NONE else field.looks[t.look] + field.words[t.word] for t in found])
    near = [(i, i + 1) for i in range(len(found) - 1)]
    # Each token is joined to the one before it with the same key, so a chain holds all of them.
    last: dict[str, int] = {}
    same = []
    for i, t in enumerate(found):
        if t.key in last:
            same.append((last[t.key], i))
        last[t.key] = i
    edges = np.array(near + same, np.int64).reshape(-1, 2)
    potentials = np.concatenate((np.broadcast_to(field.pairs, (len(near), LABELS, LABELS)), np.broadcast_to(SAME * np.eye(LABELS), (len(same), LABELS, LABELS))))
    likely = probabilities(weights, edges, potentials)
    best = np.where(likely[:, :NONE].max(axis=1) >= LEAST_PROBABILITY, likely[:, :NONE].argmax(axis=1), NONE)
    return [t.label if t.label != NONE else int(b) for t, b in zip(found, best)]


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the personal data of every text.

    Returns ``doc_id``, the number of places found by each pattern (``n_email``, ``n_ip``, ``n_card``, ``n_phone``),
    ``base_sha256`` of their list, and ``spans``, the list of all places, those of ``field`` included: ``kind:start:end`` in
    characters from 0, the end excluded, by start and then kind. NULL and empty texts have none; long texts are read whole;
    repeated rows are each listed; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def find(batch: pa.RecordBatch) -> dict:
        rows = []
        for text in batch.column("text").to_pylist():
            base = pattern_spans(text or "")
            found = tokens(text or "", base)
            added = [(t.start, label, t.end) for t, label in zip(found, label_tokens(found, field)) if t.label == NONE != label]
            number = Counter(kind for _, kind, _ in base)
            rows.append((*(number[k] for k in range(len(KINDS))), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(sorted(base + added))))
        names = [f"n_{k}" for k in KINDS]
        columns = dict(zip([*names, "base_sha256", "spans"], zip(*rows)))
        return {"doc_id": batch.column("doc_id")} | {name: pa.array(v, pa.int64() if name in names else pa.string()) for name, v in columns.items()}

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, find, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
