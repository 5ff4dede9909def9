"""Licence scans: notice phrases and identifier tags found by one automaton, expressions evaluated.

An Aho-Corasick automaton walks each text's words once and reports every phrase. Where it meets an
identifier tag, the licence expression that follows is read with a shunting-yard parser, which turns
``(MIT OR Apache-2.0) AND BSD-3-Clause WITH some-exception`` into postfix order by precedence.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from taxilake.llm.arrow import map_batches, text_bytes
from pyspark.sql import functions as F

#: Phrases whose places are counted, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Further notices: phrase and label.
NOTICE_PHRASES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons zero": "cc0",
    "all rights reserved": "all-rights-reserved",
    "apache license 2 0": "apache-2",
    "gnu gpl": "gpl",
    "gplv2": "gpl-2",
    "gplv3": "gpl-3",
    "gnu lgpl": "lgpl",
    "gnu free documentation license": "gfdl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl-1",
    "artistic license": "artistic",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "released into the public domain": "public-domain",
    "cc by": "cc-by",
    "attribution sharealike": "cc-by-sa",
    "attribution noncommercial": "cc-by-nc",
    "attribution noderivatives": "cc-by-nd",
    "sil open font license": "ofl-1.1",
    "open database license": "odbl",
}
TAG = "spdx license identifier"

#: Licence ids in tags, lower-case and without "-only", "-or-later" and "+", and the labels of their licences.
ID_LABELS = {
    "0bsd": "0bsd",
    "afl-3.0": "afl-3",
    "agpl-3.0": "agpl",
    "apache-1.1": "apache-1.1",
    "apache-2.0": "apache-2",
    "artistic-2.0": "artistic",
    "bsd-2-clause": "bsd-2-clause",
    "bsd-3-clause": "bsd-3-clause",
    "bsd-4-clause": "bsd-4-clause",
    "bsl-1.0": "bsl-1",
    "cc-by-3.0": "cc-by",
    "cc-by-4.0": "cc-by",
    "cc-by-nc-4.0": "cc-by-nc",
    "cc-by-nc-nd-4.0": "cc-by-nc-nd",
    "cc-by-nc-sa-4.0": "cc-by-nc-sa",
    "cc-by-nd-4.0": "cc-by-nd",
    "cc-by-sa-3.0": "cc-by-sa",
    "cc-by-sa-4.0": "cc-by-sa",
    "cc0-1.0": "cc0",
    "cddl-1.0": "cddl",
    "epl-1.0": "epl",
    "epl-2.0": "epl",
    "eupl-1.2": "eupl",
    "gfdl-1.3": "gfdl",
    "gpl-2.0": "gpl-2",
    "gpl-3.0": "gpl-3",
    "isc": "isc",
    "lgpl-2.0": "lgpl",
    "lgpl-2.1": "lgpl",
    "lgpl-3.0": "lgpl",
    "mit": "mit",
    "mit-0": "mit-0",
    "mpl-1.1": "mpl",
    "mpl-2.0": "mpl",
    "ncsa": "ncsa",
    "odbl-1.0": "odbl",
    "ofl-1.1": "ofl-1.1",
    "postgresql": "postgresql",
    "psf-2.0": "psf",
    "python-2.0": "psf",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl",
    "x11": "x11",
    "zlib": "zlib",
}

#: Labels of licences under which a text may be reused freely; an expression holds if these satisfy it.
PERMISSIVE = frozenset({
    "0bsd", "apache-2", "bsd", "bsd-2-clause", "bsd-3-clause", "bsl-1", "cc-by", "cc0", "isc", "mit", "mit-0", "ncsa", "postgresql", "psf", "unlicense", "x11", "zlib",
})

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# ASCII letters and digits and everything beyond ASCII belong to words; other bytes separate them.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_TAGGED = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?|[^\s()]+")
_EXCEPTION = re.compile(r"-(exception|note)(-[0-9.]+)?\Z")


def license_label(symbol: str) -> str | None:
    """The label of a lower-case licence id, one for all ways to write it; None if no such licence is known."""
    if symbol.startswith("licenseref-"):
        return symbol
    plain = re.sub(r"(-only|-or-later|\+)\Z", "", symbol)
    return ID_LABELS.get(plain)


def complete_expression(symbols: list[str]) -> list[str]:
    """The longest start of ``symbols`` that is an expression of known licences; prose may follow it."""
    depth = end = 0
    before = ""  # the operator or bracket that asks for a licence or an exception; None after one of these
    for place, symbol in enumerate(symbols, 1):
        if before is None:
            if symbol == ")" and depth:
                depth -= 1
            elif symbol in PRECEDENCE:
                before = symbol
            else:
                break
        elif symbol == "(" and before != "with":
            depth += 1
        elif _EXCEPTION.search(symbol) if before == "with" else license_label(symbol):
            before = None
        else:
            break
        if before is None and not depth:
            end = place
    return symbols[:end]


def to_postfix(expression: str) -> list[str]:
    """Licence ids and operators in postfix order; what follows the longest complete expression is left out.

    Raises ``ValueError`` where no complete expression stands at the start.
    """
    out: list[str] = []
    waiting: list[str] = []
    for symbol in complete_expression([s.lower() for s in _SYMBOL.findall(expression)]):
        if symbol == "(":
            waiting.append(symbol)
        elif symbol == ")":
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif symbol in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[symbol]:
                out.append(waiting.pop())
            waiting.append(symbol)
        else:
            out.append(symbol)
    if not out:
        raise ValueError(f"no complete licence expression: {expression!r}")
    return out + waiting[::-1]


def evaluate(postfix: list[str], allowed: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool]:
    """The labels of the licences an expression names, and whether the allowed ones satisfy it.

    ``or`` needs one side, ``and`` both; ``with`` adds an exception, which only widens its licence.
    """
    stack: list[tuple[set[str], bool]] = []
    for symbol in postfix:
        if symbol in PRECEDENCE:
            (right, right_holds), (left, left_holds) = stack.pop(), stack.pop()
            holds = {"or": left_holds or right_holds, "and": left_holds and right_holds, "with": left_holds}[symbol]
            stack.append((left if symbol == "with" else left | right, holds))
        else:
            label = license_label(symbol) or symbol  # an exception has no label
            stack.append(({label}, label in allowed))
    return stack[-1]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: bytes | None) -> dict:
    """Notices, labels and score of one whole text."""
    words = (text or b"").translate(_WORD_BYTES).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    labels, base, places, tagged = set(), set(), [], False
    passed = counted = 0  # words before the end of the phrase at hand, and up to where they are counted
    for end, phrase in _automaton().iter(line):
        if phrase == TAG:
            tagged = True
            continue
        if phrase in BASE_PHRASES:
            passed, counted = passed + line.count(" ", counted, end), end
            places.append(passed - len(phrase.split()))
            base.add(BASE_PHRASES[phrase])
        if phrase in NOTICE_PHRASES:
            labels.add(NOTICE_PHRASES[phrase])
    expressions, permitted = [], None
    for match in _TAGGED.finditer(text) if tagged else ():
        try:
            named, holds = evaluate(to_postfix(match[1].decode("utf-8", "replace")))
        except ValueError:
            continue
        labels |= named
        expressions.append(match[1].decode("utf-8", "replace"))
        permitted = holds and permitted is not False
    labels |= base
    return {
        "n_words": len(words), "n_base": len(places),
        "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)),
        # An identifier tag is a statement made for machines, a notice phrase may also be a quotation.
        "score": 1.0 if expressions else 0.9 if base else 0.7 if labels else 0.0,
        "expressions": expressions, "permissive": permitted,
    }


_SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, expressions array<string>, permissive boolean"


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find licence notices and identifier tags in every whole text; one row per input row.

    ``n_base`` counts the places of ``BASE_PHRASES``, ``first_word`` and ``last_word`` are their smallest
    and largest start (words from 0, NULL without any). ``labels`` adds those of further notices and of
    the tagged expressions, which ``expressions`` lists and ``permissive`` judges (NULL without any).
    NULL and empty texts have no words and no labels; malformed expressions are passed over.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_bytes(text_col).alias("text"))
    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64(), "array<string>": pa.list_(pa.string()), "boolean": pa.bool_()}
    fields = [part.split() for part in _SCHEMA.split(", ")]

    def run(batch: pa.RecordBatch) -> dict:
        found = [scan(text) for text in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id")} | {name: pa.array([x[name] for x in found], types[kind]) for name, kind in fields}

    return map_batches(rows, run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}")
