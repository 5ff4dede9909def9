"""Quality rules with thresholds that adapt to each language and source.

Fixed cutoffs fit one corpus and fail the next: a table-heavy source has more symbols than a novel.
Here every text statistic is summarised per language and source by a mergeable quantile sketch, the
upper limit follows from the sketch's quartiles, and documents are joined with the limits of their own
group. The fewer documents a group has, the more the quartiles of its language count in its own. The sketch keeps one counter per logarithmic bucket (relative error ``SKETCH_ERROR``), so
merging is addition: partial sketches combine in any order with the same result, and a source that
holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.llm.arrow import map_batches, text_bytes
from taxilake.session import materialize

SYMBOLS = b"#*$%&|<>"
MARKS = b"!?#*$%&|<>=+^~@_{}[]/\\"
CAPITALS = bytes(range(65, 91))

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Relative error of a sketched quantile.
SKETCH_ERROR = 0.01
#: A limit lies this many interquartile ranges above the upper quartile.
FENCE = 6.0
#: The quartiles of a language count in those of its sources like so many more documents, and those of all
#: documents in a language. As the fence is wide, the rough quartiles of a few dozen documents serve well.
WIDER_ROWS = 20
#: The least interquartile range assumed for a statistic. Lengths and capitals vary in every text, so the sketches
#: supply their spread. The others are zero in most texts; without a least range a single symbol would exceed.
LEAST_SPREAD = {"symbol_share": 0.01, "mark_share": 0.015, "capital_share": 0.001, "duplicate_line_share": 0.1,
                "repeat_share": 0.04, "word_length": 0.05}

_MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_marks long, n_capitals long"


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = covered = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + 3 - max(start, covered)
            covered = start + 3
    return total


def measure(text: bytes | None) -> tuple[int, ...]:
    """The statistics named in ``_MEASURES`` of one whole text; all zero for NULL."""
    if not text:
        return (0,) * 8
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    return (
        len(words),
        len(b"".join(words).decode("utf-8", "replace")),
        size - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        size - len(text.translate(None, MARKS)),
        size - len(text.translate(None, CAPITALS)),
    )


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: its id, its group columns as ``group_0``, ``group_1``, ... and its statistics."""
    groups = [F.col(c).cast("string").alias(f"group_{i}") for i, c in enumerate(group_cols)]
    rows = docs.select(F.col(id_col).alias("doc_id"), *groups, text_bytes(text_col).alias("text"))
    kept = [f.name for f in rows.schema][:-1]

    def run(batch: pa.RecordBatch) -> dict:
        columns = list(zip(*map(measure, batch.column("text").to_pylist())))
        names = [part.split()[0] for part in _MEASURES.split(", ")]
        return {name: batch.column(name) for name in kept} | {
            name: pa.array(values, pa.int64()) for name, values in zip(names, columns)
        }

    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in rows.schema][:-1])
    return map_batches(rows, run, f"{schema}, {_MEASURES}")


def _shares() -> dict[str, Column]:
    """The statistics that get limits, each independent of the text's length."""
    chars, words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    return {
        "symbol_share": F.col("n_symbols") / chars,
        "mark_share": F.col("n_marks") / chars,
        "capital_share": F.col("n_capitals") / chars,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "repeat_share": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def quantile_sketches(rows: DataFrame, groups: list[str], values: dict[str, Column]) -> DataFrame:
    """Sketch each non-negative value per group: rows of (groups, statistic, bucket, n).

    Bucket b counts values in (g^(b-1), g^b] with g = (1 + e) / (1 - e); zero has a bucket of its own.
    Sketches of disjoint rows merge by adding ``n``.
    """
    step = math.log((1 + SKETCH_ERROR) / (1 - SKETCH_ERROR))
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("statistic"), v.cast("double").alias("value")) for k, v in values.items()]))
    zero = F.lit(-(2**31)).cast("int")
    bucket = F.when(F.col("p.value") > 0, F.ceil(F.log("p.value") / step).cast("int")).otherwise(zero)
    return (
        rows.select(*groups, pairs.alias("p"))
        .groupBy(*groups, F.col("p.statistic").alias("statistic"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sketch_quartiles(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """Merge the sketches to ``groups`` and read off rows, lower and upper quartile per statistic.

    A sketch has at most a few thousand buckets, so a group's running sum stays small however many
    documents it summarises.
    """
    growth = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)
    keys = [*groups, "statistic"]
    merged = sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    ranked = merged.withColumn("upto", F.sum("n").over(running)).withColumn("rows", F.sum("n").over(Window.partitionBy(*keys)))
    value = F.when(F.col("bucket") == -(2**31), F.lit(0.0)).otherwise(2 * F.pow(F.lit(growth), F.col("bucket")) / (growth + 1))
    return ranked.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        F.min(F.when(F.col("upto") >= 0.25 * F.col("rows"), value)).alias("q1"),
        F.min(F.when(F.col("upto") >= 0.75 * F.col("rows"), value)).alias("q3"),
    )


def blend_quartiles(own: DataFrame, wider: DataFrame, shared: list[str]) -> DataFrame:
    """Move each group's quartiles towards those of the ``wider`` group with the same ``shared`` columns, the less the
    more documents the group has."""
    keys = [*shared, "statistic"]
    others = wider.select(*[F.col(c).alias(f"wider_{c}") for c in [*keys, "q1", "q3"]])
    same = [F.col(c).eqNullSafe(F.col(f"wider_{c}")) for c in keys]
    weight = F.col("rows") / (F.col("rows") + WIDER_ROWS)
    blend = {c: weight * F.col(c) + (1 - weight) * F.col(f"wider_{c}") for c in ("q1", "q3")}
    return own.join(others, reduce(and_, same)).withColumns(blend).select(*own.columns)


def _limits(quartiles: DataFrame, groups: list[str], name: str) -> DataFrame:
    """One row per group with a map from statistic to limit."""
    spread = F.create_map(*[x for k, v in LEAST_SPREAD.items() for x in (F.lit(k), F.lit(v))])
    limit = F.col("q3") + FENCE * F.greatest(F.col("q3") - F.col("q1"), spread[F.col("statistic")])
    return quartiles.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("statistic", limit))).alias(name))


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Judge every document by basic rules and by the limits of its language and source.

    Returns one row per input row: ``doc_id``, the counts, ``base_failed`` (too short or too
    repetitive), ``kept`` and ``exceeded`` (the statistics above their limit). NULL and empty texts
    have zero counts and fail; a NULL language or source is a group of its own; an empty table gives
    an empty result; repeated rows are judged alike.
    """
    measures = materialize(text_measures(docs, id_col, text_col, (lang_col, source_col)), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    rows = measures.withColumn("base_failed", failed)
    # Documents that fail the basic rules say nothing about what is usual in their group.
    sketches = materialize(quantile_sketches(rows.where(~F.col("base_failed")), ["group_0", "group_1"], _shares()), "quality-sketches")
    of_all = sketch_quartiles(sketches, [])
    of_langs = blend_quartiles(sketch_quartiles(sketches, ["group_0"]), of_all, [])
    of_sources = blend_quartiles(sketch_quartiles(sketches, ["group_0", "group_1"]), of_langs, ["group_0"])
    by_source = _limits(of_sources, ["group_0", "group_1"], "of_source")
    by_lang = _limits(of_langs, ["group_0"], "of_lang")
    overall = _limits(of_all, [], "of_all")
    by_source = by_source.select(F.col("group_0").alias("s0"), F.col("group_1").alias("s1"), "of_source")
    by_lang = by_lang.select(F.col("group_0").alias("l0"), "of_lang")
    joined = (
        rows.join(by_source, rows["group_0"].eqNullSafe(by_source["s0"]) & rows["group_1"].eqNullSafe(by_source["s1"]), "left")
        .join(by_lang, F.col("group_0").eqNullSafe(F.col("l0")), "left")
        .join(overall, F.lit(True), "left")
    )
    # Only groups in which every document fails the basic rules have no limits of their own.
    limits = F.coalesce("of_source", "of_lang", "of_all")
    exceeded = F.filter(F.array(*[F.when(v > limits[k], F.lit(k)) for k, v in _shares().items()]), lambda x: x.isNotNull())
    return joined.withColumn("exceeded", exceeded).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("exceeded") == 0)).alias("kept"), "exceeded",
    )
