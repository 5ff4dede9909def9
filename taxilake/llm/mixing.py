"""Mixing sources to target weights by repeating and leaving out documents.

Each source gets a target in words. A document of a source with target t and size s should appear t / s
times on average, which is rarely a whole number. Rounding every document by itself would let the total
drift, so the fractions are rounded together by pivotal rounding: two documents with fractional copy
probabilities meet, and words move from one to the other in a random direction until one of them is
taken or left. The direction's odds keep every document's expected copies, and the words of the pair
stay the same, so a source misses its target by less than one document.

Documents meet in small blocks, each of which leaves one undecided document. The undecided ones meet in
blocks again, up to one per source: a reduction tree in which no task holds more than a few blocks at a
time, however large a source is. All of it is DataFrame functions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.operators.ordering import global_index
from taxilake.session import materialize

#: Documents that meet in one block, on average.
BLOCK = 32


def word_count(column: str) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(column).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, NULL last, take the ``weights`` in turn and divide ``share`` times all
    words in proportion. None gets more than ``most`` times its own size; what is too much is shared out
    again among the others, until none is above.
    """
    ranked = global_index(sources, [F.col("source").asc_nulls_last()], "position")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int"))
    ranked = materialize(ranked.withColumn("weight", weight).drop("position"), "mix-sources")
    level, full_before = 0.0, -1
    while True:
        # ``level`` is the number of words per unit of weight; sources that it would overfill are full.
        full = F.col("weight") * level >= most * F.col("source_size")
        size = F.col("source_size").cast("double")
        state = ranked.agg(
            F.count_if(full).alias("full"), F.sum(size).alias("all"),
            F.sum(F.when(full, most * size).otherwise(0.0)).alias("used"), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if state["full"] == full_before or not state["open"]:
            return ranked.select("source", "source_size", F.least(F.col("weight") * level, most * size).alias("target"))
        full_before, level = state["full"], (share * state["all"] - state["used"]) / state["open"]


def _meet(seed: int, state: Column, item: Column) -> Column:
    """One step of pivotal rounding between the undecided document and the next one of the block."""
    held = state["open"]
    held_words, item_words = held["chance"] * held["size"], item["chance"] * item["size"]
    to_item = F.least(held_words, item["size"] - item_words)  # until one is left out or the other taken
    to_held = F.least(item_words, held["size"] - held_words)
    draw = F.pmod(F.xxhash64(held["id"], item["id"], F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    moved = F.when(draw * (to_item + to_held) < to_held, -to_item).otherwise(to_held)
    held_after, item_after = held_words + moved, item_words - moved
    # Which of the two is decided follows from the words that moved, not from rounded sums.
    item_full = (moved < 0) & (to_item == item["size"] - item_words)
    held_empty = (moved < 0) & ~item_full
    held_full = (moved >= 0) & (to_held == held["size"] - held_words)
    held_decided = held_empty | held_full
    keep = lambda who, words: F.struct(who["id"].alias("id"), who["size"].alias("size"), F.least(F.greatest(words / who["size"], F.lit(0.0)), F.lit(1.0)).alias("chance"))
    done = lambda who, taken: F.struct(who["id"].alias("id"), taken.cast("int").alias("copies"))
    return F.when(held.isNull(), F.struct(item.alias("open"), state["done"].alias("done"))).otherwise(
        F.struct(
            F.when(held_decided, keep(item, item_after)).otherwise(keep(held, held_after)).alias("open"),
            F.concat(state["done"], F.array(F.when(held_decided, done(held, held_full)).otherwise(done(item, item_full)))).alias("done"),
        )
    )


def pivotal_rounding(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Decide 0 or 1 for every row of (``source``, ``id``, ``size``, ``chance``) with 0 < chance < 1.

    Returns ``source``, ``id`` and ``copies``. Per source the sum of size times copies differs from that of
    size times chance by less than one row's size. The same rows and seed give the same answer.
    """
    sizes = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    open_ = rows.join(sizes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    decided, level = [], 0
    item = F.struct("id", F.col("size").cast("double").alias("size"), F.col("chance").cast("double").alias("chance"))
    while True:
        block = F.pmod(F.xxhash64("id", F.lit(seed), F.lit(level)), F.col("blocks"))
        blocks = open_.groupBy("source", "blocks", block.alias("block")).agg(F.array_sort(F.collect_list(item)).alias("items"))
        kind = blocks.schema["items"].dataType.elementType
        start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<struct<id:{kind['id'].dataType.simpleString()},copies:int>>").alias("done"))
        folded = F.aggregate("items", start, partial(_meet, seed + level))
        result = materialize(blocks.select("source", "blocks", folded.alias("state")), "mix-level")
        decided.append(result.select("source", F.inline("state.done")))
        rest = result.select("source", "blocks", "state.open.*")
        if not result.where("blocks > 1").limit(1).count():
            draw = F.pmod(F.xxhash64("id", F.lit(seed), F.lit("last")), F.lit(1 << 52)) / float(1 << 52)
            decided.append(rest.select("source", "id", (draw < F.col("chance")).cast("int").alias("copies")))
            break
        open_ = rest.withColumn("blocks", F.ceil(F.col("blocks") / BLOCK))
        level += 1
    out = decided[0]
    for part in decided[1:]:
        out = out.union(part)
    return out


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: float = 2.0, seed: int = 0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how often each document appears so that sources reach their targets in words.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (copies times size). No document appears more than ``most`` times, rounded up. NULL is a
    source of its own; documents without words are taken as often as the whole part of their source's
    rate; rows of a source with equal or NULL ids are decided together; an empty table gives an empty
    result. Reruns agree.
    """
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(text_col).alias("size"))
    sized = materialize(sized, "mix-sizes")
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.col("source").alias("of"), "source_size", "target", rate.alias("rate"))
    units = sized.groupBy("source", "id").agg(F.sum("size").alias("size")).where("size > 0")
    units = units.join(rates, F.col("source").eqNullSafe(F.col("of")))
    fraction = (F.col("rate") - F.floor("rate")).alias("chance")
    rounded = pivotal_rounding(units.select("source", "id", "size", fraction).where("chance > 0"), seed)
    rounded = rounded.select(F.col("source").alias("s"), F.col("id").alias("i"), "copies")
    rows = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).join(
        rounded, F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i")), "left"
    )
    copies = (F.floor("rate") + F.coalesce("copies", F.lit(0))).cast("long")
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
