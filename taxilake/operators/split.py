"""Halve groups of stored rows by position without ranking a whole group in one task.

For a group of ``n`` rows, the first ``floor(n/2)`` rows by position form half 0 and the rest half 1
(an odd row goes to half 1). A plain ``row_number`` over the group would put the whole group in one
task; a group can be a third of the data. Instead the position of the first row of half 1 is looked up:

1. rows are counted per group and block of positions in a partial aggregate, and a window over these
   counts finds the block that holds the cut of each group;
2. only the rows of that block are ranked, which gives the position of the cut;
3. every row is compared with the cut of its group. The cuts are a written table of one row per group,
   so Spark knows its size, and the rows need no shuffle while it is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import materialize

# Positions per block: the most rows ranked together in one window partition.
BLOCK_ROWS = 1 << 16


def _same_group(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"__{k}"]) for k in keys])


def _cuts(rows: DataFrame, group: list[str], position: str, block_rows: int) -> DataFrame:
    """``(__<group column>..., __cut)``: the position at which half 1 of each group begins."""
    blocked = rows.select(*group, position, F.floor(F.col(position) / F.lit(block_rows)).alias("block"))
    counts = blocked.groupBy(*group, "block").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("block"))
    first_half = F.floor(F.sum("n").over(Window.partitionBy(*group)) / 2)
    found = counts.select(*group, "block", (first_half - upto + F.col("n")).alias("__skip"), "n").where("__skip >= 0 and __skip < n")
    found = materialize(found.select(*[F.col(k).alias(f"__{k}") for k in (*group, "block")], "__skip"), "cut_blocks")
    inside = blocked.join(found, _same_group(blocked, found, [*group, "block"]))
    ranked = inside.withColumn("__rank", F.row_number().over(Window.partitionBy(*group).orderBy(position)))
    cuts = ranked.where("__rank = __skip + 1").select(*[f"__{k}" for k in group], F.col(position).alias("__cut"))
    return materialize(cuts, "cuts")


def split_in_two(rows: DataFrame, group: list[str], position: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``half`` (0 or 1) to ``rows`` by position within each ``group``; NULL is a group like any other."""
    cuts = _cuts(rows, group, position, block_rows)
    half = F.when(rows[position] < cuts["__cut"], 0).otherwise(1)
    return rows.join(cuts, _same_group(rows, cuts, group)).select(*[rows[c] for c in rows.columns], half.alias("half"))
