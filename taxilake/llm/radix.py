"""Distributed sort by counting: rows get their places in an order without ever being compared.

Each pass looks at one digit of the key, the least significant first. Rows stand in blocks of consecutive
places. Counting the rows of every digit in every block and summing these counts in the order of digit, then
block, tells where the rows of a digit in a block go; among themselves they keep their order. After the last
digit the places are the final order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilake.session import materialize

#: Bits of a digit: a pass counts 1024 digits.
DIGIT_BITS = 10
#: Rows of a block, as a power of two; a task orders one digit of one block at a time.
BLOCK_BITS = 14


def _digits(key: str, low: int, high: int) -> list[Column]:
    """The digits in which values between ``low`` and ``high`` can differ, the least significant first."""
    if high - low < 1 << 63:
        value, bits = F.col(key).cast("long") - F.lit(low).cast("long"), max((high - low).bit_length(), 1)
    else:  # the difference would overflow; with the sign bit flipped, negative values come first as well
        value, bits = F.col(key).bitwiseXOR(F.lit(-(1 << 63))), 64
    return [F.shiftrightunsigned(value, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1)) for shift in range(0, bits, DIGIT_BITS)]


def _counting_pass(rows: DataFrame, digit: Column) -> DataFrame:
    """Move every row to its place by one digit; rows with the same digit keep their order."""
    rows = rows.withColumn("__digit", digit).withColumn("__block", F.shiftright("place", BLOCK_BITS))
    counts = rows.groupBy("__digit", "__block").agg(F.count(F.lit(1)).alias("__rows"))
    before = lambda window: F.sum("__rows").over(window.rowsBetween(Window.unboundedPreceding, -1))
    # One row per digit: never more than a digit has values.
    digits = counts.groupBy("__digit").agg(F.sum("__rows").alias("__rows"))
    digits = digits.select("__digit", F.coalesce(before(Window.orderBy("__digit")), F.lit(0)).alias("__smaller"))
    earlier = F.coalesce(before(Window.partitionBy("__digit").orderBy("__block")), F.lit(0))
    starts = counts.withColumn("__earlier", earlier).join(digits, "__digit").select("__digit", "__block", (F.col("__smaller") + F.col("__earlier")).alias("__start"))
    within = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("place"))
    moved = rows.withColumn("__within", within).join(starts, ["__digit", "__block"])
    return moved.withColumn("place", F.col("__start") + F.col("__within") - 1).drop("__digit", "__block", "__start", "__within")


def radix_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place``, the position of each row from 0 in the ascending order of the whole-number columns ``keys``.

    The first key counts most. Rows with equal keys stand next to each other in either order. Keys must not be NULL;
    an empty table stays empty. Every pass is written to the checkpoint folder, so a lost executor repeats one pass at
    most and places never change between reads. The number of passes follows the range of the keys.
    """
    placed = materialize(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    ends = placed.agg(*[end(key) for key in keys for end in (F.min, F.max)]).first()
    if ends[0] is None:
        return placed
    for i in reversed(range(len(keys))):
        for digit in _digits(keys[i], ends[2 * i], ends[2 * i + 1]):
            placed = materialize(_counting_pass(placed, digit), "sorted-by-digit")
    return placed
