"""Connected components of a table of links, by alternating star contractions.

Each step replaces the links of a node by links to its smallest neighbour, once for the larger
neighbours and once for the smaller ones, until every component is a star around its smallest node.
The number of steps grows with the logarithm of the longest chain. Links stay in tables: each step is
written to the checkpoint folder, which also cuts the lineage, and nothing but a checksum reaches the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows of ``node``, ``component`` for every node of ``links`` but each component's smallest.

    ``links`` has the columns ``high`` and ``low`` of one comparable type. Links to itself and links
    with NULL are ignored; repeated links change nothing; no links give an empty result.
    """
    pairs = links.where("high != low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    pairs = materialize(pairs.distinct(), "links")
    before = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = state
        pairs = materialize(_small_star(_large_star(pairs)), "links")
