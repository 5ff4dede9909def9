"""Joins of trips to lookups.

Spark broadcasts a lookup when its size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise shuffles both sides, where adaptive execution splits skewed partitions (a single drop-off id can
hold a tenth of all trips).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_trips(trips: DataFrame, zones: DataFrame, fact_key: str, attrs: dict[str, str]) -> DataFrame:
    """Add zone attributes (dimension column -> output name) to every trip by its ``fact_key`` id.

    Every trip is kept once; unmatched trips get NULL attributes. Zone ids must be unique.
    """
    dim = zones.select(F.col("LocationID").alias(fact_key), *[F.col(c).alias(a) for c, a in attrs.items()])
    return trips.join(dim, fact_key, "left")
