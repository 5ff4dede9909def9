"""Dimensions built from the lookups: zones and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.functions.keys import ascii_digits, int_key


def zone_dimension(entries: DataFrame) -> DataFrame:
    """One row per numeric zone id: ``(LocationID INT, Borough, Zone)``.

    An entry counts when its key is ASCII digits only and its number fits INT ('007' gives 7); the
    header entry, empty keys and keys with signs, spaces, letters or other scripts' digits are
    dropped. When several entries give the same id, the one latest in the lookup (largest
    ``entry_no``) wins. Borough and zone are copied exactly, NULL and '' included.
    """
    kept = entries.select(
        int_key(F.col("entry_key")).alias("LocationID"), "entry_no", "borough", "zone"
    ).where(F.col("LocationID").isNotNull())
    return kept.groupBy("LocationID").agg(
        F.max_by(F.struct("borough", "zone"), "entry_no").alias("w")
    ).select("LocationID", F.col("w.borough").alias("Borough"), F.col("w.zone").alias("Zone"))


def invalid_zone_keys(entries: DataFrame) -> DataFrame:
    """Lookup entries that supply no zone row, with the reason.

    ``not_digits``: key is not ASCII digits only; ``out_of_range``: digits beyond INT;
    ``superseded``: valid, but a later entry gives the same id.
    """
    keyed = entries.select("entry_no", "entry_key", int_key(F.col("entry_key")).alias("LocationID"))
    winners = keyed.where(F.col("LocationID").isNotNull()).groupBy("LocationID").agg(
        F.max("entry_no").alias("winning_entry")
    )
    judged = keyed.join(winners, "LocationID", "left")
    reason = (
        F.when(~ascii_digits(F.col("entry_key")), F.lit("not_digits"))
        .when(F.col("LocationID").isNull(), F.lit("out_of_range"))
        .when(F.col("entry_no") < F.col("winning_entry"), F.lit("superseded"))
    )
    return judged.select("entry_no", "entry_key", reason.alias("reason")).where(F.col("reason").isNotNull())


def code_dimension(entries: DataFrame) -> DataFrame:
    """Code lookups as ``(code_set, code, code_value DOUBLE, label)``, one row per ``(code_set, code)``."""
    deduped = entries.groupBy("code_set", "code").agg(F.min("label").alias("label"))
    return deduped.select("code_set", "code", F.col("code").try_cast("double").alias("code_value"), "label")


def code_labels(codes: DataFrame, code_set: str, label_name: str) -> DataFrame:
    """``(code_value, <label_name>)`` for one code set, one row per distinct numeric value.

    Numeric duplicates (such as '1' and '01') keep the label of the smallest code string, so a join
    on the value never multiplies facts.
    """
    return (
        codes.where((F.col("code_set") == code_set) & F.col("code_value").isNotNull())
        .groupBy("code_value")
        .agg(F.min_by("label", "code").alias(label_name))
    )


def zones_per_borough(zones: DataFrame) -> DataFrame:
    """Zone ids and distinct non-NULL zone names per borough (NULL borough one group)."""
    return zones.groupBy("Borough").agg(
        F.count("LocationID").alias("zones"), F.countDistinct("Zone").alias("zone_names")
    )
