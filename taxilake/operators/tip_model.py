"""Predict a trip's tip from what is known before it is given.

The model is a table of median tips, one for every way of paying and size of the amount before the tip. Medians keep
refunds and a few huge tips from shifting the prediction, and they make the mean absolute error least. The table has a
bounded number of rows however many trips it is learned from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilake.operators.stats import finite

#: Size classes per e-fold of the amount; one spans about 13 percent.
CLASSES = 8


def _amount_class() -> Column:
    """Size class of the amount before the tip, negative for refunds and NULL if it is not finite."""
    amount = F.col("total_amount") - F.col("tip_amount")
    size = F.floor(F.log1p(F.abs(amount)) * CLASSES)
    return F.when(finite(amount), F.when(amount < 0, -1 - size).otherwise(size))


def fit_tips(trips: DataFrame) -> DataFrame:
    """Learn median tips from clean trips: per ``payment_type`` and ``amount_class``, per ``payment_type`` alone, and over all.

    The broader medians have NULL for what they do not tell apart; ``level`` counts it.
    """
    known = trips.where(finite(F.col("tip_amount")) & _amount_class().isNotNull()).select("payment_type", _amount_class().alias("amount_class"), "tip_amount")
    medians = known.rollup("payment_type", "amount_class").agg(F.approx_percentile("tip_amount", 0.5).alias("tip"), F.grouping_id().alias("grouping"))
    level = F.when(F.col("grouping") == 0, 0).when(F.col("grouping") == 1, 1).otherwise(2)
    return medians.select("payment_type", "amount_class", level.alias("level"), "tip")


def predict_tips(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_tip``: the median of the narrowest group that the model knows; 0 if it knows none.

    Of the tip itself only the amount without it is used.
    """
    level = lambda n, name, *keys: model.where(F.col("level") == n).select(*keys, F.col("tip").alias(name))
    rows = trips.withColumn("amount_class", _amount_class())
    rows = rows.join(level(0, "narrow", "payment_type", "amount_class"), ["payment_type", "amount_class"], "left")
    rows = rows.join(level(1, "broad", "payment_type"), "payment_type", "left")
    overall = level(2, "overall").agg(F.max("overall")).scalar()
    return rows.withColumn("predicted_tip", F.coalesce("narrow", "broad", overall, F.lit(0.0))).select(*trips.columns, "predicted_tip")
