"""Expected values of daily partitions from each category's weekly pattern.

The model is a robust seasonal profile: a category's median value, moved toward
the median of the weekday as far as the category's weekdays differ by more than
chance.  A category without a weekly pattern thus keeps its plain median.
Medians resist the restated and anomalous values the feeds contain, and each
group holds one value per day, so it is bounded by the calendar, not by raw volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Variance of a median of n normal values is about 1.57 / n of theirs; weekdays count from twice that on.
CHANCE = 2 * 1.57
# Distance between the quartiles of a normal distribution, in standard deviations.
QUARTILES = 1.349


def fit_profile(history: DataFrame) -> DataFrame:
    """Prediction per (category, weekday) from ``window_date, category, value``.

    ``weekday_weight`` is from 0 (no weekly pattern) to 1; ``n_history`` counts
    the known values of the category.
    """
    known = history.where(F.col("value").isNotNull()).select(
        "category", F.dayofweek("window_date").alias("weekday"), F.col("value").cast("double").alias("value"))
    by_day = known.groupBy("category", "weekday").agg(
        F.percentile("value", 0.5).alias("day_median"), F.count(F.lit(1)).alias("day_n"))
    overall = known.groupBy("category").agg(
        F.percentile("value", [0.25, 0.5, 0.75]).alias("q"), F.count(F.lit(1)).alias("n_history"))
    overall = overall.select("category", "n_history", F.get("q", F.lit(1)).alias("median"),
                             ((F.get("q", F.lit(2)) - F.get("q", F.lit(0))) / QUARTILES).alias("spread"))
    gap = F.col("day_median") - F.col("median")
    chance = CHANCE * F.first("spread") * F.first("spread") * F.avg(1 / F.col("day_n"))
    pattern = by_day.join(overall, "category").groupBy("category").agg(
        F.avg(gap * gap).alias("between"), chance.alias("chance"))
    weight = F.when(F.col("between") > F.col("chance"), 1 - F.col("chance") / F.col("between")).otherwise(0.0)
    weekdays = overall.join(pattern.select("category", weight.alias("weekday_weight")), "category").withColumn(
        "weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    return weekdays.join(by_day, ["category", "weekday"], "left").select(
        "category", "weekday",
        (F.col("median") + F.col("weekday_weight") * F.coalesce(gap, F.lit(0.0))).alias("predicted_value"),
        "weekday_weight", "n_history")


def predict(targets: DataFrame, profile: DataFrame) -> DataFrame:
    """Attach the profile's prediction to ``targets`` (``window_date, category`` and any other columns)."""
    return targets.withColumn("weekday", F.dayofweek("window_date")).join(
        profile, ["category", "weekday"], "left").drop("weekday")
