"""Forecast of missing and late daily partitions from each category's daily pattern."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import DAY_MICROS, day_micros, key_text
from tidemark.operators import forecast, status, validation
from tidemark.plans import layers
from tidemark.sources.readers import Inputs

# A delivery more than a day after its window ended is late (the late-grace definition allows 1440 minutes).
LATE_SLACK_MICROS = 24 * 3_600_000_000


def partition_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected value of every missing or late daily partition.

    Missing: a due daily grid key with no valid delivery.  Late: a key whose
    first valid delivery arrived more than a day after its window ended.
    The prediction comes from the category's weekday profile of values that
    came in time; late keys also carry their delivered value for comparison.
    """
    inputs = Inputs(spark, folder)
    valid = validation.valid_raw(inputs.daily_raw, inputs.categories, validation.DAILY_DAYS)
    current = validation.latest_per_key(valid, ["window_date", "category"], ["loaded_at", "load_id"], ["value"])
    grid = layers.default_grid(inputs.categories, "daily")
    missing = status.missing_keys(grid, valid).select(
        "window_date", F.col("static_partition").alias("category"), F.lit("missing").alias("reason"),
        F.lit(None).cast("long").alias("actual_value"))
    first = valid.groupBy("window_date", "category").agg(F.min("loaded_at").alias("first_at"))
    late_keys = first.where(
        F.unix_micros("first_at") > F.unix_date(F.date_add("window_date", 1)).cast("long") * F.lit(DAY_MICROS)
        + F.lit(LATE_SLACK_MICROS)).select("window_date", "category")
    profile = forecast.fit_profile(current.join(late_keys, ["window_date", "category"], "left_anti"))
    late = current.join(late_keys, ["window_date", "category"], "left_semi").select(
        "window_date", "category", F.lit("late").alias("reason"), F.col("value").alias("actual_value"))
    predicted = forecast.predict(missing.unionByName(late), profile)
    return predicted.select(
        key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"), "reason",
        "predicted_value", "weekday_weight", "n_history", "actual_value")


def partition_value_forecast_accuracy(spark: SparkSession, folder: str, held_out: tuple[_dt.date, _dt.date] = (
        _dt.date(2025, 8, 18), _dt.date(2025, 8, 31))) -> DataFrame:
    """The forecast of the days ``held_out`` (first and last) from earlier days only, beside what was delivered.

    One row per held-out key with a value whose category has earlier values.
    ``is_late`` marks keys first delivered more than a day after their day ended.
    """
    inputs = Inputs(spark, folder)
    valid = validation.valid_raw(inputs.daily_raw, inputs.categories, validation.DAILY_DAYS)
    current = valid.groupBy("window_date", "category").agg(
        F.max(F.struct("loaded_at", "load_id", "value")).alias("c"), F.min("loaded_at").alias("first_at")).select(
        "window_date", "category", "c.value", "first_at").where(F.col("value").isNotNull())
    profile = forecast.fit_profile(current.where(F.col("window_date") < F.lit(held_out[0])))
    targets = current.where(F.col("window_date").between(*map(F.lit, held_out)))
    late = F.unix_micros("first_at") > day_micros(F.date_add("window_date", 1)) + LATE_SLACK_MICROS
    return forecast.predict(targets, profile).where(F.col("predicted_value").isNotNull()).select(
        key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"),
        F.col("predicted_value").alias("expected_value"), F.col("value").alias("actual_value"),
        F.abs(F.col("predicted_value") - F.col("value")).alias("abs_error"), late.alias("is_late"))
