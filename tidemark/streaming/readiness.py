"""Weeks reported as soon as all their inputs have arrived, or as incomplete once their grace ends."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.periods import day_micros, instant, key_text, week_start
from tidemark.operators import validation
from tidemark.sources.store import WINDOW, TableStore
from tidemark.streaming.sources import run_until_caught_up

ARRIVALS = "week_arrivals"
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("partition_date", T.StringType()), T.StructField("static_partition", T.StringType()),
    T.StructField("arrived", T.ArrayType(T.TimestampType())), T.StructField(WINDOW, T.DateType()),
])
# Seven days and the weekly delivery, in this order.
DAYS = 7
GRACE_MINUTES = 1440


def arrivals_stream(daily: DataFrame, weekly: DataFrame, store: TableStore, categories: DataFrame, checkpoint: str,
                    anchor: str = "TUE") -> None:
    """Keep when each input of a week first arrived, from both feeds as streams.

    The state holds one row per week and category with the earliest delivery of
    each input.  An earliest time is the same in any order and batching, and
    copies, restatements and replayed batches leave it as it is.
    """
    week = week_start(WINDOW, anchor)
    days = validation.valid_raw(daily, categories, validation.DAILY_DAYS).select(
        week.alias("week"), "category", F.date_diff(WINDOW, week).alias("place"), "loaded_at")
    weeks = validation.valid_raw(weekly, categories, validation.WEEKLY_DAYS).where(week == F.col(WINDOW)).select(
        F.col(WINDOW).alias("week"), "category", F.lit(DAYS).alias("place"), "loaded_at")
    first = [F.min(F.when(F.col("place") == i, F.col("loaded_at"))).alias(f"_{i}") for i in range(DAYS + 1)]
    arrivals = days.unionByName(weeks).groupBy("week", "category").agg(*first).select(
        key_text("week").alias("partition_date"), F.col("category").alias("static_partition"),
        F.array(*[f"_{i}" for i in range(DAYS + 1)]).alias("arrived"), F.col("week").alias(WINDOW))

    def apply(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        try:
            store.upsert(ARRIVALS, batch, ARRIVALS_SCHEMA)
        finally:
            batch.unpersist()
    run_until_caught_up(arrivals.writeStream.outputMode("update").foreachBatch(apply), checkpoint)


def week_reports(store: TableStore, grid: DataFrame, now: _dt.datetime, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """The weeks of ``grid`` that can be reported at ``now``: ready ones at once, others after their deadline."""
    arrivals = store.read_or_empty(ARRIVALS, ARRIVALS_SCHEMA).select(WINDOW, "static_partition", "arrived")
    deadline = F.timestamp_micros(day_micros(F.date_add(WINDOW, DAYS)) + F.lit(grace_minutes * 60_000_000))
    weeks = grid.select("partition_date", "static_partition", WINDOW).join(
        arrivals, [WINDOW, "static_partition"], "left").withColumn("deadline", deadline)
    # Inputs that came too late count as absent.
    in_time = F.transform("arrived", lambda at: F.coalesce(at <= F.col("deadline"), F.lit(False)))
    weeks = weeks.withColumn("in_time", F.coalesce(in_time, F.array_repeat(F.lit(False), DAYS + 1)))
    ready = F.forall("in_time", lambda came: came)
    return weeks.select(
        "partition_date", "static_partition", ready.alias("ready"),
        F.when(ready, F.array_max("arrived")).otherwise(F.col("deadline")).alias("reported_at"),
        F.size(F.filter(F.slice("in_time", 1, DAYS), lambda came: came)).cast("long").alias("days_present"),
        F.get("in_time", F.lit(DAYS)).alias("has_weekly"),
    ).where(F.col("reported_at") <= instant(now))
