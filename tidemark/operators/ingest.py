"""Reduce fact rows (readings) to one raw-layer row per (window, category).

Copies and corrections of a reading are resolved before summing (one latest
row per ``reading_id``), so a redelivered reading never double counts and a
correction replaces its earlier amount.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import week_start
from tidemark.operators.marts import raw_shape

# First Tuesday week of the weekly calendar; readings of earlier days belong to
# a week that starts before the calendar and are not ingested weekly.
FIRST_WEEK = _dt.date(2025, 5, 6)


def _readings(rows: DataFrame) -> Column:
    return F.sum("readings") if "readings" in rows.columns else F.count(F.lit(1))


def day_totals(current: DataFrame) -> DataFrame:
    """Amounts and readings per UTC day, category and feed; both raw layers derive from them."""
    return current.groupBy("event_day", "category", "feed").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("readings"))


def ingest_daily(current: DataFrame) -> DataFrame:
    """Sum amounts per UTC day and category into the raw layer (NULL when all amounts are NULL).

    ``current`` holds one valid row per reading with ``event_day``, cleaned
    ``category`` and ``amount``, or :func:`day_totals` of one feed.  ``_version`` is
    the number of readings summed.
    """
    sums = current.groupBy(F.col("event_day").alias("d"), F.col("category").alias("c")).agg(
        F.sum("amount").alias("v"), _readings(current).alias("n"))
    return raw_shape(sums, 1, F.col("v"), F.col("c"), F.col("d"), F.col("n"))


def ingest_weekly(current: DataFrame, anchor: str = "TUE", first_week: _dt.date = FIRST_WEEK) -> DataFrame:
    """Sum amounts per anchored week and category into the raw layer; weeks before ``first_week`` dropped."""
    weeks = current.select(week_start("event_day", anchor).alias("d"), F.col("category").alias("c"),
                           *[c for c in ("amount", "readings") if c in current.columns])
    sums = weeks.where(F.col("d") >= F.lit(first_week)).groupBy("d", "c").agg(
        F.sum("amount").alias("v"), _readings(current).alias("n"))
    return raw_shape(sums, 7, F.col("v"), F.col("c"), F.col("d"), F.col("n"))
