"""Rollups, marts and zero-filled exports.

The weekly mart places each weekly delivery beside the sum of the daily values
of its week in the same category.  Aggregation runs before the join, so the join
sees one row per (category, week) on each side whatever the raw volume.
Exports summarise a mart per partition key over a calendar grid, writing total
0 and count 0 for keys the mart lacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import bound_text, key_text, week_start

KEY = ["partition_date", "static_partition"]


def weekly_rollup(daily: DataFrame, anchor: str = "TUE", day_col: str = "window_date",
                  category_col: str = "category", value_col: str = "value") -> DataFrame:
    """Sum daily values into weeks starting on ``anchor``, per category.

    Returns ``static_partition, week_start, daily_sum, n_days``: ``daily_sum``
    sums non-null values (NULL when all are NULL), ``n_days`` counts daily rows.
    """
    return daily.groupBy(
        F.col(category_col).alias("static_partition"),
        week_start(F.col(day_col), anchor).alias("week_start"),
    ).agg(
        F.sum(value_col).cast("long").alias("daily_sum"),
        F.count(F.lit(1)).alias("n_days"),
    )


def weekly_mart(weekly: DataFrame, daily: DataFrame, anchor: str = "TUE") -> DataFrame:
    """Weekly mart rows: each weekly row's value beside its week's daily sum.

    ``weekly`` and ``daily`` are stored raw-layer frames (``partition_date,
    static_partition, start_time, end_time, value, window_date, _version``).
    Weekly rows drive the join: days with no weekly key appear nowhere, and a
    weekly key that is not an ``anchor`` weekday gets a NULL ``daily_sum``.
    ``_version`` is the larger of the weekly row's and its days' versions.
    """
    rollup = daily.groupBy(
        F.col("static_partition"), week_start(F.col("window_date"), anchor).alias("window_date")
    ).agg(
        F.sum("value").cast("long").alias("daily_sum"),
        F.max("_version").alias("_daily_version"),
    )
    joined = weekly.join(rollup, ["static_partition", "window_date"], "left")
    return joined.select(
        "partition_date", "static_partition", "start_time", "end_time",
        F.col("value").alias("weekly_value"), "daily_sum", "window_date",
        F.greatest(F.col("_version"), F.coalesce(F.col("_daily_version"), F.col("_version"))).alias("_version"),
    )


def export_rows(grid: DataFrame, mart: DataFrame, measure: Column) -> DataFrame:
    """Total of ``measure`` and row count per grid key, zero-filled.

    The mart is aggregated per key first (partial aggregation, then one shuffle)
    and then left-joined to the grid, so a key the mart lacks still yields one
    row with total 0 and count 0, and mart keys outside the grid are ignored.
    A NULL measure adds nothing to the total but still counts as a row.
    Returns the export layer: ``partition_date, static_partition, export_time,
    total_value, record_count, window_date, _version``.
    """
    totals = mart.groupBy(*KEY).agg(
        F.sum(measure).cast("long").alias("_total"),
        F.count(F.lit(1)).alias("_count"),
        F.max("_version").alias("_version"),
    )
    joined = grid.join(totals, KEY, "left")
    return joined.select(
        "partition_date", "static_partition",
        bound_text("window_date").alias("export_time"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_value"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("long").alias("record_count"),
        "window_date",
        F.coalesce(F.col("_version"), F.lit(0)).cast("long").alias("_version"),
    )


def daily_export(grid: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """Daily export: sum of ``value`` and row count per daily grid key."""
    return export_rows(grid, daily_mart, F.col("value"))


def weekly_export(grid: DataFrame, weekly_mart_rows: DataFrame) -> DataFrame:
    """Weekly export: sum of ``weekly_value + daily_sum`` and row count per weekly grid key.

    The addition propagates NULL, so a week without daily values exports total 0
    and count 1: its weekly value is lost, as the export defines it.
    """
    return export_rows(grid, weekly_mart_rows, F.col("weekly_value") + F.col("daily_sum"))


def export_columns(df: DataFrame) -> DataFrame:
    """The export columns as queries return them."""
    return df.select("partition_date", "static_partition", "export_time", "total_value", "record_count")


def raw_shape(df: DataFrame, length_days: int, value: Column, category: Column, day: Column,
              version: Column, *extra: Column) -> DataFrame:
    """Shape per-(window, category) rows into the raw layer with clean keys and UTC bounds.

    ``extra`` columns are carried along after the layer's columns.
    """
    return df.select(
        key_text(day).alias("partition_date"),
        category.alias("static_partition"),
        bound_text(day).alias("start_time"),
        bound_text(F.date_add(day, length_days)).alias("end_time"),
        value.cast("long").alias("value"),
        day.alias("window_date"),
        version.cast("long").alias("_version"),
        *extra,
    )
