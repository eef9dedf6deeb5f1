"""Calendar jobs: partition grids, categories in use, key resolution, week starts, bounds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import has_offset, parse_instant
from tidemark.functions.periods import (
    DAY_MICROS, bound_text, epoch_seconds, utc_day, week_start,
)
from tidemark.operators import grids
from tidemark.plans.sql_common import instant_sql
from tidemark.sources.readers import Inputs

GRID_OUTPUT = ["def_name", "partition_date", "static_partition", "start_time", "end_time"]


def daily_grid(spark: SparkSession, folder: str, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Every ended day window of each daily definition times every category."""
    inputs = Inputs(spark, folder)
    return grids.definition_grid(spark, inputs.partition_defs, inputs.categories, "day", as_of).select(*GRID_OUTPUT)


def weekly_grid(spark: SparkSession, folder: str, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Every ended anchored week of each weekly definition times every category."""
    inputs = Inputs(spark, folder)
    return grids.definition_grid(spark, inputs.partition_defs, inputs.categories, "week", as_of).select(*GRID_OUTPUT)


def active_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Categories in use on each day of 2025-05-01 .. 2025-08-31, from their added and retired dates."""
    return grids.active_categories(Inputs(spark, folder).categories)


def partition_key_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each partition key named in the run log into bounds, window date and epoch seconds.

    Assets whose name contains ``weekly`` have seven-day windows.  Keys are
    used verbatim, whatever weekday they fall on.
    """
    runs = Inputs(spark, folder).load_runs
    keys = runs.select("asset", "partition_date", "static_partition").distinct()
    length = F.when(F.col("asset").contains("weekly"), F.lit(7)).otherwise(F.lit(1))
    day = F.substring("partition_date", 1, 10).try_cast("date")
    return keys.select(
        "asset", "partition_date", "static_partition",
        F.when(F.col("asset").contains("weekly"), F.lit("week")).otherwise(F.lit("day")).alias("grain"),
        day.alias("window_date"),
        bound_text(day).alias("start_time"),
        bound_text(F.date_add(day, length)).alias("end_time"),
        epoch_seconds(day).alias("epoch_seconds"),
    )


def week_start_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each UTC day with readings, mapped to its Tuesday, Monday and Sunday week starts."""
    readings = Inputs(spark, folder).readings
    days = readings.where(F.col("event_time").isNotNull()).select(utc_day("event_time").alias("day")).distinct()
    return days.select(
        "day",
        week_start("day", "TUE").alias("tue_week"),
        week_start("day", "MON").alias("mon_week"),
        week_start("day", "SUN").alias("sun_week"),
    )


def bound_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (start_time, end_time) text pair of both raw feeds, parsed into UTC instants."""
    inputs = Inputs(spark, folder)
    pairs = inputs.daily_raw.select("start_time", "end_time").unionByName(
        inputs.weekly_raw.select("start_time", "end_time")).distinct()
    start, end = parse_instant("start_time"), parse_instant("end_time")
    return pairs.select(
        "start_time", "end_time",
        start.alias("start_utc"), end.alias("end_utc"),
        (has_offset("start_time") & has_offset("end_time")).alias("has_offset"),
        F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(DAY_MICROS)).cast("long").alias("length_days"),
    )


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
DAILY_GRID_SQL = """
SELECT def_name, strftime(g, '%Y-%m-%d') || ' 00:00:00' AS partition_date, c.category AS static_partition,
       strftime(g, '%Y-%m-%d') || 'T00:00:00+00:00' AS start_time,
       strftime(g + INTERVAL 1 DAY, '%Y-%m-%d') || 'T00:00:00+00:00' AS end_time
FROM partition_defs d, categories c,
     generate_series(CAST(d.start_date AS TIMESTAMP), TIMESTAMP '2025-09-10', INTERVAL 1 DAY) s(g)
WHERE d.grain = 'day'
  AND g + INTERVAL 1 DAY + d.grace_minutes * INTERVAL 1 MINUTE <= TIMESTAMP '2025-09-01 01:00:00'
"""

WEEKLY_GRID_SQL = """
SELECT def_name, strftime(g, '%Y-%m-%d') || ' 00:00:00' AS partition_date, c.category AS static_partition,
       strftime(g, '%Y-%m-%d') || 'T00:00:00+00:00' AS start_time,
       strftime(g + INTERVAL 7 DAY, '%Y-%m-%d') || 'T00:00:00+00:00' AS end_time
FROM partition_defs d, categories c,
     generate_series(CAST(d.start_date AS TIMESTAMP), TIMESTAMP '2025-09-10', INTERVAL 1 DAY) s(g)
WHERE d.grain = 'week'
  AND upper(strftime(g, '%a')) = d.week_anchor
  AND g + INTERVAL 7 DAY + d.grace_minutes * INTERVAL 1 MINUTE <= TIMESTAMP '2025-09-01 01:00:00'
"""

ACTIVE_CATEGORIES_SQL = """
SELECT CAST(g AS DATE) AS day, category
FROM categories, generate_series(DATE '2025-05-01', DATE '2025-08-31', INTERVAL 1 DAY) s(g)
WHERE added_on <= CAST(g AS DATE) AND (retired_on IS NULL OR retired_on > CAST(g AS DATE))
"""

PARTITION_KEY_RESOLUTION_SQL = """
SELECT asset, partition_date, static_partition,
       CASE WHEN asset LIKE '%weekly%' THEN 'week' ELSE 'day' END AS grain,
       CAST(substr(partition_date, 1, 10) AS DATE) AS window_date,
       substr(partition_date, 1, 10) || 'T00:00:00+00:00' AS start_time,
       strftime(CAST(substr(partition_date, 1, 10) AS DATE)
                + CASE WHEN asset LIKE '%weekly%' THEN 7 ELSE 1 END, '%Y-%m-%d') || 'T00:00:00+00:00' AS end_time,
       CAST(epoch(CAST(substr(partition_date, 1, 10) AS DATE)::TIMESTAMP) AS BIGINT) AS epoch_seconds
FROM (SELECT DISTINCT asset, partition_date, static_partition FROM load_runs)
"""

WEEK_START_SQL = """
SELECT day,
       CAST(time_bucket(INTERVAL 7 DAY, day, DATE '2024-01-02') AS DATE) AS tue_week,
       CAST(time_bucket(INTERVAL 7 DAY, day, DATE '2024-01-01') AS DATE) AS mon_week,
       CAST(time_bucket(INTERVAL 7 DAY, day, DATE '2023-12-31') AS DATE) AS sun_week
FROM (SELECT DISTINCT CAST(timezone('UTC', event_time) AS DATE) AS day FROM readings WHERE event_time IS NOT NULL)
"""

BOUND_NORMALIZATION_SQL = f"""
SELECT start_time, end_time, s AS start_utc, e AS end_utc,
       regexp_matches(start_time, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$')
         AND regexp_matches(end_time, '(Z|[+-][0-9]{{2}}:?[0-9]{{2}})$') AS has_offset,
       CAST(floor((epoch_us(e) - epoch_us(s)) / 86400000000) AS BIGINT) AS length_days
FROM (SELECT DISTINCT start_time, end_time,
             {instant_sql('start_time')} AS s, {instant_sql('end_time')} AS e
      FROM (SELECT start_time, end_time FROM daily_raw UNION ALL SELECT start_time, end_time FROM weekly_raw))
"""
