"""Streaming jobs run over an input folder until caught up, returning the maintained table.

With ``store``, the path of a lasting store, a job goes on where its last run stopped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import grids
from tidemark.operators.validation import READINGS_END_DAY
from tidemark.plans import layers
from tidemark.plans.daily import CURRENT_DAILY_RAW_SQL
from tidemark.plans.sql_common import (
    CURRENT_READINGS, VALID_READINGS, WEEKLY_GRID, key_text_sql, tuesday_sql, valid_raw_sql,
)
from tidemark.sources.readers import Inputs
from tidemark.sources.store import TableStore, run_store
from tidemark.streaming import readiness, refresh
from tidemark.streaming.sources import table_stream


def streaming_readings_refresh(spark: SparkSession, folder: str, store: str | None = None,
                               end_day: _dt.date = READINGS_END_DAY) -> DataFrame:
    """Daily-feed totals per day and category kept current while readings stream in."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "streaming_readings_refresh", store)
    refresh.readings_refresh_stream(table_stream(spark, folder, "readings"), store, inputs.categories,
                                    refresh.checkpoint_path(store, "readings"), end_day=end_day)
    return refresh.read_totals(store)


def streaming_raw_upsert(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Raw daily deliveries streamed into the raw table, each key holding its current delivery."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "streaming_raw_upsert", store)
    refresh.raw_upsert_stream(table_stream(spark, folder, "daily_raw"), store, inputs.categories,
                              refresh.checkpoint_path(store, "daily_raw"))
    return layers.layer_columns(store.read_or_empty(layers.RAW[layers.DAILY], layers.RAW_SCHEMA))


def streaming_restatement(spark: SparkSession, folder: str, store: str | None = None,
                          as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Both raw feeds streamed into the stored layers; the daily and weekly exports that deliveries affected."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "streaming_restatement", store)
    for grain, table in ((layers.DAILY, "daily_raw"), (layers.WEEKLY, "weekly_raw")):
        refresh.restatement_stream(table_stream(spark, folder, table), store, inputs.categories,
                                   refresh.checkpoint_path(store, table), grain, as_of)
    return restated_exports(store)


def restated_exports(store: TableStore) -> DataFrame:
    """All exports of a store, ``grain`` being ``day`` or ``week``."""
    daily, weekly = (store.read_or_empty(layers.EXPORT[grain], layers.EXPORT_SCHEMA).select(
        F.lit(name).alias("grain"), "partition_date", "static_partition", "total_value", "record_count")
        for grain, name in ((layers.DAILY, "day"), (layers.WEEKLY, "week")))
    return daily.unionByName(weekly)


def streaming_freshness_monitor(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per asset and category, the latest successfully built window, from the run log as a stream."""
    store = run_store(spark, "streaming_freshness_monitor", store)
    refresh.freshness_monitor_stream(table_stream(spark, folder, "load_runs"), store,
                                     refresh.checkpoint_path(store, "load_runs"))
    return store.read_or_empty(refresh.FRESHNESS, refresh.FRESHNESS_SCHEMA).drop("window_date")


def streaming_late_detector(spark: SparkSession, folder: str, store: str | None = None,
                            end_day: _dt.date = READINGS_END_DAY) -> DataFrame:
    """Daily partitions that received readings after their day ended plus one hour, from a stream."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "streaming_late_detector", store)
    refresh.late_detector_stream(table_stream(spark, folder, "readings"), store, inputs.categories,
                                 refresh.checkpoint_path(store, "readings"), end_day=end_day)
    return store.read_or_empty(refresh.LATE, refresh.LATE_SCHEMA).drop("window_date")


def streaming_week_readiness(spark: SparkSession, folder: str, store: str | None = None,
                             as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Weeks reported when all their inputs have arrived, or as incomplete once their grace has ended."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "streaming_week_readiness", store)
    readiness.arrivals_stream(table_stream(spark, folder, "daily_raw"), table_stream(spark, folder, "weekly_raw"),
                              store, inputs.categories, refresh.checkpoint_path(store, "week_readiness"))
    return readiness.week_reports(store, layers.default_grid(inputs.categories, layers.WEEKLY, as_of), as_of)


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
STREAMING_READINGS_REFRESH_SQL = f"""
SELECT {key_text_sql('day')} AS partition_date, cc AS static_partition, CAST(sum(amount) AS BIGINT) AS value,
       count(DISTINCT reading_id) AS n_readings
FROM ({CURRENT_READINGS}) WHERE feed = 'daily' GROUP BY day, cc
"""

STREAMING_FRESHNESS_MONITOR_SQL = """
SELECT asset, static_partition, strftime(max(CAST(substr(partition_date, 1, 10) AS DATE)), '%Y-%m-%d') || ' 00:00:00'
         AS latest_window, count(*) AS n_success, max(finished_at) AS last_finished_at
FROM load_runs WHERE status = 'SUCCESS' GROUP BY asset, static_partition
"""

STREAMING_LATE_DETECTOR_SQL = f"""
SELECT {key_text_sql('day')} AS partition_date, cc AS static_partition, count(*) AS n_late,
       min(ingested_at) AS first_late_at
FROM ({VALID_READINGS})
WHERE feed = 'daily' AND epoch_us(ingested_at) > epoch_us(CAST(day + 1 AS TIMESTAMP)) + 3600000000
GROUP BY day, cc
"""

STREAMING_RAW_UPSERT_SQL = CURRENT_DAILY_RAW_SQL

STREAMING_WEEK_READINESS_SQL = f"""
WITH arrived AS (
    SELECT {tuesday_sql('d')} AS wk, c, d AS part, FALSE AS weekly, min(loaded_at) AS at
    FROM ({valid_raw_sql('daily_raw', 1)}) GROUP BY ALL
    UNION ALL SELECT d, c, d, TRUE, min(loaded_at) FROM ({valid_raw_sql('weekly_raw', 7)}) GROUP BY ALL),
grid AS (SELECT d, c, timezone('UTC', CAST(d + 8 AS TIMESTAMP)) AS deadline FROM ({WEEKLY_GRID})),
weeks AS (
    SELECT g.d, g.c, g.deadline, count(a.at) AS n, max(a.at) AS last_at, count(a.at) FILTER (NOT a.weekly) AS n_days,
           count(a.at) FILTER (a.weekly) AS n_weekly
    FROM grid g LEFT JOIN arrived a ON a.wk = g.d AND a.c = g.c AND a.at <= g.deadline GROUP BY ALL)
SELECT {key_text_sql('d')} AS partition_date, c AS static_partition, n = 8 AS ready,
       CASE WHEN n = 8 THEN last_at ELSE deadline END AS reported_at, n_days AS days_present, n_weekly > 0 AS has_weekly
FROM weeks
"""
