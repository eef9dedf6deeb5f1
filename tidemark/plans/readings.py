"""Jobs over the readings fact table: validation, de-duplication, ingest and exports.

Readings are the largest input.  Every job reads only the columns it needs
(the long ``note`` column is pruned at the scan unless a job stores it), and
the one unavoidable shuffle, on ``reading_id`` to resolve copies and
corrections, aggregates partially first, so a redelivery storm of one id stays
on the map side.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.periods import DAY_MICROS, key_text, week_start
from tidemark.operators import grids, ingest, marts, validation
from tidemark.operators.profiling import quantiles
from tidemark.plans import layers
from tidemark.plans.layers import DAILY, WEEKLY
from tidemark.plans.sql_common import (
    CURRENT_READINGS, DAILY_GRID, LATEST_READINGS, VALID_READINGS, WEEKLY_GRID,
    bound_text_sql, clean_sql, key_text_sql, tuesday_sql,
)
from tidemark.sources import schemas
from tidemark.sources.readers import Inputs
from tidemark.sources.store import run_store
from tidemark.functions.periods import utc_day

READINGS_VALID = "readings_valid"
READINGS_QUARANTINE = "readings_quarantine"


def readings_read_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Read readings with the declared schema, tag each row's status, store valid rows and rejects.

    Valid rows are written partitioned by event day; rejects go to a
    quarantine partitioned by arrival month, with their status.  Returns every
    row, copies included, with its cleaned category and status.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "readings_read_validate")
    tagged = validation.validate_readings(inputs.readings, inputs.categories)
    valid = tagged.where(F.col("status") == "ok").withColumn("window_date", F.col("event_day"))
    rejects = tagged.where(F.col("status") != "ok").withColumn(
        "window_date", F.trunc(utc_day("ingested_at"), "month"))
    cols = [*schemas.READINGS_LAYER.fieldNames(), "window_date"]
    store.build(READINGS_VALID, valid.select(*cols))
    store.build(READINGS_QUARANTINE, rejects.select(*cols))
    schema = T.StructType([*schemas.READINGS_LAYER.fields, T.StructField("window_date", T.DateType())])
    both = store.read(READINGS_VALID, schema).unionByName(store.read(READINGS_QUARANTINE, schema))
    return both.select("reading_id", "ingested_at", "category_clean", "status")


def readings_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading id: its latest version, and how many rows carried the id."""
    readings = Inputs(spark, folder).readings.select(
        "reading_id", "category", "event_time", "amount", "feed", "source", "ingested_at")
    return validation.latest_readings(readings)


def _current(inputs: Inputs, feed: str | None, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Current valid readings of the days before that of ``as_of``."""
    return validation.current_readings(inputs.readings, inputs.categories, feed, end_day=as_of.date())


def readings_ingest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily-feed readings reduced to the raw daily layer, written partitioned by window date."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "readings_ingest_daily")
    store.build(layers.RAW[DAILY], ingest.ingest_daily(_current(inputs, "daily")))
    return layers.layer_columns(store.read(layers.RAW[DAILY], layers.LAYER_SCHEMA))


def readings_ingest_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly-feed readings reduced to the raw weekly layer per Tuesday week, written by window date."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "readings_ingest_weekly")
    store.build(layers.RAW[WEEKLY], ingest.ingest_weekly(_current(inputs, "weekly")))
    return layers.layer_columns(store.read(layers.RAW[WEEKLY], layers.LAYER_SCHEMA))


def daily_export_from_readings(spark: SparkSession, folder: str,
                               as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """From facts to the daily export: ingest daily-feed readings, build the mart, export the grid."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_export_from_readings")
    store.build(layers.RAW[DAILY], ingest.ingest_daily(_current(inputs, "daily", as_of)))
    store.build(layers.MART[DAILY], store.read(layers.RAW[DAILY], layers.LAYER_SCHEMA))
    layers.export(store, layers.default_grid(inputs.categories, DAILY, as_of), DAILY)
    return layers.read_export(store, DAILY)


def weekly_export_from_readings(spark: SparkSession, folder: str,
                                as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """From facts to the weekly export: weekly-feed sums beside daily-feed sums per Tuesday week."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "weekly_export_from_readings")
    # One pass over the facts; only a row per day, category and feed is kept for both raw layers.
    totals = ingest.day_totals(_current(inputs, None, as_of)).persist()
    try:
        store.build(layers.RAW[DAILY], ingest.ingest_daily(totals.where(F.col("feed") == "daily")))
        store.build(layers.RAW[WEEKLY], ingest.ingest_weekly(totals.where(F.col("feed") == "weekly")))
    finally:
        totals.unpersist()
    weekly = store.read(layers.RAW[WEEKLY], layers.LAYER_SCHEMA)
    daily = store.read(layers.RAW[DAILY], layers.LAYER_SCHEMA)
    store.build(layers.MART[WEEKLY], marts.weekly_mart(weekly, daily))
    layers.export(store, layers.default_grid(inputs.categories, WEEKLY, as_of), WEEKLY)
    return layers.read_export(store, WEEKLY)


def approx_distinct_sources(spark: SparkSession, folder: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct sending nodes per daily partition of current valid readings.

    HyperLogLog sketches merge partially before the shuffle, so a hot partition
    costs one small sketch per task, not its rows.  A sketch grows with what it
    has seen, and a task keeps few of them at once, so memory does not grow with
    the number of partitions.
    """
    registers = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)
    # A sketch leaves out empty texts, so each gets a first letter.
    source = F.concat(F.lit("="), F.col("source"))
    current = _current(Inputs(spark, folder), None)
    return current.groupBy(
        key_text("event_day").alias("partition_date"), F.col("category").alias("static_partition")
    ).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(source, registers)).cast("double").alias("approx_sources"),
    )


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 99th percentile arrival delay (seconds) per category, copies included."""
    inputs = Inputs(spark, folder)
    tagged = validation.validate_readings(
        inputs.readings.select("reading_id", "category", "event_time", "ingested_at"), inputs.categories)
    rows = tagged.where(F.col("status").isin("ok", "out_of_range")).withColumnRenamed("category_clean", "cat")
    delay = (F.unix_micros("ingested_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    out = quantiles(rows, ["cat"], delay, {"p50_delay_seconds": 0.5, "p99_delay_seconds": 0.99}, "n_rows")
    return out.select(F.col("cat").alias("category"), "n_rows", "p50_delay_seconds", "p99_delay_seconds")


def late_affected_partitions(spark: SparkSession, folder: str, slack_minutes: int = 60,
                             first_week: _dt.date = ingest.FIRST_WEEK) -> DataFrame:
    """Partitions that readings arriving after their window closed (plus slack) force to restate.

    A late daily-feed reading affects its day and its Tuesday week; a late
    weekly-feed reading its week.  Every valid row counts, copies included.
    """
    inputs = Inputs(spark, folder)
    rows = validation.valid_readings(
        inputs.readings.select("reading_id", "category", "event_time", "feed", "ingested_at"), inputs.categories)
    week = week_start("event_day", "TUE")
    window_end = F.when(F.col("feed") == "weekly", F.date_add(week, 7)).otherwise(F.date_add("event_day", 1))
    late = rows.where(
        F.unix_micros("ingested_at") > F.unix_date(window_end).cast("long") * F.lit(DAY_MICROS)
        + F.lit(slack_minutes * 60_000_000)
    ).select("category", "feed", "event_day", week.alias("week"))
    affected = late.select(
        F.explode(F.array(
            F.when(F.col("feed") == "daily", F.struct(F.lit("day").alias("grain"), F.col("event_day").alias("d"))),
            F.struct(F.lit("week").alias("grain"), F.col("week").alias("d")),
        )).alias("k"), "category",
    ).where(F.col("k").isNotNull()).select("k.grain", "k.d", "category")
    affected = affected.where((F.col("grain") == "day") | (F.col("d") >= F.lit(first_week)))
    return affected.groupBy("grain", key_text("d").alias("partition_date"),
                            F.col("category").alias("static_partition")).agg(F.count(F.lit(1)).alias("n_late"))


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
def _raw_from(sums: str, days: int) -> str:
    return (f"SELECT {key_text_sql('d')} AS partition_date, c AS static_partition, {bound_text_sql('d')} AS start_time, "
            f"{bound_text_sql(f'd + {days}')} AS end_time, CAST(v AS BIGINT) AS value FROM ({sums})")


READINGS_READ_VALIDATE_SQL = f"""
SELECT reading_id, ingested_at, {clean_sql('category')} AS category_clean,
  CASE WHEN {clean_sql('category')} IS NULL OR {clean_sql('category')} = '' THEN 'null_category'
       WHEN {clean_sql('category')} NOT IN (SELECT category FROM categories WHERE category IS NOT NULL)
         THEN 'unknown_category'
       WHEN event_time IS NULL THEN 'null_event_time'
       WHEN event_time < TIMESTAMPTZ '2025-05-01 00:00:00+00' OR event_time >= TIMESTAMPTZ '2025-09-01 00:00:00+00'
         THEN 'out_of_range'
       ELSE 'ok' END AS status
FROM readings
"""

READINGS_LATEST_VERSION_SQL = f"""
SELECT l.reading_id, category, event_time, amount, feed, source, ingested_at, n.n_rows
FROM ({LATEST_READINGS}) l JOIN (SELECT reading_id, count(*) AS n_rows FROM readings GROUP BY 1) n USING (reading_id)
"""

READINGS_INGEST_DAILY_SQL = _raw_from(
    f"SELECT day AS d, cc AS c, sum(amount) AS v FROM ({CURRENT_READINGS}) WHERE feed = 'daily' GROUP BY ALL", 1)

READINGS_INGEST_WEEKLY_SQL = _raw_from(
    f"SELECT d, c, sum(amount) AS v FROM (SELECT {tuesday_sql('day')} AS d, cc AS c, amount "
    f"FROM ({CURRENT_READINGS}) WHERE feed = 'weekly') WHERE d >= DATE '2025-05-06' GROUP BY d, c", 7)

DAILY_EXPORT_FROM_READINGS_SQL = f"""
SELECT {key_text_sql('g.d')} AS partition_date, g.c AS static_partition, {bound_text_sql('g.d')} AS export_time,
       CAST(coalesce(s.v, 0) AS BIGINT) AS total_value, CAST(CASE WHEN s.d IS NULL THEN 0 ELSE 1 END AS BIGINT) AS record_count
FROM ({DAILY_GRID}) g LEFT JOIN (SELECT day AS d, cc AS c, sum(amount) AS v FROM ({CURRENT_READINGS})
                                 WHERE feed = 'daily' GROUP BY ALL) s ON s.d = g.d AND s.c = g.c
"""

WEEKLY_EXPORT_FROM_READINGS_SQL = f"""
WITH w AS (SELECT {tuesday_sql('day')} AS d, cc AS c,
                  sum(amount) FILTER (WHERE feed = 'weekly') AS wv,
                  sum(amount) FILTER (WHERE feed = 'daily') AS dv,
                  count(*) FILTER (WHERE feed = 'weekly') AS nw
           FROM ({CURRENT_READINGS}) GROUP BY ALL)
SELECT {key_text_sql('g.d')} AS partition_date, g.c AS static_partition, {bound_text_sql('g.d')} AS export_time,
       CAST(coalesce(w.wv + w.dv, 0) AS BIGINT) AS total_value,
       CAST(CASE WHEN coalesce(w.nw, 0) > 0 THEN 1 ELSE 0 END AS BIGINT) AS record_count
FROM ({WEEKLY_GRID}) g LEFT JOIN w ON w.d = g.d AND w.c = g.c
"""

LATE_AFFECTED_PARTITIONS_SQL = f"""
WITH v AS (SELECT *, {tuesday_sql('day')} AS wk FROM ({VALID_READINGS})),
late AS (SELECT * FROM v WHERE epoch_us(ingested_at) >
           epoch_us(CAST(CASE WHEN feed = 'weekly' THEN wk + 7 ELSE day + 1 END AS TIMESTAMP)) + 3600000000),
k AS (SELECT 'day' AS grain, day AS d, cc AS c FROM late WHERE feed = 'daily'
      UNION ALL SELECT 'week', wk, cc FROM late)
SELECT grain, {key_text_sql('d')} AS partition_date, c AS static_partition, count(*) AS n_late
FROM k WHERE grain = 'day' OR d >= DATE '2025-05-06' GROUP BY ALL
"""
