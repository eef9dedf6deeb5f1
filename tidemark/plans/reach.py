"""How many nodes send readings and how late, per week, from summaries stored per day.

A summary holds a day's row count, a HyperLogLog sketch of its sources and a
KLL sketch of its arrival delays.  Sketches merge without loss of accuracy, so
any span of days is answered from the small stored table alone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.periods import instant, key_text, week_start
from tidemark.operators import validation
from tidemark.sources.readers import Inputs
from tidemark.sources.store import WINDOW, TableStore, run_store

SUMMARIES = "daily_reach"
SUMMARIES_SCHEMA = T.StructType([
    T.StructField("static_partition", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("sources", T.BinaryType()), T.StructField("delays", T.BinaryType()),
    T.StructField(WINDOW, T.DateType()),
])
FIRST_DAY, END_DAY = _dt.date(2025, 5, 6), _dt.date(2025, 8, 26)
# 2**14 registers: a standard error of 0.8 % in the number of sources.
SOURCE_REGISTERS = 14
# Keeps delays within 0.3 % of a rank in 99 of 100 cases.
DELAY_ITEMS = 2_000


def refresh_summaries(store: TableStore, readings: DataFrame, categories: DataFrame,
                      since: _dt.datetime | None = None, first_day: _dt.date = FIRST_DAY,
                      end_day: _dt.date = END_DAY) -> list[_dt.date]:
    """Summarise readings by day and category; returns the days written.

    With ``since``, only days that got readings at or after that instant are
    summarised again.  Every valid row counts, copies and corrections included.
    """
    rows = validation.valid_readings(readings.select("category", "event_time", "source", "ingested_at"), categories,
                                     first_day, end_day).withColumn(WINDOW, F.col("event_day"))
    days = None
    if since is not None and store.exists(SUMMARIES, SUMMARIES_SCHEMA):
        days = TableStore.windows_of(rows.where(F.col("ingested_at") >= instant(since)))
        if not days:
            return []
        rows = rows.where((F.col("event_time") >= instant(days[0]))
                          & (F.col("event_time") < instant(days[-1] + _dt.timedelta(days=1)))
                          & F.col(WINDOW).isin(days))
    delay = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    # A sketch leaves out empty texts, so each gets a first letter.
    source = F.concat(F.lit("="), F.col("source"))
    summaries = rows.groupBy(F.col("category").alias("static_partition"), WINDOW).agg(
        F.count(F.lit(1)).alias("n_rows"), F.hll_sketch_agg(source, SOURCE_REGISTERS).alias("sources"),
        F.kll_sketch_agg_bigint(delay, DELAY_ITEMS).alias("delays")).select(*SUMMARIES_SCHEMA.fieldNames())
    if days is None:
        store.build(SUMMARIES, summaries)
        return TableStore.windows_of(store.read(SUMMARIES, SUMMARIES_SCHEMA))
    store.replace_windows(SUMMARIES, summaries, SUMMARIES_SCHEMA, windows=days)
    return days


def weekly_reach(store: TableStore, anchor: str = "TUE") -> DataFrame:
    """Rows, distinct sources and delay quantiles per week and category, from the stored summaries alone."""
    days = store.read_or_empty(SUMMARIES, SUMMARIES_SCHEMA)
    weeks = days.groupBy(week_start(WINDOW, anchor).alias("week"), "static_partition").agg(
        F.sum("n_rows").alias("n_rows"), F.hll_union_agg("sources").alias("sources"),
        F.kll_merge_agg_bigint("delays", DELAY_ITEMS).alias("delays"))

    def seconds(rank: float):
        return F.kll_sketch_get_quantile_bigint("delays", F.lit(rank)) / F.lit(1_000_000.0)

    return weeks.select(
        key_text("week").alias("partition_date"), "static_partition", "n_rows",
        F.hll_sketch_estimate("sources").cast("double").alias("approx_sources"),
        seconds(0.5).alias("p50_delay_seconds"), seconds(0.99).alias("p99_delay_seconds"))


def weekly_source_reach(spark: SparkSession, folder: str, store: str | None = None,
                        since: _dt.datetime | None = None) -> DataFrame:
    """Per week and category, how many nodes sent readings and how late these arrived, estimated."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "weekly_source_reach", store)
    refresh_summaries(store, inputs.readings, inputs.categories, since)
    return weekly_reach(store)
