"""Reruns, backfills and streams over tables that already exist."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tidemark.plans import changes, daily, layers, streams
from tidemark.plans.layers import DAILY, WEEKLY
from tidemark.sources.readers import Inputs
from tidemark.sources.store import TableStore
from tidemark.streaming.sources import run_until_caught_up, table_stream


def test_rerun_changes_no_table_and_backfill_keeps_other_keys(spark, scratch):
    inputs, store = Inputs(spark, data_dir("sf0.001")), TableStore(spark, os.path.join(scratch, "store"))
    tables = {layers.RAW[DAILY]: layers.RAW_SCHEMA, layers.QUARANTINE[DAILY]: layers.QUARANTINE_SCHEMA}
    for _ in range(2):
        layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
        layers.load_raw(store, inputs.weekly_raw, inputs.categories, WEEKLY)
        state = {name: spark_rows(store.read(name, schema)) for name, schema in tables.items()}
        first = state if _ == 0 else first
    assert state == first and state[layers.QUARANTINE[DAILY]]
    key = store.read(layers.RAW[DAILY], layers.RAW_SCHEMA).select(
        F.lit("day").alias("grain"), "window_date", F.col("static_partition").alias("category")).limit(1)
    assert changes.rebuild(store, inputs, spark.createDataFrame(key.collect(), key.schema)).count() == 1
    assert {name: spark_rows(store.read(name, schema)) for name, schema in tables.items()} == first


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch):
    runs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "load_runs.parquet"))
    runs.repartition(3).write.parquet(os.path.join(scratch, "load_runs.parquet"))
    out = os.path.join(scratch, "out")
    run_until_caught_up(table_stream(spark, scratch, "load_runs").writeStream.format("parquet").option("path", out),
                        os.path.join(scratch, "progress"))
    assert spark.read.parquet(out).count() == runs.count() > 0


def test_a_lasting_store_takes_one_day_after_the_other(spark, scratch):
    inputs = Inputs(spark, data_dir("sf0.001"))
    folders = {}
    for name, days in (("first", ["2025-05-01"]), ("second", ["2025-05-02"]), ("both", ["2025-05-01", "2025-05-02"])):
        folders[name] = os.path.join(scratch, name)
        inputs.categories.write.parquet(os.path.join(folders[name], "categories.parquet"))
        inputs.daily_raw.where(F.substring("partition_date", 1, 10).isin(days)).write.parquet(
            os.path.join(folders[name], "daily_raw.parquet"))
    store = os.path.join(scratch, "layers")

    def files(day):
        # Rejects are filed by month of arrival, so their folder of May is not one of a day.
        return {os.path.join(folder, f) for folder, _, names in os.walk(store) for f in names
                if f"window_date={day}" in folder and "quarantine" not in folder}

    daily.daily_end_to_end(spark, folders["first"], store, dt.datetime(2025, 5, 2, 1))
    before = files("2025-05-01")
    out = daily.daily_end_to_end(spark, folders["second"], store, dt.datetime(2025, 5, 3, 1))
    assert before and files("2025-05-01") == before and files("2025-05-02")
    assert spark_rows(out) == spark_rows(
        daily.daily_end_to_end(spark, folders["both"], as_of=dt.datetime(2025, 5, 3, 1)))


def test_readings_after_the_default_calendar_count_when_asked_for(spark, scratch):
    # Made up for this test: one reading of 2026.
    row = Inputs(spark, data_dir("sf0.001")).readings.limit(1).withColumns({
        "category": F.lit("A"), "feed": F.lit("daily"), "amount": F.lit(7).cast("long"),
        "event_time": F.lit("2026-02-03T10:00:00Z").cast("timestamp")})
    row.write.parquet(os.path.join(scratch, "readings.parquet"))
    spark.createDataFrame([("A",)], "category string").write.parquet(os.path.join(scratch, "categories.parquet"))
    assert streams.streaming_readings_refresh(spark, scratch).count() == 0
    out = streams.streaming_readings_refresh(spark, scratch, end_day=dt.date(2026, 3, 1)).collect()
    assert [(r.partition_date, r.value) for r in out] == [("2026-02-03 00:00:00", 7)]
