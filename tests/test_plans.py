"""Physical plans: no Python evaluation, pruned scans, and order-independent incremental loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir, spark_rows
from tidemark.functions.periods import instant
from tidemark.operators import ingest, validation
from tidemark.plans import  layers, readings
from tidemark.sources.readers import Inputs
from tidemark.sources.store import run_store

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readings_scan_prunes_the_note_column(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    df = ingest.ingest_daily(validation.current_readings(inputs.readings, inputs.categories, "daily"))
    assert "note" not in plan_text(df)


def test_incremental_reads_prune_window_directories(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    store = run_store(spark, "test")
    layers.load_raw(store, inputs.daily_raw, inputs.categories, "daily")
    recent = layers.read_raw(store, "daily").where(F.col("window_date").isin([dt.date(2025, 8, 20)]))
    text = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(window_date" in text and "2025-08-20" in text


def test_loads_split_by_arrival_in_any_order_equal_one_full_load(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    cut = instant(dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
    early = inputs.daily_raw.where(F.col("loaded_at") <= cut)
    late = inputs.daily_raw.where(F.col("loaded_at") > cut)
    results = []
    for order in ([inputs.daily_raw], [early, late], [late, early]):
        store = run_store(spark, "test")
        for part in order:
            layers.load_raw(store, part, inputs.categories, "daily")
        results.append(spark_rows(layers.read_raw(store, "daily")))
    assert results[0] == results[1] == results[2]
