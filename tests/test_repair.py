"""Repair of the stored daily mart: only days that differ are written, and a second run finds nothing."""

from __future__ import annotations

from tests.conftest import data_dir, duck, duck_rows, files, spark_rows
from tidemark.plans import daily, layers, repair
from tidemark.sources.readers import Inputs
from tidemark.sources.store import run_store


def test_repair_writes_differing_days_only_and_once(spark):
    folder = data_dir("sf0.001")
    inputs, store = Inputs(spark, folder), run_store(spark, "test")
    daily.adopt_state(store, layers.MART["daily"], inputs.daily_mart_state)
    layers.load_raw(store, inputs.daily_raw, inputs.categories, "daily")
    mart = store.path(layers.MART["daily"])
    before = files(mart)
    days = {r.period for r in repair.repair_mart(store).collect() if r.level == "day"}
    after = files(mart)
    unlike = {path for path in before if path.split("window_date=")[1][:10] in days}
    assert unlike and {path for path in before if after.get(path) != before[path]} == unlike != set(before)
    got = spark_rows(layers.layer_columns(store.read(layers.MART["daily"], layers.LAYER_SCHEMA)))
    assert got == duck_rows(duck(folder), daily.CURRENT_DAILY_RAW_SQL)
    assert repair.repair_mart(store).isEmpty()
    assert files(mart) == after
