"""Streaming jobs: any batching, restart from the checkpoint, replay, out-of-order deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, duck_rows, files, spark_rows
from tests.test_plans import plan_text
from tidemark.operators import grids
from tidemark.plans import changes, layers, streams
from tidemark.sources.readers import Inputs
from tidemark.sources.store import TableStore, run_store
from tidemark.streaming import readiness, refresh
from tidemark.streaming.sources import table_stream


def _split(source: str, name: str, folder: str, parts: int) -> list[str]:
    """Write ``name`` of ``source`` as ``parts`` files ordered like arrivals, returning their paths."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    order = "ingested_at" if name == "readings" else "loaded_at"
    table = table.sort_by(order)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_readings_refresh_survives_restart_in_any_batching(spark, scratch, tmp_path):
    source = data_dir("sf0.001")
    paths = _split(source, "readings", scratch, 4)
    held_back = paths[-1] + ".later"
    os.rename(paths[-1], held_back)
    store = run_store(spark, "test")
    cats = Inputs(spark, source).categories
    checkpoint = refresh.checkpoint_path(store, "readings")
    refresh.readings_refresh_stream(table_stream(spark, scratch, "readings", 1), store, cats, checkpoint)
    os.rename(held_back, paths[-1])
    # Restart on the same checkpoint: only the new file is read.
    refresh.readings_refresh_stream(table_stream(spark, scratch, "readings", 1), store, cats, checkpoint)
    # A third run finds nothing new and changes nothing.
    refresh.readings_refresh_stream(table_stream(spark, scratch, "readings", 1), store, cats, checkpoint)
    got = spark_rows(refresh.read_totals(store))
    assert got == duck_rows(duck(source), streams.STREAMING_READINGS_REFRESH_SQL)


def test_replayed_batch_changes_nothing(spark):
    source = data_dir("sf0.001")
    store = run_store(spark, "test")
    inputs = Inputs(spark, source)
    batch = inputs.readings.limit(500).persist()
    for _ in range(2):
        refresh._upsert_latest(store, batch, 0)
    n = store.read(refresh.LATEST, refresh.LATEST_SCHEMA).count()
    assert n == batch.select("reading_id").distinct().count()
    batch.unpersist()


def test_readings_refresh_reads_only_the_columns_it_needs(spark, scratch):
    source = data_dir("sf0.001")
    _split(source, "readings", scratch, 2)
    store = run_store(spark, "test")
    # Whoever reads a note fails.
    stream = table_stream(spark, scratch, "readings", 1).withColumn("note", F.raise_error(F.lit("a note was read")))
    refresh.readings_refresh_stream(stream, store, Inputs(spark, source).categories,
                                    refresh.checkpoint_path(store, "readings"))
    assert spark_rows(refresh.read_totals(store)) == duck_rows(duck(source), streams.STREAMING_READINGS_REFRESH_SQL)


def test_each_delivery_is_read_once(spark):
    readings = Inputs(spark, data_dir("sf0.001")).readings
    store = run_store(spark, "test")
    seen = spark.sparkContext.accumulator(0)

    def count(reading_id):
        seen.add(1)
        return reading_id

    counted = F.udf(count, "long").asNondeterministic()
    n = readings.count()
    for epoch in range(2):
        refresh._upsert_latest(store, readings.withColumn("reading_id", counted("reading_id")), epoch)
        assert seen.value == n * (epoch + 1)


def test_first_delivery_is_not_scanned_for_its_days(spark, scratch, monkeypatch):
    source = data_dir("sf0.001")
    readings = pq.read_table(os.path.join(source, "readings.parquet"))
    store = run_store(spark, "test")

    def run() -> None:
        refresh.readings_refresh_stream(table_stream(spark, scratch, "readings"), store,
                                        Inputs(spark, source).categories, refresh.checkpoint_path(store, "readings"))

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "windows_of", None)
        # A delivery without rows makes empty tables, which the next one fills.
        pq.write_table(readings.slice(0, 0), os.path.join(scratch, "readings-0.parquet"))
        run()
    assert refresh.read_totals(store).count() == 0
    pq.write_table(readings, os.path.join(scratch, "readings-1.parquet"))
    run()
    assert spark_rows(refresh.read_totals(store)) == duck_rows(duck(source), streams.STREAMING_READINGS_REFRESH_SQL)


def test_totals_of_unique_readings_need_one_small_shuffle(spark):
    # Made-up readings, one without an id and one without an amount.
    at = dt.datetime(2025, 5, 6, 12, tzinfo=dt.timezone.utc)
    latest = spark.createDataFrame(
        [(1, " a", at, 5, "daily", "s", at, at.date()), (2, "A", at, None, "daily", "s", at, at.date()),
         (None, "A", at, 7, "daily", "s", at, at.date()), (3, "A", at, 9, "weekly", "s", at, at.date()),
         (4, "B", at, None, "daily", "s", at, at.date())], refresh.LATEST_SCHEMA)
    categories = spark.createDataFrame([("A",), ("B",)], "category string")
    totals = refresh.feed_totals(latest, categories, "daily", dt.date(2025, 9, 1))
    assert plan_text(totals).count("Exchange hashpartitioning") == 1
    assert sorted((r.static_partition, r.value, r.n_readings) for r in totals.collect()) == [("A", 12, 2), ("B", None, 1)]


def test_stop_between_the_two_writes_loses_no_day(spark, scratch, monkeypatch):
    """A correction moves a reading to another day; the job stops before it has written the totals."""
    cats = Inputs(spark, data_dir("sf0.001")).categories
    store = run_store(spark, "test")
    checkpoint = refresh.checkpoint_path(store, "readings")

    def deliver(name: str, rows: list[tuple]) -> None:
        columns = ["reading_id", "category", "event_time", "amount", "feed", "source", "ingested_at", "note"]
        values = [(i, "A", dt.datetime(2025, 5, day, 12), amount, "daily", "s", dt.datetime(2025, 5, 9, hour), None)
                  for i, day, amount, hour in rows]
        table = pa.table({c: [v[k] for v in values] for k, c in enumerate(columns)})
        for c in ("event_time", "ingested_at"):
            table = table.set_column(columns.index(c), c, table[c].cast(pa.timestamp("us", "UTC")))
        pq.write_table(table.set_column(7, "note", pa.nulls(len(values), pa.string())), os.path.join(scratch, name))

    def run() -> None:
        refresh.readings_refresh_stream(table_stream(spark, scratch, "readings"), store, cats, checkpoint)

    deliver("readings-0.parquet", [(1, 6, 100, 1), (2, 6, 10, 1), (3, 8, 1, 1)])
    run()
    deliver("readings-1.parquet", [(1, 8, 100, 2)])
    write = store.replace_windows

    def stops(name, *args, **kwargs):
        if name == refresh.TOTALS:
            raise RuntimeError("stopped")
        write(name, *args, **kwargs)

    monkeypatch.setattr(store, "replace_windows", stops)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.setattr(store, "replace_windows", write)
    run()
    assert {r.partition_date[:10]: r.value for r in refresh.read_totals(store).collect()} == {
        "2025-05-06": 10, "2025-05-08": 101}


def test_raw_upsert_with_older_batch_last_keeps_the_newest(spark, scratch):
    source = data_dir("sf0.001")
    table = pq.read_table(os.path.join(source, "daily_raw.parquet")).sort_by("loaded_at")
    half = table.num_rows // 2
    # Newer deliveries arrive first and the older half afterwards.
    pq.write_table(table.slice(half), os.path.join(scratch, "daily_raw-000.parquet"))
    store = run_store(spark, "test")
    cats = Inputs(spark, source).categories
    checkpoint = refresh.checkpoint_path(store, "raw")
    refresh.raw_upsert_stream(table_stream(spark, scratch, "daily_raw"), store, cats, checkpoint)
    pq.write_table(table.slice(0, half), os.path.join(scratch, "daily_raw-001.parquet"))
    refresh.raw_upsert_stream(table_stream(spark, scratch, "daily_raw"), store, cats, checkpoint)
    from tidemark.plans import daily
    got = spark_rows(layers.layer_columns(store.read(layers.RAW["daily"], layers.RAW_SCHEMA)))
    assert got == duck_rows(duck(source), daily.CURRENT_DAILY_RAW_SQL)


def test_restatement_does_not_depend_on_the_order_of_feeds(spark, scratch):
    source = data_dir("sf0.001")
    for name in ("daily_raw", "weekly_raw"):
        _split(source, name, scratch, 2 if name == "daily_raw" else 1)
    store = run_store(spark, "test")
    cats = Inputs(spark, source).categories
    for grain, name in (("weekly", "weekly_raw"), ("daily", "daily_raw")):
        refresh.restatement_stream(table_stream(spark, scratch, name, 1), store, cats,
                                   refresh.checkpoint_path(store, name), grain)
    got = spark_rows(streams.restated_exports(store))
    assert got == duck_rows(duck(source), changes.STREAMING_RESTATEMENT_SQL)


def test_week_readiness_in_any_batching_and_after_a_restart(spark, scratch):
    source = data_dir("sf0.001")
    paths = _split(source, "daily_raw", scratch, 3) + _split(source, "weekly_raw", scratch, 2)
    # The oldest daily deliveries come last, after a restart.
    held_back = paths[0] + ".later"
    os.rename(paths[0], held_back)
    store = run_store(spark, "test")
    cats = Inputs(spark, source).categories
    checkpoint = refresh.checkpoint_path(store, "week_readiness")

    def run() -> None:
        readiness.arrivals_stream(table_stream(spark, scratch, "daily_raw", 1), table_stream(spark, scratch, "weekly_raw", 1),
                                  store, cats, checkpoint)

    run()
    os.rename(held_back, paths[0])
    run()
    before = files(store.path(readiness.ARRIVALS))
    run()
    assert files(store.path(readiness.ARRIVALS)) == before
    weeks = layers.default_grid(cats, layers.WEEKLY)
    got = spark_rows(readiness.week_reports(store, weeks, grids.DEFAULT_AS_OF))
    assert got == duck_rows(duck(source), streams.STREAMING_WEEK_READINESS_SQL)


def test_ready_week_is_reported_before_its_deadline(spark):
    store = run_store(spark, "test")
    week, utc = dt.date(2025, 5, 6), dt.timezone.utc
    last = dt.datetime(2025, 5, 13, 2, tzinfo=utc)
    store.build(readiness.ARRIVALS, spark.createDataFrame(
        [("2025-05-06 00:00:00", "A", [last] * 8, week), ("2025-05-06 00:00:00", "B", [last] * 7 + [None], week)],
        readiness.ARRIVALS_SCHEMA))
    weeks = spark.createDataFrame([("2025-05-06 00:00:00", c, week) for c in "ABC"],
                                  "partition_date string, static_partition string, window_date date")

    def reported(hour: int, day: int = 13) -> dict:
        now = dt.datetime(2025, 5, day, hour, tzinfo=utc)
        return {r.static_partition: (r.ready, r.days_present, r.has_weekly)
                for r in readiness.week_reports(store, weeks, now).collect()}

    assert reported(1) == {}
    assert reported(2) == {"A": (True, 7, True)}
    assert reported(0, 14) == {"A": (True, 7, True), "B": (False, 7, False), "C": (False, 0, False)}
