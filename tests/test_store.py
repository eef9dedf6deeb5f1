"""Sinks of the table store: upsert, partition replace, delete, untouched windows."""

from __future__ import annotations

import datetime as dt
import os

from tidemark.sources import schemas
from tidemark.sources.store import run_store

SCHEMA = schemas.RAW_LAYER


def rows(spark, *items):
    data = []
    for day, cat, value, version in items:
        d = dt.date.fromisoformat(day)
        data.append((f"{day} 00:00:00", cat, f"{day}T00:00:00+00:00",
                     f"{(d + dt.timedelta(days=1)).isoformat()}T00:00:00+00:00", value, d, version))
    return spark.createDataFrame(data, SCHEMA)


def content(store, name="t"):
    return sorted((r.partition_date[:10], r.static_partition, r.value) for r in store.read(name, SCHEMA).collect())


def test_replace_keys_twice_keeps_other_categories(spark):
    store = run_store(spark, "test")
    store.build("t", rows(spark, ("2025-05-06", "A", 1, 1), ("2025-05-06", "B", 2, 1)))
    new = rows(spark, ("2025-05-06", "A", 9, 2))
    for _ in range(2):
        store.replace_keys("t", new, new, SCHEMA)
    assert content(store) == [("2025-05-06", "A", 9), ("2025-05-06", "B", 2)]


def test_replacing_the_only_key_empties_its_window(spark):
    store = run_store(spark, "test")
    store.build("t", rows(spark, ("2025-05-06", "A", 1, 1), ("2025-05-07", "A", 2, 1)))
    keys = rows(spark, ("2025-05-06", "A", None, 0))
    store.replace_keys("t", keys, spark.createDataFrame([], SCHEMA), SCHEMA)
    assert content(store) == [("2025-05-07", "A", 2)]


def test_upsert_replaces_only_batch_keys_and_leaves_other_windows_untouched(spark):
    store = run_store(spark, "test")
    store.build("t", rows(spark, ("2025-05-06", "A", 1, 1), ("2025-05-06", "B", 2, 1), ("2025-05-07", "A", 3, 1)))
    untouched = os.path.join(store.path("t"), "window_date=2025-05-07")
    before = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    store.upsert("t", rows(spark, ("2025-05-06", "A", 8, 2)), SCHEMA)
    assert content(store) == [("2025-05-06", "A", 8), ("2025-05-06", "B", 2), ("2025-05-07", "A", 3)]
    after = {f: os.path.getmtime(os.path.join(untouched, f)) for f in os.listdir(untouched)}
    assert before == after


def test_upsert_with_versions_never_lets_an_older_row_win(spark):
    store = run_store(spark, "test")
    store.build("t", rows(spark, ("2025-05-06", "A", 5, 7)))
    store.upsert("t", rows(spark, ("2025-05-06", "A", 4, 3)), SCHEMA, prefer=["_version"])
    assert content(store) == [("2025-05-06", "A", 5)]
    store.upsert("t", rows(spark, ("2025-05-06", "A", 6, 8)), SCHEMA, prefer=["_version"])
    assert content(store) == [("2025-05-06", "A", 6)]


def test_first_upsert_creates_the_table(spark):
    store = run_store(spark, "test")
    store.upsert("t", rows(spark, ("2025-05-06", "A", 1, 1)), SCHEMA)
    assert content(store) == [("2025-05-06", "A", 1)]
