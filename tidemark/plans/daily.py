"""Daily jobs: raw load, staging and mart refreshes, sinks and the daily export.

The stored daily mart of an earlier run (``daily_mart_state``) is adopted into a
fresh store where a job starts from existing state; jobs then change only the
windows they touch and return the table read back from storage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bounds import parse_instant
from tidemark.functions.periods import instant
from tidemark.operators import grids, validation
from tidemark.plans import layers
from tidemark.plans.layers import DAILY
from tidemark.plans.sql_common import (
    CURRENT_DAILY, DAILY_GRID, bound_text_sql, current_raw_sql, instant_sql, key_text_sql, valid_raw_sql,
)
from tidemark.sources.readers import Inputs
from tidemark.sources.store import TableStore, in_windows, run_store

UTC = _dt.timezone.utc
STATE_SCHEMA = layers.LAYER_SCHEMA


def adopt_state(store: TableStore, name: str, state: DataFrame) -> None:
    """Take a table stored by an earlier run (with ``window_date``, ``_version``) into ``store``."""
    store.build(name, layers.stored_columns(state))


def _current_layer(inputs: Inputs, loaded_after: _dt.datetime | None = None) -> DataFrame:
    current = validation.current_raw(
        inputs.daily_raw, inputs.categories, validation.DAILY_DAYS,
        None if loaded_after is None else instant(loaded_after))
    return validation.to_raw_layer(current, validation.DAILY_DAYS)


def window_filter(spark: SparkSession, folder: str,
                  lo: _dt.datetime = _dt.datetime(2025, 6, 10, tzinfo=UTC),
                  hi: _dt.datetime = _dt.datetime(2025, 6, 17, tzinfo=UTC)) -> DataFrame:
    """Raw daily deliveries whose window starts in [lo, hi), compared as instants, rows as stored."""
    raw = Inputs(spark, folder).daily_raw
    start = parse_instant("start_time")
    return raw.where((start >= instant(lo)) & (start < instant(hi)))


def partition_lookup(spark: SparkSession, folder: str, asset: str = "mart_daily_data") -> DataFrame:
    """Stored daily mart rows of every partition whose ``asset`` build has failed at least once."""
    inputs = Inputs(spark, folder)
    failed = inputs.load_runs.where((F.col("asset") == asset) & (F.col("status") == "FAILURE")).select(
        "partition_date", "static_partition").distinct()
    return inputs.daily_mart_state.join(failed, ["partition_date", "static_partition"], "left_semi")


def daily_raw_load(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the daily feed: validate, quarantine rejects, keep one current row per key."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_raw_load", store)
    layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
    return layers.layer_columns(layers.read_raw(store, DAILY))


def daily_staging_refresh(spark: SparkSession, folder: str,
                          lo: _dt.date = _dt.date(2025, 8, 10), hi: _dt.date = _dt.date(2025, 9, 1)) -> DataFrame:
    """Incremental daily staging for windows starting in [lo, hi) over the stored layer.

    Stored rows whose key is not in the batch stay unchanged (copies and keys
    absent upstream included); each batch key gets its current row.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_staging_refresh")
    adopt_state(store, layers.STAGING[DAILY], inputs.daily_mart_state)
    layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
    layers.refresh_copy(store, layers.read_raw(store, DAILY), layers.STAGING[DAILY], lo, hi)
    return layers.layer_columns(store.read(layers.STAGING[DAILY], STATE_SCHEMA))


def daily_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """First build of the daily mart from staging: every current raw key, whatever window was asked."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_mart_refresh")
    layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
    layers.refresh_copy(store, layers.read_raw(store, DAILY), layers.STAGING[DAILY])
    layers.refresh_copy(store, store.read(layers.STAGING[DAILY], STATE_SCHEMA), layers.MART[DAILY])
    return layers.layer_columns(store.read(layers.MART[DAILY], STATE_SCHEMA))


def daily_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export total and row count of the stored daily mart per daily grid key, zero-filled."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_export")
    adopt_state(store, layers.MART[DAILY], inputs.daily_mart_state)
    layers.export(store, layers.default_grid(inputs.categories, DAILY), DAILY)
    return layers.read_export(store, DAILY)


def daily_models_refresh(spark: SparkSession, folder: str,
                         loaded_after: _dt.datetime = _dt.datetime(2025, 8, 20, tzinfo=UTC)) -> DataFrame:
    """Refresh daily staging then the daily mart for every window with deliveries after ``loaded_after``.

    The current rows of such windows, of all categories, are upserted by key.
    Stored rows whose key has no current row stay, and other windows are not rewritten.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_models_refresh")
    for name in (layers.STAGING[DAILY], layers.MART[DAILY]):
        adopt_state(store, name, inputs.daily_mart_state)
    layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
    late = validation.valid_raw(inputs.daily_raw, inputs.categories, validation.DAILY_DAYS).where(
        F.col("loaded_at") > instant(loaded_after))
    windows = TableStore.windows_of(late)
    for source, target in ((layers.RAW[DAILY], layers.STAGING[DAILY]), (layers.STAGING[DAILY], layers.MART[DAILY])):
        rows = store.read(source, STATE_SCHEMA).where(in_windows(windows))
        store.upsert(target, layers.stored_columns(rows), STATE_SCHEMA)
    return layers.layer_columns(store.read(layers.MART[DAILY], STATE_SCHEMA))


def run_daily_chain(store: TableStore, inputs: Inputs, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> None:
    """Load the daily feed, stage it, build the mart and export every daily grid key due at ``as_of``.

    In a store with earlier loads only the delivered windows, and those that
    became due since, are written.
    """
    windows = layers.delivered_windows(store, inputs.daily_raw, inputs.categories, DAILY)
    layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
    layers.refresh_windows(store, layers.read_raw(store, DAILY), layers.STAGING[DAILY], windows)
    layers.refresh_windows(store, store.read(layers.STAGING[DAILY], STATE_SCHEMA), layers.MART[DAILY], windows)
    layers.export_due(store, inputs.categories, DAILY, windows, as_of)


def daily_end_to_end(spark: SparkSession, folder: str, store: str | None = None,
                     as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Whole daily job from the raw feed to the export of every daily grid key due at ``as_of``.

    With ``store``, the path of a lasting store, the folder may hold new deliveries only.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_end_to_end", store)
    run_daily_chain(store, inputs, as_of)
    return layers.read_export(store, DAILY)


def daily_mart_upsert(spark: SparkSession, folder: str,
                      loaded_after: _dt.datetime = _dt.datetime(2025, 8, 20, tzinfo=UTC)) -> DataFrame:
    """Keyed upsert of deliveries loaded after ``loaded_after`` into the stored daily mart.

    The batch holds, per key, the latest of those deliveries; stored rows of
    batch keys (copies included) are replaced, all others keep their version.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_mart_upsert")
    adopt_state(store, layers.MART[DAILY], inputs.daily_mart_state)
    store.upsert(layers.MART[DAILY], _current_layer(inputs, loaded_after), STATE_SCHEMA)
    return store.read(layers.MART[DAILY], STATE_SCHEMA)


def partition_replace(spark: SparkSession, folder: str,
                      lo: _dt.date = _dt.date(2025, 7, 1), hi: _dt.date = _dt.date(2025, 7, 8)) -> DataFrame:
    """Replace the stored mart partitions of days in [lo, hi) with their current raw rows.

    Requested keys are cleared first; a key with no current row ends up empty.
    Other categories of the same windows keep their rows.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "partition_replace")
    adopt_state(store, layers.MART[DAILY], inputs.daily_mart_state)
    keys = store.read(layers.MART[DAILY], STATE_SCHEMA).where(
        (F.col("window_date") >= F.lit(lo)) & (F.col("window_date") < F.lit(hi))
    ).select("window_date", "partition_date", "static_partition").distinct()
    rows = _current_layer(inputs).join(keys, ["window_date", "partition_date", "static_partition"], "left_semi")
    store.replace_keys(layers.MART[DAILY], keys, rows, STATE_SCHEMA)
    return store.read(layers.MART[DAILY], STATE_SCHEMA)


def partition_delete(spark: SparkSession, folder: str, category: str = "X",
                     from_day: _dt.date = _dt.date(2025, 7, 1)) -> DataFrame:
    """Remove every stored mart row of ``category`` in windows on or after ``from_day``."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "partition_delete")
    adopt_state(store, layers.MART[DAILY], inputs.daily_mart_state)
    keys = store.read(layers.MART[DAILY], STATE_SCHEMA).where(
        (F.col("static_partition") == category) & (F.col("window_date") >= F.lit(from_day))
    ).select("window_date", "partition_date", "static_partition").distinct()
    store.delete_keys(layers.MART[DAILY], keys, STATE_SCHEMA)
    return store.read(layers.MART[DAILY], STATE_SCHEMA)


def full_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the whole stored daily mart with the current raw rows; nothing old survives."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "full_rebuild")
    adopt_state(store, layers.MART[DAILY], inputs.daily_mart_state)
    store.build(layers.MART[DAILY], _current_layer(inputs))
    return store.read(layers.MART[DAILY], STATE_SCHEMA)


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
def _raw_out(alias: str = "", days: int = 1) -> str:
    p = f"{alias}." if alias else ""
    return (f"{key_text_sql(p + 'd')} AS partition_date, {p}c AS static_partition, "
            f"{bound_text_sql(p + 'd')} AS start_time, {bound_text_sql(p + 'd + ' + str(days))} AS end_time, "
            f"{p}value AS value")


CURRENT_DAILY_RAW_SQL = f"SELECT {_raw_out()} FROM ({CURRENT_DAILY})"

WINDOW_FILTER_SQL = f"""
SELECT * FROM daily_raw
WHERE {instant_sql('start_time')} >= TIMESTAMPTZ '2025-06-10 00:00:00+00'
  AND {instant_sql('start_time')} < TIMESTAMPTZ '2025-06-17 00:00:00+00'
"""

PARTITION_LOOKUP_SQL = """
SELECT * FROM daily_mart_state m
WHERE EXISTS (SELECT 1 FROM load_runs r WHERE r.asset = 'mart_daily_data' AND r.status = 'FAILURE'
              AND r.partition_date = m.partition_date AND r.static_partition = m.static_partition)
"""

DAILY_STAGING_REFRESH_SQL = f"""
WITH batch AS (SELECT * FROM ({CURRENT_DAILY}) WHERE d >= DATE '2025-08-10' AND d < DATE '2025-09-01')
SELECT partition_date, static_partition, start_time, end_time, value FROM daily_mart_state s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE {key_text_sql('b.d')} = s.partition_date AND b.c = s.static_partition)
UNION ALL SELECT {_raw_out('batch')} FROM batch
"""

DAILY_EXPORT_SQL = f"""
SELECT {key_text_sql('g.d')} AS partition_date, g.c AS static_partition, {bound_text_sql('g.d')} AS export_time,
       CAST(coalesce(sum(m.value), 0) AS BIGINT) AS total_value, count(m.partition_date) AS record_count
FROM ({DAILY_GRID}) g LEFT JOIN daily_mart_state m
  ON m.partition_date = {key_text_sql('g.d')} AND m.static_partition = g.c
GROUP BY ALL
"""

DAILY_MODELS_REFRESH_SQL = f"""
WITH days AS (SELECT DISTINCT d FROM ({valid_raw_sql('daily_raw', 1)})
              WHERE loaded_at > TIMESTAMPTZ '2025-08-20 00:00:00+00'),
batch AS (SELECT * FROM ({CURRENT_DAILY}) WHERE d IN (SELECT d FROM days))
SELECT partition_date, static_partition, start_time, end_time, value FROM daily_mart_state s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE {key_text_sql('b.d')} = s.partition_date AND b.c = s.static_partition)
UNION ALL SELECT {_raw_out('batch')} FROM batch
"""

DAILY_END_TO_END_SQL = f"""
SELECT {key_text_sql('g.d')} AS partition_date, g.c AS static_partition, {bound_text_sql('g.d')} AS export_time,
       CAST(coalesce(cur.value, 0) AS BIGINT) AS total_value,
       CAST(CASE WHEN cur.d IS NULL THEN 0 ELSE 1 END AS BIGINT) AS record_count
FROM ({DAILY_GRID}) g LEFT JOIN ({CURRENT_DAILY}) cur ON cur.d = g.d AND cur.c = g.c
"""

_BATCH_AFTER_0820 = current_raw_sql("daily_raw", 1, "loaded_at > TIMESTAMPTZ '2025-08-20 00:00:00+00'")

DAILY_MART_UPSERT_SQL = f"""
WITH batch AS ({_BATCH_AFTER_0820})
SELECT * FROM daily_mart_state s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE {key_text_sql('b.d')} = s.partition_date AND b.c = s.static_partition)
UNION ALL SELECT {_raw_out('batch')}, batch.d AS window_date, batch.load_id AS _version FROM batch
"""

PARTITION_REPLACE_SQL = f"""
WITH req AS (SELECT DISTINCT partition_date, static_partition, window_date FROM daily_mart_state
             WHERE window_date >= DATE '2025-07-01' AND window_date < DATE '2025-07-08')
SELECT * FROM daily_mart_state s
WHERE NOT EXISTS (SELECT 1 FROM req r WHERE r.partition_date = s.partition_date
                  AND r.static_partition = s.static_partition)
UNION ALL
SELECT {_raw_out('cur')}, cur.d AS window_date, cur.load_id AS _version FROM ({CURRENT_DAILY}) cur
WHERE EXISTS (SELECT 1 FROM req r WHERE r.partition_date = {key_text_sql('cur.d')} AND r.static_partition = cur.c)
"""

PARTITION_DELETE_SQL = """
SELECT * FROM daily_mart_state WHERE NOT (static_partition = 'X' AND window_date >= DATE '2025-07-01')
"""

FULL_REBUILD_SQL = f"SELECT {_raw_out()}, d AS window_date, load_id AS _version FROM ({CURRENT_DAILY})"
