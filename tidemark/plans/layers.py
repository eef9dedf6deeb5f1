"""The stored layers and the steps that maintain them.

Eight tables, each keyed by (window, category)::

    daily_raw_data  -> stg_daily_raw_data  -> mart_daily_data  -> external_daily_data
                              |  (sum per anchored week, left-joined)
    weekly_raw_data -> stg_weekly_raw_data -> mart_weekly_data -> external_weekly_data

Raw loads validate deliveries, quarantine rejects and keep the current delivery
per key.  Staging and marts are incremental: the first build reads everything;
later runs upsert the rows of a window range.  Exports are zero-filled summaries
over a calendar grid.  Every step writes each table once, only in the windows it
touches, and can be rerun with the same result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import utc_day, week_start
from tidemark.operators import grids, marts, validation
from tidemark.sources import schemas
from tidemark.sources.store import TableStore, in_windows

DAILY, WEEKLY = "daily", "weekly"
CALENDAR = {DAILY: grids.DAILY, WEEKLY: grids.WEEKLY}
LENGTH_DAYS = {DAILY: validation.DAILY_DAYS, WEEKLY: validation.WEEKLY_DAYS}

RAW = {DAILY: "daily_raw_data", WEEKLY: "weekly_raw_data"}
STAGING = {DAILY: "stg_daily_raw_data", WEEKLY: "stg_weekly_raw_data"}
MART = {DAILY: "mart_daily_data", WEEKLY: "mart_weekly_data"}
EXPORT = {DAILY: "external_daily_data", WEEKLY: "external_weekly_data"}
QUARANTINE = {DAILY: "daily_raw_quarantine", WEEKLY: "weekly_raw_quarantine"}

RAW_SCHEMA = schemas.RAW_LOAD_LAYER
LAYER_SCHEMA = schemas.RAW_LAYER
WEEKLY_MART_SCHEMA = schemas.WEEKLY_MART_LAYER
EXPORT_SCHEMA = schemas.EXPORT_LAYER
QUARANTINE_SCHEMA = schemas.QUARANTINE_LAYER
QUARANTINE_KEY = ["load_id", "partition_date", "static_partition", "loaded_at", "start_time", "end_time"]


def layer_columns(df: DataFrame) -> DataFrame:
    """The raw/staging/daily-mart columns as returned to callers."""
    return df.select(*schemas.raw_columns())


def stored_columns(df: DataFrame) -> DataFrame:
    return df.select(*schemas.raw_columns(), "window_date", "_version")


# ---------------------------------------------------------------------------- raw
def raw_rows(current: DataFrame, grain: str) -> DataFrame:
    """Current deliveries in the stored raw layout: clean key, UTC bounds, ``loaded_at``.

    ``_version`` is the delivery's ``load_id``.
    """
    return validation.to_raw_layer(current, LENGTH_DAYS[grain], "loaded_at")


def load_raw(store: TableStore, feed: DataFrame, categories: DataFrame, grain: str,
             loaded_after=None) -> None:
    """Validate a feed, quarantine rejects with their reason, upsert current rows.

    Only keys present in the load are replaced, and a stored delivery newer than
    the loaded one is kept, so reruns and loads split by ``loaded_at`` in any
    order give the same table.
    """
    days = LENGTH_DAYS[grain]
    tagged = validation.validate_raw(feed, categories, days)
    if loaded_after is not None:
        tagged = tagged.where(F.col("loaded_at") > loaded_after)
    # Validated once, used by the quarantine and by the current-row choice.
    tagged = tagged.persist()
    try:
        store.upsert(QUARANTINE[grain], quarantine_layout(tagged, grain), QUARANTINE_SCHEMA, key=QUARANTINE_KEY)
        valid = tagged.where(F.col("reason").isNull())
        current = validation.latest_per_key(
            valid, ["window_date", "category"], ["loaded_at", "load_id"], ["value"]
        )
        store.upsert(RAW[grain], raw_rows(current, grain), RAW_SCHEMA,
                     prefer=["loaded_at", "_version"])
    finally:
        tagged.unpersist()


def quarantine_layout(tagged: DataFrame, grain: str) -> DataFrame:
    """Rejected deliveries with their reason, filed under the month they arrived in.

    Rejects are few and their keys may be unreadable, so they are grouped by
    arrival month rather than spread over one directory per window.
    """
    return validation.quarantine_rows(tagged, grain).withColumn(
        "window_date", F.trunc(utc_day("loaded_at"), "month"))


def read_raw(store: TableStore, grain: str) -> DataFrame:
    return store.read(RAW[grain], RAW_SCHEMA).select(*LAYER_SCHEMA.fieldNames())


# ------------------------------------------------------------------------ models
def start_in(df: DataFrame, lo: _dt.date | None, hi: _dt.date | None) -> DataFrame:
    """Rows whose window starts in [lo, hi); window starts are midnights, so dates suffice.

    Filtering on ``window_date`` prunes whole directories at the scan.
    """
    if lo is not None:
        df = df.where(F.col("window_date") >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col("window_date") < F.lit(hi))
    return df


def refresh_copy(store: TableStore, source: DataFrame, target: str,
                 lo: _dt.date | None = None, hi: _dt.date | None = None) -> None:
    """Incremental model that copies its source: staging from raw, daily mart from staging.

    First build (no target yet) reads every source row, whatever range was
    asked for.  Later runs upsert the source rows whose window starts in [lo, hi).
    """
    if not store.exists(target, LAYER_SCHEMA):
        store.build(target, stored_columns(source))
        return
    store.upsert(target, stored_columns(start_in(source, lo, hi)), LAYER_SCHEMA)


def refresh_windows(store: TableStore, source: DataFrame, target: str, windows: list[_dt.date]) -> None:
    """Rewrite whole windows of ``target`` from ``source``: every category of each window."""
    if not store.exists(target, LAYER_SCHEMA):
        store.build(target, stored_columns(source))
        return
    rows = stored_columns(source.where(in_windows(windows)))
    store.replace_windows(target, rows, LAYER_SCHEMA, windows=windows)


def refresh_weekly_mart(store: TableStore, lo: _dt.date | None = None, hi: _dt.date | None = None,
                        anchor: str = "TUE", weeks: list[_dt.date] | None = None) -> None:
    """Weekly mart from weekly staging and *daily staging* (not the daily mart).

    First build reads all rows.  Later runs take weekly rows starting in [lo, hi)
    and the daily rows of the whole weeks they cover, so a partial range never
    overwrites a full week's sum with a partial one.  With ``weeks``, exactly
    these weeks are rewritten.
    """
    weekly = store.read(STAGING[WEEKLY], LAYER_SCHEMA)
    daily = store.read(STAGING[DAILY], LAYER_SCHEMA)
    if not store.exists(MART[WEEKLY], WEEKLY_MART_SCHEMA):
        store.build(MART[WEEKLY], marts.weekly_mart(weekly, daily, anchor))
        return
    if weeks is not None:
        days = sorted({week + _dt.timedelta(days=i) for week in weeks for i in range(7)})
        rows = marts.weekly_mart(weekly.where(in_windows(weeks)),
                                 daily.where(in_windows(days)), anchor)
        store.replace_windows(MART[WEEKLY], rows, WEEKLY_MART_SCHEMA, windows=weeks)
        return
    weekly = start_in(weekly, lo, hi)
    if lo is not None:
        daily = daily.where(F.col("window_date") >= week_start(F.lit(lo), anchor))
    if hi is not None:
        daily = daily.where(F.col("window_date") < F.date_add(week_start(F.date_sub(F.lit(hi), 1), anchor), 7))
    store.upsert(MART[WEEKLY], marts.weekly_mart(weekly, daily, anchor), WEEKLY_MART_SCHEMA)


def export(store: TableStore, grid: DataFrame, grain: str) -> None:
    """Write the zero-filled export of every key in ``grid``, replacing each key's previous row."""
    if grain == DAILY:
        rows = marts.daily_export(grid, store.read(MART[DAILY], LAYER_SCHEMA))
    else:
        rows = marts.weekly_export(grid, store.read(MART[WEEKLY], WEEKLY_MART_SCHEMA))
    keys = grid.select("window_date", "partition_date", "static_partition")
    store.replace_keys(EXPORT[grain], keys, rows, EXPORT_SCHEMA)


def read_export(store: TableStore, grain: str) -> DataFrame:
    return marts.export_columns(store.read(EXPORT[grain], EXPORT_SCHEMA))


def default_grid(categories: DataFrame, grain: str, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Every key of the grain's calendar that is due at ``as_of``."""
    return grids.grid(categories, CALENDAR[grain], as_of)


def delivered_windows(store: TableStore, feed: DataFrame, categories: DataFrame, grain: str) -> list[_dt.date]:
    """Windows with valid deliveries in ``feed``; none before staging is first built, which reads every row."""
    if not store.exists(STAGING[grain], LAYER_SCHEMA):
        return []
    return TableStore.windows_of(validation.valid_raw(feed, categories, LENGTH_DAYS[grain]))


def export_due(store: TableStore, categories: DataFrame, grain: str, changed: list[_dt.date],
               as_of: _dt.datetime) -> None:
    """Export the due keys of the ``changed`` windows, and every due key that has no export yet."""
    due = default_grid(categories, grain, as_of)
    if store.exists(EXPORT[grain], EXPORT_SCHEMA):
        key = ["window_date", "static_partition"]
        done = store.read(EXPORT[grain], EXPORT_SCHEMA).select(*key)
        due = due.where(in_windows(changed)).unionByName(due.join(done, key, "left_anti")).distinct()
    export(store, due, grain)
