"""Streaming jobs: raw upsert, readings refresh, freshness monitor, late detector."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tidemark.functions.periods import DAY_MICROS, key_text, utc_day
from tidemark.operators import grids, validation
from tidemark.operators.validation import READING_PAYLOAD
from tidemark.plans import changes, layers
from tidemark.sources.store import WINDOW, TableStore, in_windows
from tidemark.streaming.sources import run_until_caught_up

LATEST = "readings_latest"
LATEST_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("amount", T.LongType()),
    T.StructField("feed", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField(WINDOW, T.DateType()),
])
TOTALS = "daily_feed_totals"
TOTALS_SCHEMA = T.StructType([
    T.StructField("partition_date", T.StringType()), T.StructField("static_partition", T.StringType()),
    T.StructField("value", T.LongType()), T.StructField("n_readings", T.LongType()),
    T.StructField(WINDOW, T.DateType()),
])
# Window used for readings without an event time: they are stored, never counted.
NO_DAY = "1970-01-01"


def raw_upsert_stream(stream: DataFrame, store: TableStore, categories: DataFrame, checkpoint: str,
                      grain: str = layers.DAILY) -> None:
    """Upsert each micro-batch of raw deliveries into the raw table, quarantining rejects.

    The newest delivery of a key wins whatever order batches arrive in, so a
    late batch with an older ``loaded_at`` never replaces a newer row, and a
    replayed batch writes the same rows again.
    """
    def apply(batch: DataFrame, _epoch: int) -> None:
        batch = batch.persist()
        try:
            layers.load_raw(store, batch, categories, grain)
        finally:
            batch.unpersist()
    run_until_caught_up(stream.writeStream.foreachBatch(apply), checkpoint)


def restatement_stream(stream: DataFrame, store: TableStore, categories: DataFrame, checkpoint: str,
                       grain: str = layers.DAILY, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> None:
    """Load each micro-batch of deliveries and restate the layers and exports of the keys it affects.

    Streams of both feeds may share a store, one after the other, in any order.
    """
    def apply(batch: DataFrame, _epoch: int) -> None:
        none = store.spark.createDataFrame([], batch.schema)
        batch = batch.persist()
        try:
            changes.restate(store, categories, *((batch, none) if grain == layers.DAILY else (none, batch)),
                            as_of)
        finally:
            batch.unpersist()
    run_until_caught_up(stream.writeStream.foreachBatch(apply), checkpoint)


def _touched(store: TableStore, epoch: int, windows: list) -> list:
    """The windows that a batch touches, together with those recorded when it was first tried.

    They are recorded before the readings change: once a reading has moved to
    another day, a replay can no longer tell which day it left.
    """
    path = store.path(f"touched_windows/{epoch}")
    try:
        recorded = {r[0] for r in store.spark.read.schema(f"{WINDOW} date").parquet(path).collect()}
    except AnalysisException:
        recorded = set()
    every = sorted(recorded | set(windows))
    if len(every) > len(recorded):
        store.spark.createDataFrame([(w,) for w in every], f"{WINDOW} date").coalesce(1).write.mode(
            "overwrite").parquet(path)
    return every


def _upsert_latest(store: TableStore, batch: DataFrame, epoch: int) -> list | None:
    """Keep one row per reading id, its newest version; return the windows whose rows changed.

    ``None`` stands for all windows: the readings are new and there are no totals yet.
    """
    rows = validation.latest_readings(batch).drop("n_rows").withColumn(
        WINDOW, F.coalesce(utc_day("event_time"), F.to_date(F.lit(NO_DAY))))
    if not store.exists(LATEST, LATEST_SCHEMA):
        store.build(LATEST, rows)
        if not store.exists(TOTALS, TOTALS_SCHEMA):
            return None
        return TableStore.windows_of(store.read(LATEST, LATEST_SCHEMA))
    # Merging looks at the rows several times; a first build writes them once.
    rows = rows.persist()
    try:
        return _merge_latest(store, rows, epoch)
    finally:
        rows.unpersist()


def _merge_latest(store: TableStore, rows: DataFrame, epoch: int) -> list:
    """Merge ``rows``, one per reading id, into the stored readings; return the windows whose rows changed."""
    stored = store.read(LATEST, LATEST_SCHEMA)
    ids = rows.select("reading_id")
    previous = stored.select("reading_id", WINDOW).join(ids, "reading_id", "left_semi")
    windows = _touched(store, epoch, TableStore.windows_of(rows) + TableStore.windows_of(previous))
    old = stored.where(in_windows(windows))
    kept = old.join(ids, "reading_id", "left_anti")
    contenders = old.join(ids, "reading_id", "left_semi").unionByName(rows)
    best = F.max(F.struct("ingested_at", "amount", *READING_PAYLOAD)).alias("_b")
    newest = contenders.groupBy("reading_id").agg(best).select(
        "reading_id", *[F.col(f"_b.{c}").alias(c) for c in ["category", "event_time", "amount", "feed", "source",
                                                             "ingested_at"]]).withColumn(
        WINDOW, F.coalesce(utc_day("event_time"), F.to_date(F.lit(NO_DAY))))
    store.replace_windows(LATEST, kept.unionByName(newest.select(*LATEST_SCHEMA.fieldNames())), LATEST_SCHEMA,
                          windows=windows)
    return windows


def feed_totals(latest: DataFrame, categories: DataFrame, feed: str, end_day: _dt.date) -> DataFrame:
    """Totals per day and category of one feed's valid readings; ``latest`` holds each reading once."""
    tagged = validation.validate_readings(latest, categories, end_day=end_day).where(
        (F.col("status") == "ok") & (F.col("feed") == feed))
    totals = tagged.groupBy(F.col("event_day").alias(WINDOW), F.col("category_clean").alias("static_partition")) \
        .agg(F.sum("amount").cast("long").alias("value"), F.count("reading_id").alias("n_readings"))
    return totals.select(key_text(WINDOW).alias("partition_date"), "static_partition", "value", "n_readings", WINDOW)


def readings_refresh_stream(stream: DataFrame, store: TableStore, categories: DataFrame, checkpoint: str,
                            feed: str = "daily", end_day: _dt.date = validation.READINGS_END_DAY) -> None:
    """Keep per-day totals of one feed's current valid readings as readings stream in.

    Each micro-batch upserts its readings by id (newest version wins), then
    recomputes the totals of exactly the days whose readings changed.  Readings
    of ``end_day`` and later are stored, not counted.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        windows = _upsert_latest(store, batch, epoch)
        if windows == []:
            return
        latest = store.read(LATEST, LATEST_SCHEMA)
        if windows:
            latest = latest.where(in_windows(windows))
        totals = feed_totals(latest, categories, feed, end_day)
        store.replace_windows(TOTALS, totals, TOTALS_SCHEMA, windows=windows)
    # Chosen before the batches are made: a choice within a batch would not reach the scan of the files.
    needed = stream.select("reading_id", "category", "event_time", "amount", "feed", "source", "ingested_at")
    run_until_caught_up(needed.writeStream.foreachBatch(apply), checkpoint)


def read_totals(store: TableStore) -> DataFrame:
    return store.read_or_empty(TOTALS, TOTALS_SCHEMA).select("partition_date", "static_partition", "value",
                                                             "n_readings")


def _complete_table(store: TableStore, name: str, schema: T.StructType):
    def write(batch: DataFrame, _epoch: int) -> None:
        store.build(name, batch.select(*schema.fieldNames()))
    return write


FRESHNESS = "success_freshness"
FRESHNESS_SCHEMA = T.StructType([
    T.StructField("asset", T.StringType()), T.StructField("static_partition", T.StringType()),
    T.StructField("latest_window", T.StringType()), T.StructField("n_success", T.LongType()),
    T.StructField("last_finished_at", T.TimestampType()), T.StructField(WINDOW, T.DateType()),
])


def freshness_monitor_stream(stream: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Per asset and category, the latest successfully built window, kept as a streaming aggregate.

    The aggregate's state holds one row per (asset, category); each batch
    rewrites the small result table whole.
    """
    ok = stream.where(F.col("status") == "SUCCESS").withColumn(
        "d", F.substring("partition_date", 1, 10).try_cast("date"))
    agg = ok.groupBy("asset", "static_partition").agg(
        F.max("d").alias(WINDOW), F.count(F.lit(1)).alias("n_success"),
        F.max("finished_at").alias("last_finished_at"))
    out = agg.select("asset", "static_partition", key_text(WINDOW).alias("latest_window"), "n_success",
                     "last_finished_at", WINDOW)
    writer = out.writeStream.outputMode("complete").foreachBatch(_complete_table(store, FRESHNESS, FRESHNESS_SCHEMA))
    run_until_caught_up(writer, checkpoint)


LATE = "late_daily_partitions"
LATE_SCHEMA = T.StructType([
    T.StructField("partition_date", T.StringType()), T.StructField("static_partition", T.StringType()),
    T.StructField("n_late", T.LongType()), T.StructField("first_late_at", T.TimestampType()),
    T.StructField(WINDOW, T.DateType()),
])


def late_detector_stream(stream: DataFrame, store: TableStore, categories: DataFrame, checkpoint: str,
                         slack_minutes: int = 60, end_day: _dt.date = validation.READINGS_END_DAY) -> None:
    """Record daily partitions receiving readings after their day ended plus ``slack_minutes``.

    A streaming aggregate keyed by (day, category) counts late rows and keeps
    the first late arrival; the result table lists the keys to restate.
    """
    tagged = validation.validate_readings(stream, categories, end_day=end_day).where(
        (F.col("status") == "ok") & (F.col("feed") == "daily"))
    late = tagged.where(F.unix_micros("ingested_at") >
                        F.unix_date(F.date_add("event_day", 1)).cast("long") * F.lit(DAY_MICROS)
                        + F.lit(slack_minutes * 60_000_000))
    agg = late.groupBy(F.col("event_day").alias(WINDOW), F.col("category_clean").alias("static_partition")).agg(
        F.count(F.lit(1)).alias("n_late"), F.min("ingested_at").alias("first_late_at"))
    out = agg.select(key_text(WINDOW).alias("partition_date"), "static_partition", "n_late", "first_late_at", WINDOW)
    writer = out.writeStream.outputMode("complete").foreachBatch(_complete_table(store, LATE, LATE_SCHEMA))
    run_until_caught_up(writer, checkpoint)


def checkpoint_path(store: TableStore, name: str) -> str:
    return os.path.join(store.root, "_checkpoints", name)
