"""Validation of raw deliveries and readings, and choice of the current row.

Raw feeds deliver one row per (window, category) key, sometimes more than once,
sometimes dirty.  A delivery is valid when

1. its key reads ``YYYY-MM-DD 00:00:00`` and names a real day (else ``bad_key``),
2. its category is present (else ``null_category``),
3. the category, trimmed of spaces and tabs and upper-cased, is declared
   (else ``unknown_category``),
4. its bounds denote that day's midnight UTC and one (daily) or seven (weekly)
   days later as instants, whatever offset they are written in (else ``bad_bounds``).

Among valid deliveries of a key the *current* one has the latest ``loaded_at``,
then the largest ``load_id``.  It is chosen with ``max(struct(...))`` so the
choice aggregates partially before the shuffle: a key delivered millions of
times is reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bounds import parse_instant
from tidemark.functions.periods import day_micros, instant, parse_key_date, utc_day
from tidemark.functions.text import clean_code
from tidemark.operators.marts import raw_shape
from tidemark.operators.dims import category_codes

DAILY_DAYS = 1
WEEKLY_DAYS = 7

# Rejection reasons of raw deliveries, in the order the checks apply.
RAW_REASONS = ("bad_key", "null_category", "unknown_category", "bad_bounds")
# Statuses of readings, in the order the checks apply; "ok" when all pass.
READING_STATUSES = ("null_category", "unknown_category", "null_event_time", "out_of_range", "ok")

# Days covered by the readings, as a half-open range [first, end).
READINGS_FIRST_DAY = _dt.date(2025, 5, 1)
READINGS_END_DAY = _dt.date(2025, 9, 1)


def _known(df: DataFrame, categories: DataFrame, cleaned: str) -> DataFrame:
    """Add boolean ``_known``: whether column ``cleaned`` is a declared category."""
    codes = category_codes(categories).select(
        F.col("category").alias("_code"), F.lit(True).alias("_known")
    )
    joined = df.join(codes, df[cleaned] == codes["_code"], "left").drop("_code")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))


def validate_raw(raw: DataFrame, categories: DataFrame, length_days: int) -> DataFrame:
    """Tag each raw delivery with ``reason`` (NULL when valid).

    Adds ``window_date`` (the key's day), ``category`` (the cleaned code) and
    ``reason``; keeps every input row, copies included.
    """
    df = raw.withColumn("window_date", parse_key_date("partition_date")).withColumn(
        "category", clean_code("static_partition")
    )
    df = _known(df, categories, "category")
    start_ok = F.unix_micros(parse_instant("start_time")) == day_micros("window_date")
    end_ok = F.unix_micros(parse_instant("end_time")) == day_micros(
        F.date_add("window_date", length_days)
    )
    reason = (
        F.when(F.col("window_date").isNull(), F.lit("bad_key"))
        .when(F.col("category").isNull() | (F.col("category") == ""), F.lit("null_category"))
        .when(~F.col("_known"), F.lit("unknown_category"))
        .when(~F.coalesce(start_ok & end_ok, F.lit(False)), F.lit("bad_bounds"))
    )
    return df.withColumn("reason", reason).drop("_known")


def valid_raw(raw: DataFrame, categories: DataFrame, length_days: int) -> DataFrame:
    """Valid deliveries only: ``window_date``, ``category``, ``value``, ``loaded_at``, ``load_id``."""
    return (
        validate_raw(raw, categories, length_days)
        .where(F.col("reason").isNull())
        .select("window_date", "category", "value", "loaded_at", "load_id")
    )


def latest_per_key(df: DataFrame, key: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` tuple, ties broken by ``payload``.

    ``max`` over a struct compares field by field with NULL lowest, and it is
    computed partially before the shuffle, so hot keys do not skew the job.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + payload])


def current_raw(raw: DataFrame, categories: DataFrame, length_days: int,
                loaded_after: Column | None = None) -> DataFrame:
    """Current row per (window_date, category) among valid deliveries.

    ``loaded_after`` optionally restricts the deliveries considered to those
    with ``loaded_at`` after that instant (a batch of late deliveries).
    Returns ``window_date, category, value, loaded_at, load_id``.
    """
    valid = valid_raw(raw, categories, length_days)
    if loaded_after is not None:
        valid = valid.where(F.col("loaded_at") > loaded_after)
    return latest_per_key(valid, ["window_date", "category"], ["loaded_at", "load_id"], ["value"])


def to_raw_layer(current: DataFrame, length_days: int, *extra: str) -> DataFrame:
    """Shape current rows into the stored raw schema with clean keys and UTC bounds.

    ``_version`` is the delivery's ``load_id``; ``extra`` names columns carried along.
    """
    return raw_shape(current, length_days, F.col("value"), F.col("category"), F.col("window_date"),
                     F.col("load_id"), *[F.col(c) for c in extra])


def quarantine_rows(tagged: DataFrame, feed: str) -> DataFrame:
    """Invalid deliveries with their reason, in the quarantine layout."""
    return tagged.where(F.col("reason").isNotNull()).select(
        F.lit(feed).alias("feed"), "partition_date", "static_partition", "start_time", "end_time",
        "value", "loaded_at", "load_id", "reason", "window_date",
    )


def validate_readings(readings: DataFrame, categories: DataFrame,
                      first_day: _dt.date = READINGS_FIRST_DAY,
                      end_day: _dt.date = READINGS_END_DAY) -> DataFrame:
    """Tag each reading with ``category_clean``, ``status`` and ``event_day`` (UTC date)."""
    df = readings.withColumn("category_clean", clean_code("category"))
    df = _known(df, categories, "category_clean")
    in_range = (F.col("event_time") >= instant(first_day)) & (F.col("event_time") < instant(end_day))
    status = (
        F.when(F.col("category_clean").isNull() | (F.col("category_clean") == ""), F.lit("null_category"))
        .when(~F.col("_known"), F.lit("unknown_category"))
        .when(F.col("event_time").isNull(), F.lit("null_event_time"))
        .when(~in_range, F.lit("out_of_range"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("status", status).withColumn("event_day", utc_day("event_time")).drop("_known")


READING_PAYLOAD = ["category", "event_time", "feed", "source"]


def latest_readings(readings: DataFrame) -> DataFrame:
    """One row per ``reading_id``: latest ``ingested_at``, ties by largest ``amount`` (NULL last).

    Adds ``n_rows``, the number of rows that carried the id, copies included.
    """
    best = F.max(F.struct("ingested_at", "amount", *READING_PAYLOAD)).alias("_best")
    return readings.groupBy("reading_id").agg(best, F.count(F.lit(1)).alias("n_rows")).select(
        "reading_id",
        *[F.col(f"_best.{c}").alias(c) for c in ["category", "event_time", "amount", "feed", "source", "ingested_at"]],
        "n_rows",
    )


def current_readings(readings: DataFrame, categories: DataFrame, feed: str | None = None,
                     first_day: _dt.date = READINGS_FIRST_DAY,
                     end_day: _dt.date = READINGS_END_DAY) -> DataFrame:
    """Latest version of each reading, kept when valid, optionally of one ``feed``.

    Returns ``reading_id, category (cleaned), event_time, event_day, amount, feed, source, ingested_at``.
    """
    cols = readings.select("reading_id", "category", "event_time", "amount", "feed", "source", "ingested_at")
    latest = latest_readings(cols)
    tagged = validate_readings(latest, categories, first_day, end_day).where(F.col("status") == "ok")
    if feed is not None:
        tagged = tagged.where(F.col("feed") == feed)
    return tagged.select(
        "reading_id", F.col("category_clean").alias("category"), "event_time", "event_day",
        "amount", "feed", "source", "ingested_at",
    )


def valid_readings(readings: DataFrame, categories: DataFrame,
                   first_day: _dt.date = READINGS_FIRST_DAY,
                   end_day: _dt.date = READINGS_END_DAY) -> DataFrame:
    """Every valid reading row, copies included, with the cleaned category and UTC day."""
    tagged = validate_readings(readings, categories, first_day, end_day).where(F.col("status") == "ok")
    return tagged.drop("category").withColumnRenamed("category_clean", "category")
