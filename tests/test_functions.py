"""Calendar and parsing functions: laws over many dates, and edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import bound_text, epoch_seconds, key_text, parse_instant, parse_key_date, week_start
from tidemark.functions.bounds import has_offset
from tidemark.operators import grids

UTC = dt.timezone.utc


def test_week_start_laws_for_every_anchor(spark):
    days = spark.range(0, 40 * 366).select(F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("d"))
    for anchor, number in [("MON", 2), ("TUE", 3), ("SUN", 1), ("THU", 5), ("SAT", 7)]:
        bad = days.select("d", week_start("d", anchor).alias("w")).where(
            (F.col("w") > F.col("d")) | (F.datediff("d", "w") > 6) | (F.dayofweek("w") != number))
        assert bad.count() == 0, anchor


def test_week_start_examples(spark):
    # Mondays and Tuesdays around the first weekly windows.
    rows = spark.createDataFrame([(dt.date(2025, 5, 5),), (dt.date(2025, 5, 6),), (dt.date(2025, 5, 12),),
                                  (dt.date(2025, 5, 13),)], "d date")
    got = [r[0] for r in rows.select(week_start("d", "TUE")).collect()]
    assert got == [dt.date(2025, 4, 29), dt.date(2025, 5, 6), dt.date(2025, 5, 6), dt.date(2025, 5, 13)]


def test_key_and_bound_texts_and_epoch_beyond_2038(spark):
    row = spark.createDataFrame([(dt.date(2038, 1, 20),)], "d date").select(
        key_text("d"), bound_text("d"), epoch_seconds("d")).first()
    assert row[0] == "2038-01-20 00:00:00"
    assert row[1] == "2038-01-20T00:00:00+00:00"
    assert row[2] == 2147558400


def test_parse_instant_offsets_and_junk(spark):
    texts = ["2025-05-06T00:00:00+00:00", "2025-05-06T00:00:00", "2025-05-06T02:00:00+02:00",
             "2025-05-05T19:00:00-05:00", "2025-05-06T00:00:00Z", "2025-05-06T05:30:00+0530",
             "06.05.2025 00:00:00", "", None, "2025-02-30T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_instant("t"))).collect()]
    midnight = int(dt.datetime(2025, 5, 6, tzinfo=UTC).timestamp()) * 1_000_000
    assert got[:6] == [midnight] * 6
    assert got[6:] == [None, None, None, None]
    offsets = [r[0] for r in df.select(has_offset("t")).collect()]
    assert offsets[:6] == [True, False, True, True, True, True]


def test_parse_key_date_is_strict(spark):
    keys = ["2025-05-06 00:00:00", "06.05.2025 00:00:00", "2025-02-30 00:00:00", "2025-05-06 01:00:00",
            "2025-05-06", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(parse_key_date("k")).collect()]
    assert got == [dt.date(2025, 5, 6), None, None, None, None, None]


def test_grid_counts_and_empty_calendar(spark):
    cats = spark.createDataFrame([("A", None, True, dt.date(2025, 1, 1), None),
                                  ("B", None, True, dt.date(2025, 1, 1), None)],
                                 "category string, label string, active boolean, added_on date, retired_on date")
    # Without a grace period a window is due as soon as it ends.
    days, weeks = grids.Calendar(grace_minutes=0), grids.Calendar(anchor="TUE", grace_minutes=0)
    as_of = dt.datetime(2025, 5, 14, tzinfo=UTC)
    assert grids.grid(cats, days, as_of).count() == 26
    assert grids.grid(cats, weeks, as_of).count() == 2
    early = dt.datetime(2025, 5, 12, tzinfo=UTC)
    assert grids.grid(cats, weeks, early).count() == 0
    # With the default hour of grace the last day is not yet due.
    assert grids.grid(cats, grids.DAILY, as_of).count() == 24
