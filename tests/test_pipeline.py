"""End-to-end behaviour on small inline feeds: golden totals, zero-fill, restatement, quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import write_tables
from tidemark.plans import daily, feeds, layers
from tidemark.sources.readers import Inputs
from tidemark.sources.store import run_store

UTC = dt.timezone.utc
CATS = [("A", "a", True, dt.date(2025, 1, 1), None), ("B", "b", True, dt.date(2025, 1, 1), None)]


def raw(day: str, cat: str, value, length: int = 1, loaded: str | None = None, load_id: int = 1):
    d = dt.date.fromisoformat(day)
    end = d + dt.timedelta(days=length)
    at = dt.datetime.fromisoformat(loaded) if loaded else dt.datetime(end.year, end.month, end.day, 1, tzinfo=UTC)
    if at.tzinfo is None:
        at = at.replace(tzinfo=UTC)
    return (f"{day} 00:00:00", cat, f"{day}T00:00:00", f"{end.isoformat()}T00:00:00", value, at, load_id)


GOLDEN_DAILY = [raw("2025-05-06", "B", 1746489600), raw("2025-05-07", "B", 1746576000),
                raw("2025-05-08", "B", 1746662400)]
GOLDEN_WEEKLY = [raw("2025-05-06", "B", 1746489600, 7)]


def test_late_correction_restates_only_its_day_and_week(spark, scratch):
    from tidemark.plans.changes import late_restatement
    corrected = raw("2025-05-07", "B", 1746576100, loaded="2025-08-25T00:00:00", load_id=9)
    folder = write_tables(spark, scratch, categories=CATS, weekly_raw=GOLDEN_WEEKLY,
                          daily_raw=GOLDEN_DAILY + [corrected, corrected])
    got = {(r.grain, r.partition_date, r.static_partition): (r.total_value, r.record_count)
           for r in late_restatement(spark, folder).collect()}
    assert got == {("day", "2025-05-07 00:00:00", "B"): (1746576100, 1),
                   ("week", "2025-05-06 00:00:00", "B"): (6986217700, 1)}


def test_duplicate_delivery_fails_quality_gate_and_counts_as_multi(spark, scratch):
    dup = raw("2025-05-07", "B", 1746576000, loaded="2025-05-08T02:00:00", load_id=2)
    folder = write_tables(spark, scratch, categories=CATS, daily_raw=GOLDEN_DAILY + [dup],
                          weekly_raw=GOLDEN_WEEKLY)
    report = {r.partition_date: (r.n_rows, r.passed) for r in feeds.quality_gate(spark, folder).collect()}
    assert report["2025-05-07 00:00:00"] == (2, False)
    assert report["2025-05-06 00:00:00"] == (1, True)
    ready = {(r.partition_date, r.static_partition): (r.days_present, r.ready)
             for r in feeds.week_readiness(spark, folder).collect()}
    assert ready[("2025-05-06 00:00:00", "B")] == (3, False)


def test_weekly_gate_fails_negative_and_repeated_weeks(spark, scratch):
    weeks = [raw("2025-05-06", "B", 10, 7), raw("2025-05-13", "B", -1, 7),
             raw("2025-05-20", "B", 5, 7), raw("2025-05-20", "B", 6, 7, loaded="2025-05-28T03:00:00", load_id=2),
             raw("2025-05-27", "A", None, 7)]
    folder = write_tables(spark, scratch, categories=CATS, daily_raw=GOLDEN_DAILY, weekly_raw=weeks + weeks[:1])
    report = {(r.partition_date, r.static_partition): (r.n_rows, r.n_bad_value, r.passed)
              for r in feeds.weekly_quality_gate(spark, folder).collect()}
    assert report == {("2025-05-06 00:00:00", "B"): (1, 0, True), ("2025-05-13 00:00:00", "B"): (1, 1, False),
                      ("2025-05-20 00:00:00", "B"): (2, 0, False), ("2025-05-27 00:00:00", "A"): (1, 1, False)}


def test_gate_stores_only_passed_weeks(spark, scratch):
    weeks = [raw("2025-05-06", "B", 10, 7), raw("2025-05-13", "B", -1, 7), raw("2025-05-20", "A", 3, 7)]
    folder = write_tables(spark, scratch, categories=CATS, daily_raw=GOLDEN_DAILY, weekly_raw=weeks)
    store = run_store(spark, "gate")
    report = {(r.partition_date, r.static_partition): r.passed
              for r in feeds.gate_feed(store, Inputs(spark, folder), "weekly").collect()}
    assert report == {("2025-05-06 00:00:00", "B"): True, ("2025-05-13 00:00:00", "B"): False,
                      ("2025-05-20 00:00:00", "A"): True}
    stored = store.read(layers.RAW["weekly"], layers.RAW_SCHEMA).collect()
    assert sorted((r.partition_date, r.static_partition, r.value) for r in stored) == [
        ("2025-05-06 00:00:00", "B", 10), ("2025-05-20 00:00:00", "A", 3)]


def test_offset_free_and_shifted_bounds_are_accepted(spark, scratch):
    shifted = ("2025-05-09 00:00:00", " b\t", "2025-05-08T19:00:00-05:00", "2025-05-09T19:00:00-05:00", 4,
               dt.datetime(2025, 5, 10, 1, tzinfo=UTC), 3)
    # Made-up dirty rows: a key in another format, an unknown code and wrong bounds.
    bad = [("09.05.2025 00:00:00", "A", "2025-05-09T00:00:00", "2025-05-10T00:00:00", 1,
            dt.datetime(2025, 5, 10, 1, tzinfo=UTC), 3),
           ("2025-05-09 00:00:00", "Q1", "2025-05-09T00:00:00", "2025-05-10T00:00:00", 1,
            dt.datetime(2025, 5, 10, 1, tzinfo=UTC), 3),
           ("2025-05-09 00:00:00", "A", "2025-05-09T00:00:00", "2025-05-11T00:00:00", 1,
            dt.datetime(2025, 5, 10, 1, tzinfo=UTC), 3)]
    folder = write_tables(spark, scratch, categories=CATS, daily_raw=[shifted] + bad, weekly_raw=GOLDEN_WEEKLY)
    rows = daily.daily_raw_load(spark, folder).collect()
    assert [(r.partition_date, r.static_partition, r.value) for r in rows] == [("2025-05-09 00:00:00", "B", 4)]
    reasons = sorted(r.reason or "" for r in feeds.raw_feed_validation(spark, folder)
                     .where(F.col("feed") == "daily").collect())
    assert reasons == ["", "bad_bounds", "bad_key", "unknown_category"]


def test_model_refresh_rewrites_every_category_of_a_window(spark, scratch):
    # Made-up stored mart: two categories on two days.
    state = [("2025-05-06 00:00:00", c, "2025-05-06T00:00:00+00:00", "2025-05-07T00:00:00+00:00", 1,
              dt.date(2025, 5, 6), 1) for c in "AB"] + \
            [("2025-05-07 00:00:00", c, "2025-05-07T00:00:00+00:00", "2025-05-08T00:00:00+00:00", 1,
              dt.date(2025, 5, 7), 1) for c in "AB"]
    changed = [raw("2025-05-06", "A", 10, loaded="2025-08-21T00:00:00", load_id=5),
               raw("2025-05-06", "B", 20, loaded="2025-05-07T01:00:00", load_id=2),
               raw("2025-05-07", "A", 30, loaded="2025-05-08T01:00:00", load_id=3)]
    folder = write_tables(spark, scratch, categories=CATS, daily_raw=changed, daily_mart_state=state)
    got = sorted((r.partition_date[:10], r.static_partition, r.value)
                 for r in daily.daily_models_refresh(spark, folder).collect())
    # 05-06 received a late delivery for A: both categories of 05-06 are refreshed, 05-07 is not.
    assert got == [("2025-05-06", "A", 10), ("2025-05-06", "B", 20), ("2025-05-07", "A", 1), ("2025-05-07", "B", 1)]


def test_backfill_inside_weeks_rebuilds_whole_weeks(spark, scratch):
    from tidemark.plans.changes import range_backfill
    days = [raw((dt.date(2025, 5, 6) + dt.timedelta(days=i)).isoformat(), "A", 1) for i in range(14)]
    weeks = [raw("2025-05-06", "A", 100, 7), raw("2025-05-13", "A", 200, 7)]
    request = [(1, "mart_weekly_data", dt.date(2025, 5, 8), dt.date(2025, 5, 15), None,
                dt.datetime(2025, 6, 1, tzinfo=UTC), None)]
    folder = write_tables(spark, scratch, categories=CATS[:1], daily_raw=days, weekly_raw=weeks,
                          backfill_requests=request)
    got = sorted((r.grain, r.partition_date, r.total_value) for r in range_backfill(spark, folder).collect())
    assert got == [("week", "2025-05-06 00:00:00", 107), ("week", "2025-05-13 00:00:00", 207)]
