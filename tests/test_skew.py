"""A hot key: one reading id carrying a third of all rows, checked against a brute-force answer.

The de-duplication and the daily sums must stay exact when one group is
huge, and both must combine on the map side so the hot group reaches the
shuffle as one partial row per task, not as all of its copies.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd

from tests.conftest import write_tables
from tests.test_plans import plan_text
from tidemark.operators import ingest, validation
from tidemark.plans import readings
from tidemark.sources.readers import Inputs

UTC = dt.timezone.utc
CATS = [("A", "a", True, dt.date(2025, 1, 1), None), ("B", "b", True, dt.date(2025, 1, 1), None)]
HOT_ID = 7


def _readings() -> list[tuple]:
    # Made-up readings: 198 ordinary ones, two odd ones, then 100 resends of one id.
    rows = []
    for i in range(198):
        at = dt.datetime(2025, 5, 1 + i % 10, i % 24, tzinfo=UTC)
        cat = " b\t" if i % 17 == 0 else ("A" if i % 2 else "B")
        rows.append((1000 + i, cat, at, i, "daily", f"n{i % 3}", at + dt.timedelta(hours=2), None))
    rows.append((1200, None, dt.datetime(2025, 5, 2, tzinfo=UTC), 5, "daily", "n0",
                 dt.datetime(2025, 5, 2, 3, tzinfo=UTC), None))
    rows.append((1201, "A", dt.datetime(2025, 9, 2, tzinfo=UTC), 5, "daily", "n0",
                 dt.datetime(2025, 9, 2, 3, tzinfo=UTC), None))
    event = dt.datetime(2025, 5, 5, 12, tzinfo=UTC)
    for k in range(97):
        rows.append((HOT_ID, "B", event, k, "daily", f"n{k % 5}", event + dt.timedelta(minutes=k), "resend"))
    last = event + dt.timedelta(hours=3)
    rows += [(HOT_ID, "B", event, 50, "daily", "n9", last, None), (HOT_ID, "B", event, 50, "daily", "n9", last, None),
             (HOT_ID, "B", event, None, "daily", "n8", last, None)]
    return rows


def _brute_latest(rows: list[tuple]) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["reading_id", "category", "event_time", "amount", "feed", "source",
                                     "ingested_at", "note"])
    df["n_rows"] = df.groupby("reading_id")["reading_id"].transform("size")
    ordered = df.sort_values(["reading_id", "ingested_at", "amount"], ascending=[True, False, False],
                             na_position="last")
    return ordered.groupby("reading_id", as_index=False).first()


def test_hot_reading_id_keeps_exact_latest_version(spark, scratch):
    rows = _readings()
    assert sum(r[0] == HOT_ID for r in rows) * 3 >= len(rows)
    folder = write_tables(spark, scratch, categories=CATS, readings=rows)
    got = {r.reading_id: (r.amount, r.source, r.n_rows)
           for r in readings.readings_latest_version(spark, folder).collect()}
    want = {int(r.reading_id): (None if pd.isna(r.amount) else int(r.amount), r.source, int(r.n_rows))
            for r in _brute_latest(rows).itertuples()}
    assert got == want
    assert got[HOT_ID] == (50, "n9", 100)


def test_hot_day_sums_match_brute_force(spark, scratch):
    rows = _readings()
    folder = write_tables(spark, scratch, categories=CATS, readings=rows)
    latest = _brute_latest(rows)
    latest["cat"] = latest["category"].str.strip().str.upper()
    ok = latest[latest["cat"].isin(["A", "B"]) & (latest["event_time"] < pd.Timestamp("2025-09-01", tz="UTC"))
                & (latest["feed"] == "daily")]
    ok = ok.assign(day=ok["event_time"].dt.strftime("%Y-%m-%d 00:00:00"))
    want = {(d, c): int(v) for (d, c), v in ok.groupby(["day", "cat"])["amount"].sum().items()}
    got = {(r.partition_date, r.static_partition): r.value
           for r in readings.readings_ingest_daily(spark, folder).collect()}
    assert got == want


def test_hot_groups_combine_before_the_shuffle(spark, scratch):
    folder = write_tables(spark, scratch, categories=CATS, readings=_readings())
    inputs = Inputs(spark, folder)
    text = plan_text(ingest.ingest_daily(validation.current_readings(inputs.readings, inputs.categories, "daily")))
    assert "partial_max" in text and "partial_count" in text
    assert "partial_sum" in text


def test_distinct_sources_keep_no_room_for_sources_not_seen(spark, scratch):
    rows = _readings()
    # A made-up reading without a name for its sender, which counts as a sender too.
    at = dt.datetime(2025, 5, 1, 1, tzinfo=UTC)
    rows.append((1300, "A", at, 5, "daily", "", at, None))
    found = readings.approx_distinct_sources(spark, write_tables(spark, scratch, categories=CATS, readings=rows))
    # Aggregates with buffers of fixed size hold one whole sketch for every day and category at once.
    text = plan_text(found)
    assert "ObjectHashAggregate" in text and "partial_hll_sketch_agg" in text
    latest = _brute_latest(rows)
    latest["cat"] = latest["category"].str.strip().str.upper()
    ok = latest[latest["cat"].isin(["A", "B"]) & (latest["event_time"] < pd.Timestamp("2025-09-01", tz="UTC"))]
    ok = ok.assign(day=ok["event_time"].dt.strftime("%Y-%m-%d 00:00:00"))
    want = {key: (len(s), float(s.nunique())) for key, s in ok.groupby(["day", "cat"])["source"]}
    assert {(r.partition_date, r.static_partition): (r.n_readings, r.approx_sources) for r in found.collect()} == want
