"""Runs over lasting tables: what they write, what they leave, and that a repeated run changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import  write_tables
from tidemark.plans import backfills, daily

UTC = dt.timezone.utc


def _files(root: str) -> dict[str, float]:
    """Every data file below a folder with the time it was written."""
    return {os.path.join(folder, name): os.path.getmtime(os.path.join(folder, name))
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def _delivery(day: str, category: str, value: int | None, loaded: dt.datetime, load: int, days: int = 1) -> tuple:
    start = dt.date.fromisoformat(day)
    return (f"{day} 00:00:00", category, f"{start}T00:00:00", f"{start + dt.timedelta(days=days)}T00:00:00", value,
            loaded, load)


def test_models_refresh_keeps_stored_keys_without_a_delivery(spark, scratch):
    late = dt.datetime(2025, 8, 21, tzinfo=UTC)
    row = ("2025-08-05 00:00:00", "B", "2025-08-05T00:00:00+00:00", "2025-08-06T00:00:00+00:00", 3, dt.date(2025, 8, 5), 1)
    folder = write_tables(spark, scratch, categories=[(c, None, True, dt.date(2025, 1, 1), None) for c in "AB"],
                          daily_raw=[_delivery("2025-08-05", "A", 5, late, 9)], daily_mart_state=[row])
    got = {(r.static_partition, r.value) for r in daily.daily_models_refresh(spark, folder).collect()}
    assert got == {("A", 5), ("B", 3)}


def test_progress_counts_only_attempts_since_the_request(spark, scratch):
    def at(hour: int) -> dt.datetime:
        return dt.datetime(2025, 6, 1, hour, tzinfo=UTC)

    def run(i: int, day: int, status: str, hour: int) -> tuple:
        return (i, "mart_daily_data", f"2025-05-0{day} 00:00:00", "A", status, 1, at(hour), at(hour), None, None)

    folder = write_tables(
        spark, scratch, categories=[("A", None, True, dt.date(2025, 1, 1), None)],
        load_runs=[run(1, 1, "SUCCESS", 1), run(2, 1, "FAILURE", 5), run(3, 2, "SUCCESS", 3), run(4, 3, "STARTED", 5)],
        # Two overlapping requests at different times, and a reversed one.
        backfill_requests=[(i, "mart_daily_data", dt.date(2025, 5, a), dt.date(2025, 5, b), None, at(hour), None)
                           for i, a, b, hour in ((1, 1, 5, 2), (2, 1, 3, 4), (3, 5, 1, 1))])
    got = {r[0]: tuple(r[2:]) for r in backfills.backfill_progress(spark, folder).collect()}
    assert got == {1: (4, 1, 1, 1, 1), 2: (2, 0, 1, 0, 1), 3: (0, 0, 0, 0, 0)}
