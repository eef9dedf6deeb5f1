"""Approximate operators stay within their stated bounds of the exact answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from tests.conftest import data_dir, duck, files
from tidemark.plans import reach, readings, runs
from tidemark.plans.sql_common import CURRENT_READINGS, VALID_READINGS, clean_sql, tuesday_sql
from tidemark.sources.store import run_store


def _within_rank_band(values: np.ndarray, q: float, got: float) -> bool:
    lo = np.quantile(values, max(q - 0.01, 0.0))
    hi = np.quantile(values, min(q + 0.01, 1.0))
    return lo - 1e-6 <= got <= hi + 1e-6


def test_distinct_sources_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.partition_date, r.static_partition): (r.n_readings, r.approx_sources)
           for r in readings.approx_distinct_sources(spark, folder).collect()}
    exact = duck(folder).execute(f"""
        SELECT strftime(day, '%Y-%m-%d') || ' 00:00:00', cc, count(*), count(DISTINCT source)
        FROM ({CURRENT_READINGS}) GROUP BY day, cc""").fetchall()
    assert len(exact) == len(got)
    for key, cat, n, distinct in exact:
        n_got, approx = got[(key, cat)]
        assert n_got == n
        assert abs(approx - distinct) <= 0.05 * distinct


def test_lateness_quantiles_within_rank_band(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    rows = con.execute(f"""
        SELECT {clean_sql('category')} AS c, (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS delay
        FROM readings WHERE event_time IS NOT NULL
          AND {clean_sql('category')} IN (SELECT category FROM categories)""").fetchall()
    by_cat: dict[str, list[float]] = {}
    for c, d in rows:
        by_cat.setdefault(c, []).append(d)
    got = readings.approx_lateness_quantiles(spark, folder).collect()
    assert len(got) == len(by_cat)
    for r in got:
        values = np.array(by_cat[r.category])
        assert r.n_rows == len(values)
        assert _within_rank_band(values, 0.5, r.p50_delay_seconds)
        assert _within_rank_band(values, 0.99, r.p99_delay_seconds)


def test_run_duration_quantiles_within_rank_band(spark):
    folder = data_dir("sf0.01")
    rows = duck(folder).execute("""
        SELECT asset, status, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 FROM load_runs
        WHERE finished_at IS NOT NULL""").fetchall()
    groups: dict[tuple, list[float]] = {}
    for a, s, d in rows:
        groups.setdefault((a, s), []).append(d)
    got = runs.run_duration_quantiles(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        values = np.array(groups[(r.asset, r.status)])
        assert r.n_runs == len(values)
        assert _within_rank_band(values, 0.5, r.p50_seconds)
        assert _within_rank_band(values, 0.95, r.p95_seconds)


def test_weekly_reach_from_stored_summaries(spark):
    for scale in ("sf0.01", "odd"):
        folder = data_dir(scale)
        exact = duck(folder).execute(f"""
            SELECT {tuesday_sql('day')} AS wk, cc, list(source), list((epoch_us(ingested_at) - epoch_us(event_time)) / 1e6)
            FROM ({VALID_READINGS}) WHERE day >= DATE '2025-05-06' AND day < DATE '2025-08-26' GROUP BY ALL""").fetchall()
        got = {(r.partition_date[:10], r.static_partition): r for r in reach.weekly_source_reach(spark, folder).collect()}
        assert len(got) == len(exact) > 0
        for week, category, sources, delays in exact:
            r, delays = got[str(week), category], sorted(delays)
            assert r.n_rows == len(delays)
            assert abs(r.approx_sources - len(set(sources))) <= 0.05 * len(set(sources))
            for q, delay in ((0.5, r.p50_delay_seconds), (0.99, r.p99_delay_seconds)):
                low, high = (delays[math.ceil(round(rank * len(delays), 9)) - 1] for rank in (q - 0.01, q + 0.01))
                assert low - 1e-6 <= delay <= high + 1e-6


def test_new_readings_renew_only_their_days(spark):
    columns = "category string, event_time timestamp, source string, ingested_at timestamp"

    def reading(day: int, source: str, arrived: int) -> tuple:
        utc = dt.timezone.utc
        return "A", dt.datetime(2025, 5, day, 12, tzinfo=utc), source, dt.datetime(2025, 5, arrived, 13, tzinfo=utc)

    categories = spark.createDataFrame([("A",)], "category string")
    store = run_store(spark, "test")
    rows = [reading(6, "", 6), reading(7, "n1", 7), reading(13, "n1", 13)]
    reach.refresh_summaries(store, spark.createDataFrame(rows, columns), categories)
    before = files(store.path(reach.SUMMARIES))
    rows.append(reading(7, "n2", 20))
    days = reach.refresh_summaries(store, spark.createDataFrame(rows, columns), categories,
                                   since=dt.datetime(2025, 5, 20, tzinfo=dt.timezone.utc))
    assert days == [dt.date(2025, 5, 7)]
    after = files(store.path(reach.SUMMARIES))
    assert {path for path in before if path not in after} == {path for path in before if "2025-05-07" in path} != set()
    weeks = {r.partition_date[:10]: (r.n_rows, round(r.approx_sources)) for r in reach.weekly_reach(store).collect()}
    assert weeks == {"2025-05-06": (3, 3), "2025-05-13": (1, 1)}
