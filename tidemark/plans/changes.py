"""Change-driven jobs: backfill planning, range backfill and late-data restatement.

They rebuild only what a request or a late delivery affects.  Weekly ranges
widen to whole Tuesday weeks, because a week summed over part of its days
would overwrite a full week's total with a partial one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import bound_text, instant, key_text, week_start
from tidemark.functions.text import clean_code
from tidemark.operators import grids, validation
from tidemark.plans import layers
from tidemark.plans.layers import DAILY, WEEKLY
from tidemark.plans.weekly import run_full_chain
from tidemark.plans.sql_common import (
    CURRENT_DAILY, WEEKLY_MART, clean_sql, key_text_sql, tuesday_sql, valid_raw_sql,
)
from tidemark.sources.readers import Inputs
from tidemark.sources.store import TableStore, run_store

UTC = _dt.timezone.utc
# Requests for every category are joined with the categories in so many groups.
CATEGORY_GROUPS = 32


def _grain(asset: Column) -> Column:
    return F.when(asset.contains("weekly"), F.lit("week")).otherwise(F.lit("day"))


def expand_requests(requests: DataFrame, categories: DataFrame,
                    as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Each backfill request expanded into the (grain, window_date, category) partitions it covers.

    Reversed ranges are ignored.  Daily assets cover the days of [start, end)
    that are due at ``as_of`` in the daily calendar; weekly assets cover every due
    Tuesday week of the weekly calendar that overlaps the range.  A NULL category list means all
    categories; listed codes are cleaned and unknown ones dropped.
    """
    listed = F.array_distinct(F.transform(F.col("categories"), lambda c: clean_code(c)))
    reqs = requests.where(F.col("range_end") > F.col("range_start")).select(
        "request_id", "asset", _grain(F.col("asset")).alias("grain"), "range_start", "range_end", listed.alias("listed"))
    # Before the first window is due, the last one lies before the first, and nothing is covered.
    (first_day, last_day), (first_week, last_week) = (
        (c.first_window(), c.last_window(as_of)) for c in (grids.DAILY, grids.WEEKLY))
    day_lo = F.greatest(F.col("range_start"), F.lit(first_day))
    day_hi = F.least(F.date_sub("range_end", 1), F.lit(last_day))
    week_lo = F.greatest(week_start("range_start", "TUE"), F.lit(first_week))
    week_hi = F.least(week_start(F.date_sub("range_end", 1), "TUE"), F.lit(last_week))
    lo = F.when(F.col("grain") == "day", day_lo).otherwise(week_lo)
    hi = F.when(F.col("grain") == "day", day_hi).otherwise(week_hi)
    step = F.when(F.col("grain") == "day", F.expr("INTERVAL 1 DAYS")).otherwise(F.expr("INTERVAL 7 DAYS"))
    spans = reqs.withColumn("lo", lo).withColumn("hi", hi).where(F.col("lo") <= F.col("hi"))
    days = spans.select("request_id", "asset", "grain", "listed",
                        F.explode(F.sequence("lo", "hi", step)).alias("window_date"))
    out = ["request_id", "asset", "grain", "window_date", "category"]
    codes = categories.select("category").where(F.col("category").isNotNull())
    named = days.select("*", F.explode("listed").alias("category")).join(codes, "category", "left_semi").select(*out)
    # A window meets each group of categories once, so the work is spread over all groups.
    group = F.pmod(F.xxhash64("category"), F.lit(CATEGORY_GROUPS)).alias("group")
    every = days.where(F.col("listed").isNull()).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(CATEGORY_GROUPS - 1).cast("long"))).alias("group"))
    return named.unionByName(every.join(codes.select("category", group), "group").select(*out))


def backfill_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct asset partitions to rebuild, with the first request and the number of requests needing each."""
    inputs = Inputs(spark, folder)
    covered = expand_requests(inputs.backfill_requests, inputs.categories)
    return covered.groupBy("asset", key_text("window_date").alias("partition_date"),
                           F.col("category").alias("static_partition")).agg(
        F.min("request_id").alias("request_id"), F.count(F.lit(1)).alias("n_requests"))


def rebuild(store: TableStore, inputs: Inputs, keys: DataFrame,
            as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the chain for ``keys`` (``grain, window_date, category``) and return their export rows.

    Raw, staging, mart and export tables are each written once, for the
    windows the keys need: their days, and all seven days of their weeks.
    What the store holds of other keys stays as it is.
    """
    day_keys = keys.where(F.col("grain") == "day").select("window_date", "category")
    week_keys = keys.where(F.col("grain") == "week").select("window_date", "category")
    week_days = week_keys.select(
        F.explode(F.sequence("window_date", F.date_add("window_date", 6))).alias("window_date"), "category")
    daily_needed = day_keys.unionByName(week_days).distinct()
    for grain, feed, needed in ((DAILY, inputs.daily_raw, daily_needed), (WEEKLY, inputs.weekly_raw, week_keys)):
        days = layers.LENGTH_DAYS[grain]
        tagged = validation.validate_raw(feed, inputs.categories, days)
        store.upsert(layers.QUARANTINE[grain], layers.quarantine_layout(tagged, grain), layers.QUARANTINE_SCHEMA,
                     key=layers.QUARANTINE_KEY)
        current = validation.latest_per_key(
            tagged.where(F.col("reason").isNull()).join(needed, ["window_date", "category"], "left_semi"),
            ["window_date", "category"], ["loaded_at", "load_id"], ["value"])
        store.replace_keys(layers.RAW[grain], needed.withColumnRenamed("category", "static_partition"),
                           layers.raw_rows(current, grain), layers.RAW_SCHEMA, key=["static_partition"])
        layers.refresh_windows(store, layers.read_raw(store, grain), layers.STAGING[grain], store.windows_of(needed))
    layers.refresh_windows(store, store.read(layers.STAGING[DAILY], layers.LAYER_SCHEMA), layers.MART[DAILY],
                           store.windows_of(daily_needed))
    layers.refresh_weekly_mart(store, weeks=store.windows_of(week_keys))
    out = []
    for grain, k in ((DAILY, day_keys), (WEEKLY, week_keys)):
        grid = layers.default_grid(inputs.categories, grain, as_of).join(
            k.withColumnRenamed("category", "static_partition"), ["window_date", "static_partition"], "left_semi")
        layers.export(store, grid, grain)
        out.append(layers.read_export(store, grain).select(
            F.lit("day" if grain == DAILY else "week").alias("grain"), "partition_date", "static_partition",
            "total_value", "record_count"))
    return out[0].unionByName(out[1])


def range_backfill(spark: SparkSession, folder: str, store: str | None = None,
                   as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every requested range at both grains and return the rebuilt export rows.

    Copies of a request (equal but for id and time) count once; the result per
    key equals a full build.
    """
    inputs = Inputs(spark, folder)
    store = run_store(spark, "range_backfill", store)
    covered = expand_requests(inputs.backfill_requests, inputs.categories, as_of)
    keys = covered.select("grain", "window_date", "category").distinct()
    return rebuild(store, inputs, keys, as_of)


def late_restatement(spark: SparkSession, folder: str,
                     loaded_after: _dt.datetime = _dt.datetime(2025, 8, 20, tzinfo=UTC),
                     store: str | None = None, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Restate only the daily and weekly exports that deliveries loaded after ``loaded_after`` affect.

    Without ``store``, the path of a lasting store that already holds them, the
    chain is first built from the deliveries loaded up to ``loaded_after``.
    The later deliveries are then loaded as corrections: their days, their
    weeks and the Tuesday weeks of their days are recomputed and re-exported;
    no other window is rewritten.
    """
    inputs = Inputs(spark, folder)
    tables = run_store(spark, "late_restatement", store)
    cut = instant(loaded_after)
    if store is None:
        early = Inputs(spark, folder)
        early.daily_raw = inputs.daily_raw.where(F.col("loaded_at") <= cut)
        early.weekly_raw = inputs.weekly_raw.where(F.col("loaded_at") <= cut)
        run_full_chain(tables, early)
    late = F.col("loaded_at") > cut
    return restate(tables, inputs.categories, inputs.daily_raw.where(late), inputs.weekly_raw.where(late), as_of)


def restate(store: TableStore, categories: DataFrame, daily_feed: DataFrame, weekly_feed: DataFrame,
            as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Load new deliveries of both feeds into a store, which may be empty, and recompute what they affect.

    Returns the re-exported rows of the affected keys.
    """
    changed = []
    for grain, feed in ((DAILY, daily_feed), (WEEKLY, weekly_feed)):
        layers.load_raw(store, feed, categories, grain)
        valid = validation.valid_raw(feed, categories, layers.LENGTH_DAYS[grain]).select(
            "window_date", "category").distinct()
        # The changed keys are few; they are computed once and reused by every step below.
        changed.append(valid.persist())
    days, weeks = changed
    day_windows = TableStore.windows_of(days)
    week_windows = TableStore.windows_of(weeks)
    exported = store.read_or_empty(layers.EXPORT[WEEKLY], layers.EXPORT_SCHEMA)
    weekly_grid = layers.default_grid(categories, WEEKLY, as_of).select("window_date", "static_partition").union(
        exported.select("window_date", "static_partition")).withColumnRenamed("static_partition", "category")
    # Weeks of changed days must be in the calendar or exported before; a changed weekly key is restated as delivered.
    of_days = days.select(week_start("window_date", "TUE").alias("window_date"), "category").join(
        weekly_grid, ["window_date", "category"], "left_semi")
    # Written down, as the exports that it was read from are about to change.
    week_keys = weeks.unionByName(of_days).distinct().withColumnRenamed("category", "static_partition").checkpoint()
    affected_weeks = TableStore.windows_of(week_keys)
    layers.refresh_windows(store, layers.read_raw(store, DAILY), layers.STAGING[DAILY], day_windows)
    layers.refresh_windows(store, store.read(layers.STAGING[DAILY], layers.LAYER_SCHEMA), layers.MART[DAILY],
                           day_windows)
    layers.refresh_windows(store, layers.read_raw(store, WEEKLY), layers.STAGING[WEEKLY], week_windows)
    layers.refresh_weekly_mart(store, weeks=affected_weeks)
    daily_grid = layers.default_grid(categories, DAILY, as_of).join(
        days.withColumnRenamed("category", "static_partition"), ["window_date", "static_partition"], "left_semi")
    weekly_keys = week_keys.select(
        key_text("window_date").alias("partition_date"), "static_partition", bound_text("window_date").alias("start_time"),
        bound_text(F.date_add("window_date", 7)).alias("end_time"), "window_date")
    layers.export(store, daily_grid, DAILY)
    layers.export(store, weekly_keys, WEEKLY)
    out_d = layers.read_export(store, DAILY).join(
        daily_grid.select("partition_date", "static_partition"), ["partition_date", "static_partition"], "left_semi")
    out_w = layers.read_export(store, WEEKLY).join(
        weekly_keys.select("partition_date", "static_partition"), ["partition_date", "static_partition"], "left_semi")
    return out_d.select(F.lit("day").alias("grain"), "partition_date", "static_partition", "total_value",
                        "record_count").unionByName(
        out_w.select(F.lit("week").alias("grain"), "partition_date", "static_partition", "total_value", "record_count"))


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
_EXPANDED = f"""
WITH req AS (SELECT request_id, asset, CASE WHEN asset LIKE '%weekly%' THEN 'week' ELSE 'day' END AS grain,
                    range_start, range_end, categories FROM backfill_requests WHERE range_end >= range_start),
rc AS (SELECT r.*, k.category AS c FROM req r JOIN categories k
         ON r.categories IS NULL OR list_contains(list_transform(r.categories, lambda x: {clean_sql('x')}), k.category)),
cal AS (SELECT 'day' AS grain, CAST(g AS DATE) AS d FROM generate_series(DATE '2025-05-01', DATE '2025-08-31', INTERVAL 1 DAY) s(g)
        UNION ALL SELECT 'week', CAST(g AS DATE) FROM generate_series(DATE '2025-05-06', DATE '2025-08-19', INTERVAL 7 DAY) s(g)),
cov AS (SELECT rc.request_id, rc.asset, rc.grain, cal.d, rc.c FROM rc JOIN cal ON cal.grain = rc.grain
        AND ((rc.grain = 'day' AND cal.d >= rc.range_start AND cal.d < rc.range_end)
          OR (rc.grain = 'week' AND cal.d < rc.range_end AND cal.d + 7 > rc.range_start AND rc.range_start < rc.range_end)))
"""

BACKFILL_PLAN_SQL = _EXPANDED + f"""
SELECT asset, {key_text_sql('d')} AS partition_date, c AS static_partition, min(request_id) AS request_id,
       count(*) AS n_requests FROM cov GROUP BY asset, d, c
"""

_EXPORT_TOTALS = f"""
d_tot AS (SELECT 'day' AS grain, d, c, CAST(coalesce(value, 0) AS BIGINT) AS total_value, CAST(1 AS BIGINT) AS n
          FROM ({CURRENT_DAILY})),
w_tot AS (SELECT 'week' AS grain, d, c, CAST(coalesce(weekly_value + daily_sum, 0) AS BIGINT), CAST(1 AS BIGINT)
          FROM ({WEEKLY_MART})),
tot AS (SELECT * FROM d_tot UNION ALL SELECT * FROM w_tot)
"""

RANGE_BACKFILL_SQL = _EXPANDED + "," + _EXPORT_TOTALS + f"""
SELECT k.grain, {key_text_sql('k.d')} AS partition_date, k.c AS static_partition,
       coalesce(t.total_value, 0) AS total_value, coalesce(t.n, 0) AS record_count
FROM (SELECT DISTINCT grain, d, c FROM cov) k LEFT JOIN tot t ON t.grain = k.grain AND t.d = k.d AND t.c = k.c
"""

RESTATED_SQL = f"""
WITH cd AS (SELECT DISTINCT d, c FROM ({valid_raw_sql('daily_raw', 1)}) WHERE {{changed}}),
cw AS (SELECT DISTINCT d, c FROM ({valid_raw_sql('weekly_raw', 7)}) WHERE {{changed}}),
keys AS (SELECT 'day' AS grain, d, c FROM cd
         UNION SELECT 'week', d, c FROM cw
         UNION SELECT 'week', {tuesday_sql('d')}, c FROM cd
           WHERE {tuesday_sql('d')} BETWEEN DATE '2025-05-06' AND DATE '2025-08-19'),
{_EXPORT_TOTALS}
SELECT k.grain, {key_text_sql('k.d')} AS partition_date, k.c AS static_partition,
       coalesce(t.total_value, 0) AS total_value, coalesce(t.n, 0) AS record_count
FROM keys k LEFT JOIN tot t ON t.grain = k.grain AND t.d = k.d AND t.c = k.c
WHERE k.grain = 'week' OR k.d BETWEEN DATE '2025-05-01' AND DATE '2025-08-31'
"""

LATE_RESTATEMENT_SQL = RESTATED_SQL.replace("{changed}", "loaded_at > TIMESTAMPTZ '2025-08-20 00:00:00+00'")
STREAMING_RESTATEMENT_SQL = RESTATED_SQL.replace("{changed}", "TRUE")
