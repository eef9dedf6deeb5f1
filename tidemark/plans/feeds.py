"""Jobs that inspect the raw feeds and the stored mart: validity, coverage, conflicts, readiness."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import bound_text, instant, instant_micros, key_text, week_start
from tidemark.functions.text import clean_code
from tidemark.operators import grids, spans, status, validation
from tidemark.operators.dims import category_codes
from tidemark.plans import layers
from tidemark.plans.sql_common import (
    CURRENT_DAILY, CURRENT_READINGS, CURRENT_WEEKLY, DAILY_GRID, WEEKLY_GRID, bound_text_sql, clean_sql,
    key_text_sql, tagged_raw_sql, tuesday_sql, valid_raw_sql,
)
from tidemark.sources.readers import Inputs
from tidemark.sources.store import TableStore, run_store

D, W = validation.DAILY_DAYS, validation.WEEKLY_DAYS
UTC = _dt.timezone.utc
FIRST_DAY, LAST_DAY = _dt.date(2025, 5, 1), _dt.date(2025, 8, 31)


def _valid(inputs: Inputs, grain: str = "daily") -> DataFrame:
    raw = inputs.daily_raw if grain == "daily" else inputs.weekly_raw
    return validation.valid_raw(raw, inputs.categories, D if grain == "daily" else W)


def _current(inputs: Inputs, grain: str = "daily") -> DataFrame:
    raw = inputs.daily_raw if grain == "daily" else inputs.weekly_raw
    return validation.current_raw(raw, inputs.categories, D if grain == "daily" else W)


def raw_feed_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivery of both raw feeds with its first failing check, or NULL when valid.

    Rejected rows are also written to a quarantine table with their reason.
    """
    inputs = Inputs(spark, folder)
    daily = validation.validate_raw(inputs.daily_raw, inputs.categories, D)
    weekly = validation.validate_raw(inputs.weekly_raw, inputs.categories, W)
    store = run_store(spark, "raw_feed_validation")
    store.build("raw_quarantine", layers.quarantine_layout(daily, "daily").unionByName(
        layers.quarantine_layout(weekly, "weekly")))
    tagged = daily.withColumn("feed", F.lit("daily")).unionByName(weekly.withColumn("feed", F.lit("weekly")))
    return tagged.select("feed", "load_id", "partition_date", "static_partition", "loaded_at", "reason")


def unknown_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Category texts of the feeds and facts that need cleaning or are rejected, with row counts.

    Texts are counted first (partial aggregation shrinks the largest table to
    its distinct texts), then checked against the declared list.
    """
    inputs = Inputs(spark, folder)
    texts = (inputs.readings.select(F.lit("readings").alias("source_table"), F.col("category").alias("raw_category"))
             .unionByName(inputs.daily_raw.select(F.lit("daily_raw").alias("source_table"),
                                                  F.col("static_partition").alias("raw_category")))
             .unionByName(inputs.weekly_raw.select(F.lit("weekly_raw").alias("source_table"),
                                                   F.col("static_partition").alias("raw_category"))))
    counted = texts.groupBy("source_table", "raw_category").agg(F.count(F.lit(1)).alias("n_rows"))
    codes = category_codes(inputs.categories).select(F.col("category").alias("cleaned"), F.lit(True).alias("_known"))
    checked = counted.withColumn("cleaned", clean_code("raw_category")).join(codes, "cleaned", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    state = (F.when(F.col("cleaned").isNull() | (F.col("cleaned") == ""), F.lit("null"))
             .when(~known, F.lit("unknown")).otherwise(F.lit("cleaned")))
    flagged = checked.where(F.col("raw_category").isNull() | (F.col("raw_category") != F.col("cleaned")) | ~known)
    return flagged.select("source_table", "raw_category", "cleaned", state.alias("status"), "n_rows")


def partition_coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: daily windows due, delivered, missing, delivered more than once, and restated."""
    inputs = Inputs(spark, folder)
    return status.coverage_summary(_valid(inputs), inputs.categories, FIRST_DAY, LAST_DAY)


def conflicting_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily partitions delivered with differing values, with first and current values."""
    return status.conflicting_deliveries(_valid(Inputs(spark, folder)))


def restatement_log(spark: SparkSession, folder: str) -> DataFrame:
    """Daily partitions whose current value differs from the first delivery: the change and when."""
    return status.restatement_log(_valid(Inputs(spark, folder)))


def orphan_mart_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily mart partitions with no valid raw delivery, which an upsert would keep forever."""
    inputs = Inputs(spark, folder)
    return status.orphan_keys(inputs.daily_mart_state, _valid(inputs))


def unique_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily mart partitions held by more than one row."""
    return status.duplicate_keys(Inputs(spark, folder).daily_mart_state)


def weekly_daily_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each current Tuesday weekly delivery against the sum of its seven current daily values."""
    inputs = Inputs(spark, folder)
    return status.weekly_daily_reconciliation(_current(inputs, "weekly"), _current(inputs))


def daily_value_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Current daily values more than five median absolute deviations from their category's median."""
    return status.value_anomalies(_current(Inputs(spark, folder)))


def missing_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Due partitions with no valid delivery, at both grains (day and week)."""
    inputs = Inputs(spark, folder)
    daily = status.missing_keys(layers.default_grid(inputs.categories, "daily"), _valid(inputs))
    weekly = status.missing_keys(layers.default_grid(inputs.categories, "weekly"), _valid(inputs, "weekly"))
    return daily.select(F.lit("day").alias("grain"), *status.KEY).unionByName(
        weekly.select(F.lit("week").alias("grain"), *status.KEY))


def outage_spans(spark: SparkSession, folder: str, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Feed outages per category: unbroken runs of due windows without a delivery, at both grains."""
    inputs = Inputs(spark, folder)
    day, week = (spans.missing_spans(_valid(inputs, grain), inputs.categories, layers.CALENDAR[grain], as_of).select(
        F.lit(name).alias("grain"), F.col("category").alias("static_partition"),
        key_text("first_day").alias("first_missing"), key_text("last_day").alias("last_missing"), "n_windows", "is_open")
        for grain, name in (("daily", "day"), ("weekly", "week")))
    return day.unionByName(week)


def week_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Per weekly grid key: days present, whether the weekly delivery exists, and readiness."""
    inputs = Inputs(spark, folder)
    return status.week_readiness(layers.default_grid(inputs.categories, "weekly"), _current(inputs),
                                 _valid(inputs, "weekly"))


def _quality_gate(spark: SparkSession, folder: str, grain: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return gate_feed(run_store(spark, f"{grain}_quality_gate"), inputs, grain)


def gate_feed(store: TableStore, inputs: Inputs, grain: str) -> DataFrame:
    """Gate one feed into ``store``: the report of every key and the current rows of passed keys."""
    raw = inputs.daily_raw if grain == "daily" else inputs.weekly_raw
    days = D if grain == "daily" else W
    tagged = validation.validate_raw(raw, inputs.categories, days).where(F.col("reason").isNull())
    if grain == "weekly":
        tagged = tagged.where(week_start("window_date", "TUE") == F.col("window_date"))
    report = status.quality_report(tagged)
    store.build(f"{grain}_quality_report", report)
    report = store.read(f"{grain}_quality_report", report.schema)
    current = layers.raw_rows(_current(inputs, grain), grain)
    store.build(layers.RAW[grain], status.gate(current, report, ["window_date", "static_partition"]))
    return report.select("partition_date", "static_partition", "n_rows", "n_bad_value", "passed")


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check each daily partition's valid deliveries; only clean partitions flow downstream.

    Writes the report of every key and the current rows of passed keys, and
    returns the report.
    """
    return _quality_gate(spark, folder, "daily")


def weekly_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The same checks over each Tuesday weekly partition: a value present and not negative,
    one distinct valid delivery per key.  Only passed weeks reach the stored weekly raw layer."""
    return _quality_gate(spark, folder, "weekly")


def source_freshness(spark: SparkSession, folder: str,
                     as_of: _dt.datetime = _dt.datetime(2025, 9, 1, 1, 0, tzinfo=UTC),
                     max_lag_seconds: int = 26 * 3600) -> DataFrame:
    """Per category: latest loaded daily window end, its lag at ``as_of``, stale past ``max_lag_seconds``."""
    inputs = Inputs(spark, folder)
    return status.freshness(_valid(inputs), inputs.categories, instant_micros(as_of), max_lag_seconds)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored daily mart against the current raw layer per key: counts, totals and agreement."""
    inputs = Inputs(spark, folder)
    right = validation.to_raw_layer(_current(inputs), D)
    return status.reconcile(inputs.daily_mart_state, right)


def export_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly grid keys with no valid weekly delivery: exported with total 0 and count 0."""
    inputs = Inputs(spark, folder)
    empty = status.missing_keys(layers.default_grid(inputs.categories, "weekly"), _valid(inputs, "weekly"))
    return empty.select(
        *status.KEY, bound_text("window_date").alias("export_time"),
        F.lit(0).cast("long").alias("total_value"), F.lit(0).cast("long").alias("record_count"))


def export_null_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly grid keys whose export loses the weekly value: the week has no daily value."""
    inputs = Inputs(spark, folder)
    grid = layers.default_grid(inputs.categories, "weekly").select("window_date", "static_partition")
    weekly = _current(inputs, "weekly").withColumnRenamed("category", "static_partition").join(
        grid, ["window_date", "static_partition"], "left_semi")
    days = _current(inputs).where(F.col("value").isNotNull()).select(
        F.col("category").alias("static_partition"), week_start("window_date", "TUE").alias("window_date")
    ).distinct()
    lost = weekly.join(days, ["window_date", "static_partition"], "left_anti")
    return lost.select(
        key_text("window_date").alias("partition_date"), "static_partition", F.col("value").alias("weekly_value"),
        F.lit(0).cast("long").alias("total_value"), F.lit(1).cast("long").alias("record_count"))


def partition_lineage(spark: SparkSession, folder: str,
                      changed_after: _dt.datetime = _dt.datetime(2025, 8, 1, tzinfo=UTC)) -> DataFrame:
    """Each daily partition changed after ``changed_after`` mapped to the weekly partition it feeds."""
    inputs = Inputs(spark, folder)
    changed = _valid(inputs).where(F.col("loaded_at") > instant(changed_after)).select(
        "window_date", "category").distinct()
    weeks = layers.default_grid(inputs.categories, "weekly").select(
        F.col("window_date").alias("week"), F.col("static_partition").alias("category"),
        F.col("partition_date").alias("week_partition_date"))
    mapped = changed.withColumn("week", week_start("window_date", "TUE")).join(weeks, ["week", "category"])
    return mapped.select(key_text("window_date").alias("partition_date"),
                         F.col("category").alias("static_partition"), "week_partition_date")


def category_lifecycle_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Current deliveries and readings of a category dated before it was added or after it retired.

    Such rows are valid codes, so they pass validation and reach the marts; this
    report lists them per source, category and side, with their day range, so a
    data team can decide whether the category list or the feed is wrong.
    """
    inputs = Inputs(spark, folder)
    cats = inputs.categories
    daily = _current(inputs)
    weekly = _current(inputs, "weekly")
    readings = validation.current_readings(inputs.readings, cats).select(
        F.col("event_day").alias("window_date"), "category")
    return status.lifecycle_violations(daily, cats, "daily_raw").unionByName(
        status.lifecycle_violations(weekly, cats, "weekly_raw")).unionByName(
        status.lifecycle_violations(readings, cats, "readings"))


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
RAW_FEED_VALIDATION_SQL = f"""
SELECT 'daily' AS feed, load_id, partition_date, static_partition, loaded_at, reason FROM ({tagged_raw_sql('daily_raw', 1)})
UNION ALL
SELECT 'weekly', load_id, partition_date, static_partition, loaded_at, reason FROM ({tagged_raw_sql('weekly_raw', 7)})
"""

UNKNOWN_CATEGORIES_SQL = f"""
WITH t AS (SELECT 'readings' AS source_table, category AS raw_category FROM readings
           UNION ALL SELECT 'daily_raw', static_partition FROM daily_raw
           UNION ALL SELECT 'weekly_raw', static_partition FROM weekly_raw),
c AS (SELECT source_table, raw_category, {clean_sql('raw_category')} AS cleaned, count(*) AS n_rows FROM t GROUP BY ALL)
SELECT source_table, raw_category, cleaned,
  CASE WHEN cleaned IS NULL OR cleaned = '' THEN 'null'
       WHEN cleaned NOT IN (SELECT category FROM categories WHERE category IS NOT NULL) THEN 'unknown'
       ELSE 'cleaned' END AS status, n_rows
FROM c WHERE raw_category IS NULL OR raw_category <> cleaned
   OR coalesce(cleaned NOT IN (SELECT category FROM categories WHERE category IS NOT NULL), TRUE)
"""

_VALID_DAILY = valid_raw_sql("daily_raw", 1)

PARTITION_COVERAGE_SUMMARY_SQL = f"""
WITH pd AS (SELECT c, d, count(*) AS n, count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS nv
            FROM ({_VALID_DAILY}) WHERE d BETWEEN DATE '2025-05-01' AND DATE '2025-08-31' GROUP BY ALL)
SELECT k.category, CAST(123 AS BIGINT) AS expected, CAST(count(pd.d) AS BIGINT) AS delivered,
       CAST(123 - count(pd.d) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE pd.n >= 2) AS BIGINT) AS multi,
       CAST(count(*) FILTER (WHERE pd.nv >= 2) AS BIGINT) AS restated
FROM categories k LEFT JOIN pd ON pd.c = k.category GROUP BY k.category
"""

# First and current delivery per key; deliveries tied on (loaded_at, load_id) order by value, NULL lowest.
_ORDERED = f"""
SELECT d, c, count(*) AS n_deliveries, count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS n_values,
       any_value(fv) AS first_value, any_value(cv) AS current_value,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS current_loaded_at
FROM (SELECT *,
        first_value(value) OVER (PARTITION BY d, c ORDER BY loaded_at, load_id, value NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS fv,
        first_value(value) OVER (PARTITION BY d, c ORDER BY loaded_at DESC, load_id DESC, value DESC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cv
      FROM ({_VALID_DAILY}))
GROUP BY d, c
"""

CONFLICTING_DELIVERIES_SQL = f"""
SELECT {key_text_sql('d')} AS partition_date, c AS static_partition, n_deliveries, n_values, first_value, current_value
FROM ({_ORDERED}) WHERE n_values >= 2
"""

RESTATEMENT_LOG_SQL = f"""
SELECT {key_text_sql('d')} AS partition_date, c AS static_partition, first_value, current_value,
       first_loaded_at, current_loaded_at, current_value - first_value AS delta
FROM ({_ORDERED}) WHERE first_value IS DISTINCT FROM current_value
"""

ORPHAN_MART_KEYS_SQL = f"""
SELECT partition_date, static_partition, count(*) AS n_rows, max(_version) AS max_version
FROM daily_mart_state m
WHERE NOT EXISTS (SELECT 1 FROM ({_VALID_DAILY}) v
                  WHERE {key_text_sql('v.d')} = m.partition_date AND v.c = m.static_partition)
GROUP BY ALL
"""

UNIQUE_KEY_CHECK_SQL = """
SELECT partition_date, static_partition, count(*) AS n_rows, max(_version) AS max_version
FROM daily_mart_state GROUP BY ALL HAVING count(*) >= 2
"""

WEEKLY_DAILY_RECONCILIATION_SQL = f"""
WITH s AS (SELECT c, {tuesday_sql('d')} AS wk, sum(value) AS daily_sum, count(*) AS n_days
           FROM ({CURRENT_DAILY}) GROUP BY ALL)
SELECT {key_text_sql('w.d')} AS partition_date, w.c AS static_partition, w.value AS weekly_value,
       CAST(s.daily_sum AS BIGINT) AS daily_sum, CAST(coalesce(s.n_days, 0) AS BIGINT) AS n_days,
       CAST(w.value - s.daily_sum AS BIGINT) AS diff
FROM ({CURRENT_WEEKLY}) w LEFT JOIN s ON s.c = w.c AND s.wk = w.d
WHERE dayofweek(w.d) = 2
"""

DAILY_VALUE_ANOMALIES_SQL = f"""
WITH v AS (SELECT d, c, value FROM ({CURRENT_DAILY}) WHERE value IS NOT NULL),
m AS (SELECT c, median(CAST(value AS DOUBLE)) AS med FROM v GROUP BY c HAVING count(*) >= 8),
dv AS (SELECT v.*, m.med, abs(v.value - m.med) AS dev FROM v JOIN m USING (c)),
mad AS (SELECT c, median(dev) AS mad FROM dv GROUP BY c)
SELECT {key_text_sql('d')} AS partition_date, c AS static_partition, value, med AS median, mad,
       (value - med) / mad AS score
FROM dv JOIN mad USING (c) WHERE mad > 0 AND dev > 5 * mad
"""

MISSING_PARTITIONS_SQL = f"""
SELECT 'day' AS grain, {key_text_sql('g.d')} AS partition_date, g.c AS static_partition FROM ({DAILY_GRID}) g
WHERE NOT EXISTS (SELECT 1 FROM ({_VALID_DAILY}) v WHERE v.d = g.d AND v.c = g.c)
UNION ALL
SELECT 'week', {key_text_sql('g.d')}, g.c FROM ({WEEKLY_GRID}) g
WHERE NOT EXISTS (SELECT 1 FROM ({valid_raw_sql('weekly_raw', 7)}) v WHERE v.d = g.d AND v.c = g.c)
"""

WEEK_READINESS_SQL = f"""
WITH dp AS (SELECT c, {tuesday_sql('d')} AS wk, count(DISTINCT d) AS n FROM ({CURRENT_DAILY}) GROUP BY ALL),
hw AS (SELECT DISTINCT d, c FROM ({valid_raw_sql('weekly_raw', 7)}))
SELECT {key_text_sql('g.d')} AS partition_date, g.c AS static_partition,
       CAST(coalesce(dp.n, 0) AS BIGINT) AS days_present, hw.d IS NOT NULL AS has_weekly,
       coalesce(dp.n, 0) = 7 AND hw.d IS NOT NULL AS ready
FROM ({WEEKLY_GRID}) g LEFT JOIN dp ON dp.c = g.c AND dp.wk = g.d LEFT JOIN hw ON hw.c = g.c AND hw.d = g.d
"""

_QUALITY_GATE = """
WITH r AS (SELECT DISTINCT d, c, partition_date, static_partition, start_time, end_time, value, loaded_at, load_id
           FROM ({valid}))
SELECT {key} AS partition_date, c AS static_partition, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL OR value < 0) AS n_bad_value,
       count(*) FILTER (WHERE value IS NULL OR value < 0) = 0 AND count(*) = 1 AS passed
FROM r GROUP BY d, c
"""

QUALITY_GATE_SQL = _QUALITY_GATE.format(valid=_VALID_DAILY, key=key_text_sql('d'))

WEEKLY_QUALITY_GATE_SQL = _QUALITY_GATE.format(
    valid=f"SELECT * FROM ({valid_raw_sql('weekly_raw', 7)}) WHERE d = {tuesday_sql('d')}", key=key_text_sql('d'))

SOURCE_FRESHNESS_SQL = f"""
WITH l AS (SELECT c, max(d) + 1 AS e FROM ({_VALID_DAILY}) GROUP BY c)
SELECT k.category, CAST(l.e AS TIMESTAMP) AT TIME ZONE 'UTC' AS latest_end,
       CAST((epoch_us(TIMESTAMPTZ '2025-09-01 01:00:00+00') - epoch_us(CAST(l.e AS TIMESTAMP))) / 1000000 AS BIGINT)
         AS lag_seconds,
       l.e IS NULL OR (epoch_us(TIMESTAMPTZ '2025-09-01 01:00:00+00') - epoch_us(CAST(l.e AS TIMESTAMP))) / 1000000
         > 93600 AS stale
FROM categories k LEFT JOIN l ON l.c = k.category
"""

LAYER_RECONCILIATION_SQL = f"""
WITH l AS (SELECT partition_date, static_partition, count(*) AS n, CAST(sum(value) AS BIGINT) AS t
           FROM daily_mart_state GROUP BY ALL),
r AS (SELECT {key_text_sql('d')} AS partition_date, c AS static_partition, count(*) AS n, CAST(sum(value) AS BIGINT) AS t
      FROM ({CURRENT_DAILY}) GROUP BY ALL)
SELECT coalesce(l.partition_date, r.partition_date) AS partition_date,
       coalesce(l.static_partition, r.static_partition) AS static_partition,
       CAST(coalesce(l.n, 0) AS BIGINT) AS left_count, CAST(coalesce(r.n, 0) AS BIGINT) AS right_count,
       l.t AS left_total, r.t AS right_total,
       coalesce(l.n, 0) = coalesce(r.n, 0) AND l.t IS NOT DISTINCT FROM r.t AS matches
FROM l FULL OUTER JOIN r ON l.partition_date = r.partition_date AND l.static_partition = r.static_partition
"""

EXPORT_ZERO_FILL_SQL = f"""
SELECT {key_text_sql('g.d')} AS partition_date, g.c AS static_partition, {bound_text_sql('g.d')} AS export_time,
       CAST(0 AS BIGINT) AS total_value, CAST(0 AS BIGINT) AS record_count
FROM ({WEEKLY_GRID}) g
WHERE NOT EXISTS (SELECT 1 FROM ({valid_raw_sql('weekly_raw', 7)}) v WHERE v.d = g.d AND v.c = g.c)
"""

EXPORT_NULL_DAILY_SQL = f"""
SELECT {key_text_sql('w.d')} AS partition_date, w.c AS static_partition, w.value AS weekly_value,
       CAST(0 AS BIGINT) AS total_value, CAST(1 AS BIGINT) AS record_count
FROM ({CURRENT_WEEKLY}) w JOIN ({WEEKLY_GRID}) g ON g.d = w.d AND g.c = w.c
WHERE NOT EXISTS (SELECT 1 FROM ({CURRENT_DAILY}) x
                  WHERE x.c = w.c AND x.value IS NOT NULL AND x.d >= w.d AND x.d < w.d + 7)
"""

PARTITION_LINEAGE_SQL = f"""
SELECT DISTINCT {key_text_sql('v.d')} AS partition_date, v.c AS static_partition,
       {key_text_sql('g.d')} AS week_partition_date
FROM ({_VALID_DAILY}) v JOIN ({WEEKLY_GRID}) g ON g.c = v.c AND g.d = {tuesday_sql('v.d')}
WHERE v.loaded_at > TIMESTAMPTZ '2025-08-01 00:00:00+00'
"""

_LIFE = """
SELECT '{src}' AS source_table, c AS category,
       CASE WHEN d < k.added_on THEN 'before_added' ELSE 'after_retired' END AS side,
       count(*) AS n_rows, min(d) AS first_day, max(d) AS last_day
FROM ({rows}) x JOIN categories k ON k.category = x.c
WHERE d < k.added_on OR (k.retired_on IS NOT NULL AND d >= k.retired_on)
GROUP BY ALL
"""

CATEGORY_LIFECYCLE_VIOLATIONS_SQL = " UNION ALL ".join([
    _LIFE.format(src="daily_raw", rows=f"SELECT d, c FROM ({CURRENT_DAILY})"),
    _LIFE.format(src="weekly_raw", rows=f"SELECT d, c FROM ({CURRENT_WEEKLY})"),
    _LIFE.format(src="readings", rows=f"SELECT day AS d, cc AS c FROM ({CURRENT_READINGS})"),
])

OUTAGE_SPANS_SQL = f"""
WITH due AS (SELECT 'day' AS grain, d, c, datediff('day', DATE '2025-05-01', d) AS i FROM ({DAILY_GRID})
             UNION ALL SELECT 'week', d, c, datediff('day', DATE '2025-05-06', d) // 7 FROM ({WEEKLY_GRID})),
here AS (SELECT 'day' AS grain, d, c FROM ({valid_raw_sql('daily_raw', 1)})
         UNION SELECT 'week', d, c FROM ({valid_raw_sql('weekly_raw', 7)})),
miss AS (SELECT *, i - row_number() OVER (PARTITION BY grain, c ORDER BY i) AS island FROM due
         WHERE NOT EXISTS (SELECT 1 FROM here WHERE here.grain = due.grain AND here.d = due.d AND here.c = due.c))
SELECT grain, c AS static_partition, {key_text_sql('min(d)')} AS first_missing, {key_text_sql('max(d)')} AS last_missing,
       count(*) AS n_windows, max(d) = CASE grain WHEN 'day' THEN DATE '2025-08-31' ELSE DATE '2025-08-19' END AS is_open
FROM miss GROUP BY grain, c, island
"""
