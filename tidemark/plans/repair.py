"""Find where a stored layer departs from the one it is built from, and mend only that."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import key_text
from tidemark.plans import layers
from tidemark.plans.daily import adopt_state
from tidemark.plans.layers import DAILY
from tidemark.plans.sql_common import CURRENT_DAILY, bound_text_sql, key_text_sql
from tidemark.sources.readers import Inputs
from tidemark.sources.store import KEY, WINDOW, TableStore, in_windows, run_store, shared_dir, window_digests

CONTENT = ["start_time", "end_time", "value"]
MEASURES = ["n_different", "stored_rows", "raw_rows", "stored_total", "raw_total"]


def daily_mart_repair(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Repair the stored daily mart from the raw layer; returns where they differed, by month, day and key."""
    inputs = Inputs(spark, folder)
    store = run_store(spark, "daily_mart_repair", store)
    if not store.exists(layers.MART[DAILY], layers.LAYER_SCHEMA):
        adopt_state(store, layers.MART[DAILY], inputs.daily_mart_state)
    layers.load_raw(store, inputs.daily_raw, inputs.categories, DAILY)
    return repair_mart(store)


def repair_mart(store: TableStore) -> DataFrame:
    """Rewrite the days on which the stored mart and raw layer differ; the report describes the state before."""
    stored = store.read_or_empty(layers.MART[DAILY], layers.LAYER_SCHEMA)
    raw = layers.read_raw(store, DAILY)
    report, days = differences(stored, raw)
    if days:
        store.replace_windows(layers.MART[DAILY], layers.stored_columns(raw.where(in_windows(days))),
                              layers.LAYER_SCHEMA, windows=days)
    return report


def differences(stored: DataFrame, raw: DataFrame) -> tuple[DataFrame, list[_dt.date]]:
    """Where two layers differ, and the days concerned.

    One pass over each layer gives a digest, a count and a total per day.  Only
    days whose digests differ are read again to compare their keys; months add
    up their days.  A key differs unless each layer has exactly one row for it,
    with equal bounds and value.
    """
    def per_day(rows: DataFrame, side: str) -> DataFrame:
        sums = window_digests(rows.select(WINDOW, *KEY, *CONTENT), total=F.sum("value"))
        return sums.select(WINDOW, F.col("digest").alias(f"{side}_digest"), F.col("digest.n").alias(f"{side}_rows"),
                           F.col("total").alias(f"{side}_total"))

    shared_dir(stored.sparkSession)
    days = per_day(stored, "stored").join(per_day(raw, "raw"), WINDOW, "full").checkpoint()
    unlike = TableStore.windows_of(days.where(~F.col("stored_digest").eqNullSafe(F.col("raw_digest"))))
    keys = _unlike_keys(stored.where(in_windows(unlike)), raw.where(in_windows(unlike)))
    counts = keys.groupBy(WINDOW).agg(F.count(F.lit(1)).alias("n_different"))
    days = days.join(counts, WINDOW, "left")
    months = days.groupBy(F.trunc(WINDOW, "month").alias(WINDOW)).agg(*[F.sum(m).alias(m) for m in MEASURES])

    def level(rows: DataFrame, name: str, period: Column, category: Column) -> DataFrame:
        measures = [F.col(m) if m.endswith("total") else F.coalesce(m, F.lit(0)) for m in MEASURES]
        return rows.where("n_different > 0").select(
            F.lit(name).alias("level"), period.alias("period"), category.alias("static_partition"),
            *[c.cast("long").alias(m) for c, m in zip(measures, MEASURES)])

    report = level(months, "month", F.substring(key_text(WINDOW), 1, 7), F.lit("")).unionByName(
        level(days, "day", F.substring(key_text(WINDOW), 1, 10), F.lit(""))).unionByName(
        level(keys, "key", F.col("partition_date"), F.col("static_partition")))
    # Written before anything is repaired.
    return report.checkpoint(), unlike


def _unlike_keys(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """The keys that differ, with rows and totals of both sides."""
    rows = stored.withColumn("_raw", F.lit(False)).unionByName(raw.withColumn("_raw", F.lit(True)))
    content = F.struct(*CONTENT)
    keys = rows.groupBy(WINDOW, *KEY).agg(
        F.count_if(~F.col("_raw")).alias("stored_rows"), F.count_if("_raw").alias("raw_rows"),
        F.sum(F.when(~F.col("_raw"), F.col("value"))).alias("stored_total"),
        F.sum(F.when(F.col("_raw"), F.col("value"))).alias("raw_total"),
        F.min(content).eqNullSafe(F.max(content)).alias("_same"))
    return keys.where(~((F.col("stored_rows") == 1) & (F.col("raw_rows") == 1) & F.col("_same"))).withColumn(
        "n_different", F.lit(1))


# Expected result stated in DuckDB SQL over the input tables, checked by the tests.
DAILY_MART_REPAIR_SQL = f"""
WITH rows AS (
    SELECT FALSE AS is_raw, partition_date AS p, static_partition AS c, start_time AS s, end_time AS e, value AS v
    FROM daily_mart_state
    UNION ALL SELECT TRUE, {key_text_sql('d')}, c, {bound_text_sql('d')}, {bound_text_sql('d + 1')}, value
    FROM ({CURRENT_DAILY})),
keys AS (
    SELECT p, c, count(*) FILTER (NOT is_raw) AS ns, count(*) FILTER (is_raw) AS nr, sum(v) FILTER (NOT is_raw) AS ts,
           sum(v) FILTER (is_raw) AS tr,
           CAST(NOT (ns = 1 AND nr = 1 AND count(DISTINCT [s, e, CAST(v AS VARCHAR)]) = 1) AS BIGINT) AS unlike
    FROM rows GROUP BY p, c),
levels AS (
    SELECT 'month' AS level, substr(p, 1, 7) AS period, '' AS k, * FROM keys
    UNION ALL SELECT 'day', substr(p, 1, 10), '', * FROM keys
    UNION ALL SELECT 'key', p, c, * FROM keys)
SELECT level, period, k AS static_partition, CAST(sum(unlike) AS BIGINT) AS n_different,
       CAST(sum(ns) AS BIGINT) AS stored_rows, CAST(sum(nr) AS BIGINT) AS raw_rows,
       CAST(sum(ts) AS BIGINT) AS stored_total, CAST(sum(tr) AS BIGINT) AS raw_total
FROM levels GROUP BY ALL HAVING sum(unlike) > 0
"""
