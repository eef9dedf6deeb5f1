"""Following backfill requests: how far they have got and how long they should take."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import key_text, week_start
from tidemark.operators import grids, runlog
from tidemark.plans import layers
from tidemark.plans.changes import _EXPANDED, expand_requests
from tidemark.plans.layers import DAILY, WEEKLY
from tidemark.plans.sql_common import key_text_sql, tuesday_sql
from tidemark.sources.readers import Inputs


def backfill_progress(spark: SparkSession, folder: str, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Per request, how many of its partitions were rebuilt since, failed, are running or wait.

    A partition's latest attempt decides for every request: if it started before
    the request was made, no attempt has been made since.  So each partition is
    looked up once, however many runs it had.
    """
    inputs = Inputs(spark, folder)
    asked = inputs.backfill_requests.select("request_id", "requested_at")
    latest = runlog.latest_attempt(inputs.load_runs).select(*runlog.PKEY, "status", "started_at")
    parts = expand_requests(inputs.backfill_requests, inputs.categories, as_of).select(
        "request_id", "asset", key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"))
    since = F.when(F.col("started_at") >= F.col("requested_at"), F.col("status"))
    counts = parts.join(asked, "request_id").join(latest, runlog.PKEY, "left").withColumn("now", since).groupBy(
        "request_id").agg(
        F.count(F.lit(1)).alias("n_partitions"), F.count_if(F.col("now") == "SUCCESS").alias("n_succeeded"),
        F.count_if(F.col("now").isin(*runlog.FAILED)).alias("n_failed"),
        F.count_if(F.col("now") == "STARTED").alias("n_running"), F.count_if(F.col("now").isNull()).alias("n_waiting"))
    numbers = [c for c in counts.columns if c != "request_id"]
    return inputs.backfill_requests.select("request_id", "asset").join(counts, "request_id", "left").select(
        "request_id", "asset", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers])


# ---------------------------------------------------------------------------------- time estimate
CHAIN = {grain: [table[grain] for table in (layers.RAW, layers.STAGING, layers.MART, layers.EXPORT)]
         for grain in (DAILY, WEEKLY)}


def durations(runs: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Microseconds of each partition's latest success, and the mean of each asset's successes."""
    done = runs.where((F.col("status") == "SUCCESS") & F.col("finished_at").isNotNull()).withColumn(
        "micros", F.unix_micros("finished_at") - F.unix_micros("started_at"))
    own = done.groupBy(*runlog.PKEY).agg(F.max(F.struct("finished_at", "run_id", "micros")).alias("l"))
    means = done.groupBy("asset").agg(F.floor(F.sum(F.col("micros").cast("decimal(38,0)")) / F.count(F.lit(1))).alias("m"))
    return own.select(*runlog.PKEY, "l.micros"), {r[0]: int(r[1]) for r in means.collect()}


def _with_durations(keys: DataFrame, known: tuple[DataFrame, dict[str, int]], assets: list[str]) -> DataFrame:
    """Add a column for each asset: the time that the key's partition of it takes."""
    own, means = known
    wide = own.where(F.col("asset").isin(*assets)).groupBy("partition_date", "static_partition").agg(
        *[F.max(F.when(F.col("asset") == a, F.col("micros"))).alias(a) for a in assets])
    joined = keys.withColumn("partition_date", key_text("window_date")).join(
        wide, ["partition_date", "static_partition"], "left").drop("partition_date")
    return joined.select(*keys.columns, *[F.coalesce(a, F.lit(means.get(a, 0))).alias(a) for a in assets])


def _ends(grain: str):
    """For each asset of a grain's chain, the time from a key's first rebuilt partition to the end of that asset.

    One array of ``micros`` and ``asset`` for the row's ``asset``; assets before it are not rebuilt.
    """
    chain, out = CHAIN[grain], F.array().cast("array<struct<micros: long, asset: string>>")
    for first in range(len(chain)):
        times = [sum((F.col(a) for a in chain[first:last + 1]), F.lit(0)).cast("long") for last in range(first, len(chain))]
        steps = F.array(*[F.struct(t.alias("micros"), F.lit(a).alias("asset")) for t, a in zip(times, chain[first:])])
        out = F.when(F.col("asset") == chain[first], steps).otherwise(out)
    return out


def backfill_time_estimate(spark: SparkSession, folder: str, as_of: _dt.datetime = grids.DEFAULT_AS_OF) -> DataFrame:
    """Expected time of each request with everything downstream, and the chain of partitions that sets it.

    The times along a key's own chain are sums.  A week's mart also waits for the
    slowest of its rebuilt days, which is found per request, week and category before
    the rest of the week's chain is added.
    """
    inputs = Inputs(spark, folder)
    known = durations(inputs.load_runs)
    parts = expand_requests(inputs.backfill_requests, inputs.categories, as_of).select(
        "request_id", "asset", "grain", "window_date", F.col("category").alias("static_partition"))
    days = _with_durations(parts.where(F.col("grain") == "day"), known, CHAIN[DAILY]).persist()
    own = [days, _with_durations(parts.where(F.col("grain") == "week"), known, CHAIN[WEEKLY])]
    chains = [rows.select("request_id", "window_date", "static_partition", _ends(g).alias("ends"))
              for rows, g in zip(own, (DAILY, WEEKLY))]
    # Weeks that wait for rebuilt days.
    first, last = grids.WEEKLY.windows(as_of)
    raw, staging = CHAIN[DAILY][:2]
    wait = F.when(F.col("asset") == raw, F.col(raw) + F.col(staging)).when(F.col("asset") == staging, F.col(staging))
    slowest = days.where(wait.isNotNull()).groupBy(
        "request_id", "static_partition", week_start("window_date", "TUE").alias("week")).agg(
        F.min(F.struct((-wait).alias("minus"), "window_date")).alias("s")).where(
        F.col("week").between(F.lit(first), F.lit(last)))
    mart, export = CHAIN[WEEKLY][2:]
    weeks = _with_durations(slowest.withColumnRenamed("week", "window_date"), known, [mart, export])
    at_mart = F.col(mart) - F.col("s.minus")
    chains.append(weeks.select("request_id", F.col("s.window_date").alias("window_date"), "static_partition", F.array(
        F.struct(at_mart.alias("micros"), F.lit(mart).alias("asset")),
        F.struct((at_mart + F.col(export)).alias("micros"), F.lit(export).alias("asset"))).alias("ends")))
    best = None
    for rows in chains:
        rows = rows.select("request_id", "window_date", "static_partition", F.inline("ends")).groupBy("request_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct((-F.col("micros")).alias("minus"), "window_date", "static_partition", "asset")).alias("best"))
        best = rows if best is None else best.unionByName(rows)
    best = best.groupBy("request_id").agg(F.sum("n").alias("n"), F.min("best").alias("best"))
    return inputs.backfill_requests.select("request_id").join(best, "request_id", "left").select(
        "request_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_partitions"),
        (F.coalesce(-F.col("best.minus"), F.lit(0)) / 1_000_000).cast("double").alias("expected_seconds"),
        key_text("best.window_date").alias("partition_date"), F.col("best.static_partition").alias("static_partition"),
        F.col("best.asset").alias("last_asset"))


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
BACKFILL_PROGRESS_SQL = _EXPANDED + f""",
part AS (SELECT DISTINCT request_id, asset, {key_text_sql('d')} AS k, c FROM cov),
now AS (SELECT p.*, (SELECT arg_max(l.status, (l.started_at, l.run_id)) FROM load_runs l
        WHERE l.asset = p.asset AND l.partition_date = p.k AND l.static_partition = p.c
          AND l.started_at >= q.requested_at) AS st
        FROM part p JOIN backfill_requests q USING (request_id))
SELECT q.request_id, q.asset, count(now.k) AS n_partitions, count(*) FILTER (WHERE st = 'SUCCESS') AS n_succeeded,
       count(*) FILTER (WHERE st IN ('FAILURE', 'CANCELED')) AS n_failed, count(*) FILTER (WHERE st = 'STARTED') AS n_running,
       count(now.k) FILTER (WHERE st IS NULL) AS n_waiting
FROM backfill_requests q LEFT JOIN now USING (request_id) GROUP BY q.request_id, q.asset
"""

# Walks the graph edge by edge, one row per chain.
BACKFILL_TIME_ESTIMATE_SQL = _EXPANDED.replace("WITH", "WITH RECURSIVE", 1) + f""",
done AS (SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS us FROM load_runs
         WHERE status = 'SUCCESS' AND finished_at IS NOT NULL),
dur AS (SELECT asset, partition_date AS k, static_partition AS c, arg_max(us, (finished_at, run_id)) AS us FROM done GROUP BY ALL),
mean AS (SELECT asset, CAST(floor(sum(us) / count(*)) AS BIGINT) AS us FROM done GROUP BY asset),
edges(up, down) AS (VALUES ('daily_raw_data', 'stg_daily_raw_data'), ('stg_daily_raw_data', 'mart_daily_data'),
  ('mart_daily_data', 'external_daily_data'), ('weekly_raw_data', 'stg_weekly_raw_data'),
  ('stg_weekly_raw_data', 'mart_weekly_data'), ('mart_weekly_data', 'external_weekly_data'),
  ('stg_daily_raw_data', 'mart_weekly_data')),
chain AS (
  SELECT DISTINCT request_id, d AS d0, c, asset, d, coalesce((SELECT us FROM dur WHERE dur.asset = cov.asset AND k = {key_text_sql('cov.d')}
         AND dur.c = cov.c), (SELECT us FROM mean WHERE mean.asset = cov.asset), 0) AS us FROM cov
  UNION ALL
  SELECT n.request_id, n.d0, n.c, n.down, n.nd, n.us + coalesce(u.us, m.us, 0)
  FROM (SELECT h.*, e.down, CASE WHEN e.up = 'stg_daily_raw_data' AND e.down = 'mart_weekly_data' THEN {tuesday_sql('h.d')} ELSE h.d END AS nd
        FROM chain h JOIN edges e ON e.up = h.asset) n
  LEFT JOIN dur u ON u.asset = n.down AND u.k = {key_text_sql('n.nd')} AND u.c = n.c LEFT JOIN mean m ON m.asset = n.down
  WHERE n.down <> 'mart_weekly_data' OR n.nd BETWEEN DATE '2025-05-06' AND DATE '2025-08-19')
SELECT q.request_id, (SELECT count(DISTINCT (asset, d, c)) FROM chain h WHERE h.request_id = q.request_id) AS n_partitions,
       coalesce(b.us, 0) / 1e6 AS expected_seconds, {key_text_sql('b.d0')} AS partition_date, b.c AS static_partition, b.asset AS last_asset
FROM backfill_requests q LEFT JOIN (SELECT * FROM chain
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY us DESC, d0, c, asset) = 1) b USING (request_id)
"""
