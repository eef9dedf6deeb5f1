"""Jobs over the run log: partition status, failures, retries, latency and the asset graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import runlog
from tidemark.sources.readers import Inputs


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).load_runs


def materialization_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset partition: latest attempt's status, last success time and attempt counts."""
    return runlog.materialization_status(_runs(spark, folder))


def failed_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Asset partitions whose latest attempt failed or was canceled, to be rerun."""
    return runlog.failed_partitions(_runs(spark, folder))


def exhausted_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Asset partitions that failed on their fourth attempt with no later success."""
    return runlog.exhausted_retries(_runs(spark, folder))


def load_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each partition's window end to its first successful materialisation."""
    return runlog.load_latency(_runs(spark, folder))


def premature_weekly_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly exports that succeeded before all seven days of their week were staged."""
    return runlog.premature_weekly_exports(_runs(spark, folder))


def stale_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Downstream partitions whose latest success is missing or older than an input's."""
    return runlog.stale_partitions(_runs(spark, folder))


def eligible_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Downstream partitions an eager automation condition would run now."""
    return runlog.eligible_partitions(_runs(spark, folder))


def transitive_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Staleness propagated down the asset graph: direct or inherited through inputs."""
    return runlog.transitive_staleness(_runs(spark, folder))


def run_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile run duration per asset and status."""
    return runlog.run_duration_quantiles(_runs(spark, folder))


# Expected results stated in DuckDB SQL over the input tables, checked by the tests.
MATERIALIZATION_STATUS_SQL = """
SELECT asset, partition_date, static_partition, arg_max(status, (started_at, run_id)) AS latest_status,
       max(finished_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at, count(*) AS n_attempts,
       count(*) FILTER (WHERE status IN ('FAILURE', 'CANCELED')) AS n_failures
FROM load_runs GROUP BY ALL
"""

FAILED_PARTITIONS_SQL = """
SELECT asset, partition_date, static_partition, run_id, attempt, status, error FROM load_runs
QUALIFY row_number() OVER (PARTITION BY asset, partition_date, static_partition ORDER BY started_at DESC, run_id DESC) = 1
    AND status IN ('FAILURE', 'CANCELED')
"""

EXHAUSTED_RETRIES_SQL = """
WITH f AS (SELECT * FROM load_runs WHERE attempt = 4 AND status IN ('FAILURE', 'CANCELED')
           QUALIFY row_number() OVER (PARTITION BY asset, partition_date, static_partition
                                      ORDER BY started_at DESC, run_id DESC) = 1)
SELECT asset, partition_date, static_partition, run_id, finished_at AS failed_at FROM f
WHERE NOT EXISTS (SELECT 1 FROM load_runs s WHERE s.status = 'SUCCESS' AND s.asset = f.asset
                  AND s.partition_date = f.partition_date AND s.static_partition = f.static_partition
                  AND s.started_at > f.started_at)
"""

LOAD_LATENCY_SQL = """
SELECT asset, partition_date, static_partition,
       CAST(floor((epoch_us(min(finished_at)) - epoch_us(CAST(CAST(substr(partition_date, 1, 10) AS DATE)
            + CASE WHEN asset LIKE '%weekly%' THEN 7 ELSE 1 END AS TIMESTAMP))) / 1000000) AS BIGINT) AS latency_seconds
FROM load_runs WHERE status = 'SUCCESS' GROUP BY asset, partition_date, static_partition
"""

PREMATURE_WEEKLY_EXPORTS_SQL = """
SELECT e.run_id, e.partition_date, e.static_partition,
       count(DISTINCT s.partition_date) AS days_ready
FROM load_runs e LEFT JOIN load_runs s
  ON s.asset = 'stg_daily_raw_data' AND s.status = 'SUCCESS' AND s.static_partition = e.static_partition
 AND CAST(substr(s.partition_date, 1, 10) AS DATE) >= CAST(substr(e.partition_date, 1, 10) AS DATE)
 AND CAST(substr(s.partition_date, 1, 10) AS DATE) < CAST(substr(e.partition_date, 1, 10) AS DATE) + 7
 AND s.finished_at < e.started_at
WHERE e.asset = 'external_weekly_data' AND e.status = 'SUCCESS'
GROUP BY e.run_id, e.partition_date, e.static_partition HAVING count(DISTINCT s.partition_date) < 7
"""

# The asset graph in SQL: a fact of each partition carried to the partitions downstream of it.
def _downstream_sql(facts: str, cols: str) -> str:
    return f"""
  SELECT e.down AS asset, f.partition_date, f.static_partition, {cols} FROM {facts} f JOIN edges e ON e.up = f.asset
  UNION ALL
  SELECT 'mart_weekly_data', strftime(CAST(substr(f.partition_date, 1, 10) AS DATE) - o, '%Y-%m-%d') || ' 00:00:00',
         f.static_partition, {cols}
  FROM {facts} f, (SELECT CAST(range AS INTEGER) AS o FROM range(0, 7)) r
  WHERE f.asset = 'stg_daily_raw_data'
    AND (dayofweek(CAST(substr(f.partition_date, 1, 10) AS DATE) - o) = 2
         OR (strftime(CAST(substr(f.partition_date, 1, 10) AS DATE) - o, '%Y-%m-%d') || ' 00:00:00', f.static_partition)
            IN (SELECT (partition_date, static_partition) FROM named_weeks))"""


_GRAPH = """
WITH RECURSIVE edges(up, down) AS (VALUES ('daily_raw_data', 'stg_daily_raw_data'),
  ('stg_daily_raw_data', 'mart_daily_data'), ('mart_daily_data', 'external_daily_data'),
  ('weekly_raw_data', 'stg_weekly_raw_data'), ('stg_weekly_raw_data', 'mart_weekly_data'),
  ('mart_weekly_data', 'external_weekly_data')),
succ AS (SELECT asset, partition_date, static_partition, max(finished_at) AS t
         FROM load_runs WHERE status = 'SUCCESS' GROUP BY ALL),
latest AS (SELECT asset, partition_date, static_partition, arg_max(status, (started_at, run_id)) AS st
           FROM load_runs GROUP BY ALL),
named_weeks AS (SELECT DISTINCT partition_date, static_partition FROM load_runs WHERE asset LIKE '%weekly%'),
"""

_STALE = f"""
inp AS ({_downstream_sql('succ', 'f.t')}),
stale AS (SELECT i.asset, i.partition_date, i.static_partition, s.t AS own_time, max(i.t) AS input_time
          FROM inp i LEFT JOIN succ s USING (asset, partition_date, static_partition)
          GROUP BY i.asset, i.partition_date, i.static_partition, s.t HAVING s.t IS NULL OR s.t < max(i.t))
"""

STALE_PARTITIONS_SQL = _GRAPH + _STALE + "SELECT * FROM stale"

ELIGIBLE_PARTITIONS_SQL = _GRAPH + f"""
facts AS (SELECT l.asset, l.partition_date, l.static_partition, l.st = 'SUCCESS' AS ok, s.t
          FROM latest l LEFT JOIN succ s USING (asset, partition_date, static_partition)),
inp AS ({_downstream_sql('facts', 'f.ok, f.t')}),
per AS (SELECT asset, partition_date, static_partition, count(*) FILTER (WHERE ok) AS n_ok, max(t) AS input_time
        FROM inp GROUP BY ALL),
need(asset, n) AS (VALUES ('stg_daily_raw_data', 1), ('mart_daily_data', 1), ('external_daily_data', 1),
  ('stg_weekly_raw_data', 1), ('mart_weekly_data', 8), ('external_weekly_data', 1))
SELECT p.asset, p.partition_date, p.static_partition
FROM per p JOIN need USING (asset)
LEFT JOIN succ s USING (asset, partition_date, static_partition)
LEFT JOIN latest l USING (asset, partition_date, static_partition)
WHERE p.n_ok = need.n AND (s.t IS NULL OR p.input_time > s.t) AND (l.st IS NULL OR l.st <> 'STARTED')
"""

# The longest path of the asset graph has three edges, so three steps reach every descendant.
TRANSITIVE_STALENESS_SQL = _GRAPH.replace("WITH RECURSIVE", "WITH") + _STALE + f""",
s0 AS (SELECT asset, partition_date, static_partition, 1 AS one FROM stale),
s1 AS (SELECT DISTINCT * FROM ({_downstream_sql('s0', 'f.one')})),
s2 AS (SELECT DISTINCT * FROM ({_downstream_sql('s1', 'f.one')})),
s3 AS (SELECT DISTINCT * FROM ({_downstream_sql('s2', 'f.one')})),
closure AS (SELECT * FROM s0 UNION SELECT * FROM s1 UNION SELECT * FROM s2 UNION SELECT * FROM s3)
SELECT DISTINCT c.asset, c.partition_date, c.static_partition,
       CASE WHEN s.asset IS NOT NULL THEN 'direct' ELSE 'inherited' END AS reason
FROM closure c LEFT JOIN stale s USING (asset, partition_date, static_partition)
"""
