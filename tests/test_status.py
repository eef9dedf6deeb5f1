"""General status operators: rule checks with a gate, and version-based staleness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import status
from tidemark.sources import schemas


def layer(spark, *items):
    rows = [(f"{d} 00:00:00", c, f"{d}T00:00:00+00:00", f"{d}T00:00:00+00:00", v, dt.date.fromisoformat(d), ver)
            for d, c, v, ver in items]
    return spark.createDataFrame(rows, schemas.RAW_LAYER)


def test_check_counts_violations_and_gate_passes_clean_keys(spark):
    df = layer(spark, ("2025-05-06", "A", 5, 1), ("2025-05-06", "B", -1, 1), ("2025-05-07", "A", None, 1),
               ("2025-05-07", "B", 3, 1), ("2025-05-07", "B", 4, 2))
    report = status.check(df, {"value": F.col("value") >= 0})
    got = {(r.partition_date[:10], r.static_partition): (r.n_rows, r.n_value, r.passed) for r in report.collect()}
    assert got == {("2025-05-06", "A"): (1, 0, True), ("2025-05-06", "B"): (1, 1, False),
                   ("2025-05-07", "A"): (1, 1, False), ("2025-05-07", "B"): (2, 0, False)}
    assert [r.static_partition for r in status.gate(df, report).collect()] == ["A"]


def test_stale_versions_finds_absent_and_older_keys(spark):
    up = layer(spark, ("2025-05-06", "A", 1, 5), ("2025-05-06", "B", 1, 3), ("2025-05-07", "A", 1, 2))
    down = layer(spark, ("2025-05-06", "A", 1, 4), ("2025-05-06", "B", 1, 3))
    got = sorted((r.partition_date[:10], r.static_partition, r.downstream_version)
                 for r in status.stale_versions(up, down).collect())
    assert got == [("2025-05-06", "A", 4), ("2025-05-07", "A", None)]
