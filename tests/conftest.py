"""Shared fixtures: one local Spark session and helpers to compare with DuckDB."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["categories", "partition_defs", "daily_raw", "weekly_raw", "readings",
          "daily_mart_state", "load_runs", "backfill_requests"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="tidemark-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoint)
        # An unusual session zone: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every input table of ``folder`` as a view, in an unusual zone."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (AttributeError, ValueError):
            return v
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect a Spark result as sorted tuples; timestamps become epoch microseconds."""
    cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> list[tuple]:
    """Run expected-result SQL; timestamps become epoch microseconds."""
    rel = con.sql(sql)
    cols = []
    for name, dtype in zip(rel.columns, rel.types):
        quoted = '"' + name.replace('"', '""') + '"'
        if str(dtype).startswith("TIMESTAMP"):
            cols.append(f"epoch_us({quoted}) AS {quoted}")
        else:
            cols.append(quoted)
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """Assert a Spark result equals the expected-result SQL, as multisets of rows, column by column."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:5]
        extra = [r for r in got if r not in want_set][:5]
        raise AssertionError(f"{len(got)} rows, expected {len(want)}; missing {missing}; unexpected {extra}")


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write small inline tables as ``<folder>/<name>.parquet`` with the declared input schemas."""
    from tidemark.sources import schemas
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def files(table: str) -> dict[str, int]:
    """Data files of a stored table with the time each was written."""
    return {path: os.stat(path).st_mtime_ns for path in glob.glob(os.path.join(table, "*", "*.parquet"))}


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-case-")
