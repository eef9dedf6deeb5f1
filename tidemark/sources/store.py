"""A store of Parquet tables partitioned by window date, with idempotent sinks.

Plain Parquet has no ``DELETE`` or ``MERGE``, so every change is expressed as
"compute the new content of the touched windows, then overwrite exactly those
window directories" (dynamic partition overwrite).  Windows not touched by a
change are never rewritten, a rerun with the same input writes the same files,
and one write per table keeps a failed job retryable as a whole.

Sinks
-----
``build``          full build: replace the whole table.
``upsert``         keyed upsert: batch rows replace stored rows with the same key.
``replace_keys``   partition replace: clear the requested keys, insert their rows.
``delete_keys``    remove all rows of the given keys.
``replace_windows`` write the complete new content of some windows.
``replace_changed`` the same, but leave windows whose content is stored already.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

WINDOW = "window_date"
KEY = ["partition_date", "static_partition"]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for materialised state: ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered as the checkpoint directory.  On a
    cluster the setting is required, because a machine-local folder is not
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
        if configured:
            configured = os.path.dirname(configured.rstrip("/"))
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_store(spark: SparkSession, label: str, lasting: str | None = None) -> "TableStore":
    """The ``lasting`` store at that path, or else a new, empty one for this run under the shared folder."""
    if lasting is not None:
        shared_dir(spark)
        return TableStore(spark, lasting)
    root = os.path.join(shared_dir(spark), "tidemark-runs", f"{label}-{uuid.uuid4().hex[:12]}")
    return TableStore(spark, root)


def _matching(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on all columns of ``keys``, in which NULL equals NULL."""
    keys = keys.toDF(*[f"_key_{c}" for c in keys.columns])
    same = [F.col(c.removeprefix("_key_")).eqNullSafe(F.col(c)) for c in keys.columns]
    return rows.join(keys, same, how)


def in_windows(windows: Iterable[_dt.date]) -> Column:
    """Whether ``window_date`` is one of ``windows``; prunes directories at the scan.

    Written as one expression, since a literal for each date is slow to plan.
    """
    dates = ", ".join(f"DATE'{day.isoformat()}'" for day in windows)
    return F.expr(f"{WINDOW} IN ({dates})") if dates else F.lit(False)


def window_digests(rows: DataFrame, *within: str, **also: Column) -> DataFrame:
    """A ``digest`` of the rows of each window, or of finer groups: equal for equal rows in any order.

    ``also`` names further aggregates to take in the same pass.
    """
    group = [WINDOW, *within]
    columns = [c for c in rows.columns if c not in group]
    # NULLs leave a hash as it is, so where they stand is hashed too.
    row = F.xxhash64(*columns, F.array(*[F.col(c).isNull() for c in columns]))
    return rows.withColumn("_h", row).groupBy(*group).agg(F.struct(
        F.count(F.lit(1)).alias("n"), F.bit_xor("_h").alias("x"), F.sum(F.pmod("_h", F.lit(1 << 31))).alias("s"))
        .alias("digest"), *[total.alias(name) for name, total in also.items()])


class TableStore:
    """Tables under one root folder, each a Parquet directory partitioned by ``window_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Tables this store has written; others are looked up on storage.
        self._written: set[str] = set()

    # ------------------------------------------------------------------ reading
    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def exists(self, name: str, schema: T.StructType) -> bool:
        if name in self._written:
            return True
        try:
            self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return False
        self._written.add(name)
        return True

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Open a stored table, columns in schema order; reopen after every write to it."""
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(name, schema):
            return self.read(name, schema)
        return self.spark.createDataFrame([], schema)

    # ------------------------------------------------------------------ writing
    def _writer(self, df: DataFrame):
        # REBALANCE lets adaptive execution split a heavy window across tasks and
        # merge light ones, so files are neither huge nor tiny.
        return df.hint("rebalance", WINDOW).write.partitionBy(WINDOW)

    def build(self, name: str, rows: DataFrame) -> None:
        """Full build: the table becomes exactly ``rows``; no stale window remains."""
        (self._writer(rows).mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(self.path(name)))
        self._written.add(name)

    def replace_windows(self, name: str, rows: DataFrame, schema: T.StructType,
                        windows: Iterable[_dt.date] | None = None) -> None:
        """Overwrite each window of ``rows`` with exactly its rows.

        ``windows`` lists windows that must be emptied when ``rows`` holds none of
        their rows; without it a window missing from ``rows`` is left unchanged.
        """
        if not self.exists(name, schema):
            self.build(name, rows)
            return
        if not windows:
            self._overwrite(name, rows)
            return
        # Used twice: to find the windows that hold rows, and to write them.
        rows = rows.persist()
        try:
            emptied = sorted(set(windows) - set(self.windows_of(rows)))
            self._overwrite(name, rows)
        finally:
            rows.unpersist()
        if emptied:
            self._empty_windows(name, schema, emptied)

    def _overwrite(self, name: str, rows: DataFrame) -> None:
        """Replace exactly the window directories that ``rows`` has rows for."""
        (self._writer(rows).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path(name)))

    def replace_changed(self, name: str, rows: DataFrame, schema: T.StructType,
                        windows: Iterable[_dt.date]) -> list[_dt.date]:
        """Make ``rows`` the content of ``windows``, writing only those that differ; returns these.

        Stored and new content are compared by a digest of each window that does
        not depend on the order of rows.  ``rows`` has no row of another window.
        """
        rows, windows = rows.select(*schema.fieldNames()), list(windows)
        if not self.exists(name, schema):
            self.build(name, rows)
            return self.windows_of(self.read(name, schema))
        if not windows:
            return []
        rows = rows.persist()
        try:
            stored = window_digests(self.read(name, schema).where(in_windows(windows)))
            new = window_digests(rows)
            changed = sorted(r[0] for r in new.withColumnRenamed("digest", "new").join(stored, WINDOW, "full")
                             .where(~F.col("new").eqNullSafe(F.col("digest"))).select(WINDOW).collect())
            if changed:
                self.replace_windows(name, rows.where(in_windows(changed)), schema, windows=changed)
        finally:
            rows.unpersist()
        return changed

    def _empty_windows(self, name: str, schema: T.StructType, windows: list[_dt.date]) -> None:
        """Clear whole window directories through a static partition overwrite with no rows."""
        table = f"tidemark_{uuid.uuid4().hex[:12]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        data_cols = [f for f in schema.fields if f.name != WINDOW]
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        location = self.path(name).replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({WINDOW}) LOCATION '{location}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            for day in windows:
                self.spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION ({WINDOW} = DATE'{day.isoformat()}') "
                    f"SELECT * FROM (SELECT {nothing}) WHERE 1 = 0"
                )
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    @staticmethod
    def windows_of(df: DataFrame) -> list[_dt.date]:
        """Distinct window dates of ``df``: bounded by the calendar, not by the data."""
        return sorted(r[0] for r in df.select(WINDOW).distinct().where(F.col(WINDOW).isNotNull()).collect())

    def upsert(self, name: str, batch: DataFrame, schema: T.StructType, key: list[str] = KEY,
               prefer: list[str] | None = None) -> None:
        """Keyed upsert: stored rows whose key is in ``batch`` are replaced; others stay.

        With ``prefer`` (columns ordering versions, e.g. ``["loaded_at", "_version"]``)
        a stored row survives when its version is newer than the batch's, so
        loads may arrive in any order.  On the first run (no table yet) the batch
        becomes the table.  Only the windows holding batch keys are rewritten.
        """
        batch = batch.select(*schema.fieldNames())
        if not self.exists(name, schema):
            self.build(name, batch)
            return
        windows = self.windows_of(batch)
        if not windows:
            return
        old = self.read(name, schema).where(in_windows(windows))
        batch_keys = batch.select(WINDOW, *key).distinct()
        kept = _matching(old, batch_keys, "left_anti")
        if prefer:
            rest = [c for c in schema.fieldNames() if c not in prefer and c not in key and c != WINDOW]
            contenders = _matching(old, batch_keys, "left_semi").unionByName(batch)
            best = F.max(F.struct(*prefer, *rest)).alias("_best")
            newest = contenders.groupBy(WINDOW, *key).agg(best).select(
                WINDOW, *key, *[F.col(f"_best.{c}").alias(c) for c in prefer + rest]
            ).select(*schema.fieldNames())
            batch = newest
        self.replace_windows(name, kept.unionByName(batch), schema)

    def replace_keys(self, name: str, keys: DataFrame, rows: DataFrame, schema: T.StructType,
                     key: list[str] = KEY) -> None:
        """Partition replace: clear every row of ``keys``, then insert ``rows``.

        Creates the table when absent.  Other keys, including other categories of
        the same windows, keep their rows; a window left with no rows is emptied.
        """
        rows = rows.select(*schema.fieldNames())
        keys = keys.select(WINDOW, *key).distinct()
        if not self.exists(name, schema):
            self.build(name, rows)
            return
        windows = sorted(set(self.windows_of(keys)) | set(self.windows_of(rows)))
        if not windows:
            return
        old = self.read(name, schema).where(in_windows(windows))
        kept = _matching(old, keys, "left_anti")
        self.replace_windows(name, kept.unionByName(rows), schema, windows=windows)

    def delete_keys(self, name: str, keys: DataFrame, schema: T.StructType, key: list[str] = KEY) -> None:
        """Remove all rows of ``keys``; windows left with no rows are emptied."""
        empty = self.spark.createDataFrame([], schema)
        self.replace_keys(name, keys, empty, schema, key)
