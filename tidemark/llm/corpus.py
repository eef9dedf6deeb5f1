"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import shared_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
# Whether Spark removes a query's shuffle files as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Bytes of rows that a Python function gets at once, and a value for steps over whole texts.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def kept(df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so that lost executors cost no rework.

    Its shuffle files are of no more use then and are removed at once, so a job
    of many steps needs the disk of its largest step, not of all together.
    ``batch_bytes`` limits what Python functions get at once: Spark and Python
    both hold such a batch, so long texts take much memory in large ones.
    """
    spark = df.sparkSession
    shared_dir(spark)
    settings = {CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    # The settings count for queries made while they hold.
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return df.select("*").checkpoint()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_batches(spark: SparkSession) -> None:
    """Limit what Python functions get at once to ``TEXT_BATCH``, for the rest of the session.

    For results with whole texts, which are computed only when the caller reads
    them.  A limit that the session already has stays.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH))


def whole_text(text: Column) -> Column:
    """The text, where NULL counts as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from 0 to ``folds - 1``: CRC-32 of its id written as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds
