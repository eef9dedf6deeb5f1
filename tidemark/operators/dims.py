"""Small dimension tables joined against large ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  A category
# list or a calendar stays far below it; anything larger is joined by shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count against ``limit``.

    Above the limit the frame is returned unchanged and Spark plans a shuffle
    join, with adaptive skew handling, instead.  The rows are counted at every
    call, since a table may have grown since the last one.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def category_codes(categories: DataFrame) -> DataFrame:
    """Distinct declared category codes, one column ``category``; small enough to broadcast."""
    # Codes are unique in the declared list, so no de-duplication shuffle is needed.
    codes = categories.select("category").where(F.col("category").isNotNull())
    return checked_broadcast(codes)
