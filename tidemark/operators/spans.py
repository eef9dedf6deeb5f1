"""Runs of missing windows, found from the windows that are there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.grids import Calendar


def missing_spans(delivered: DataFrame, categories: DataFrame, calendar: Calendar, as_of) -> DataFrame:
    """Longest unbroken runs of due windows without a delivery, per category.

    ``delivered`` has ``window_date`` and ``category``.  A category's different
    delivered windows, bounded by the calendar, are put in order between a window
    before the first due one and one after the last; every step longer than one
    window is a run.  Returns ``category, first_day, last_day, n_windows, is_open``.
    """
    span = calendar.windows(as_of)
    if span is None:
        return categories.sparkSession.createDataFrame(
            [], "category string, first_day date, last_day date, n_windows long, is_open boolean")
    (first, last), step = span, calendar.length_days
    day = F.datediff("window_date", F.lit(first))
    known = delivered.where(F.col("window_date").between(F.lit(first), F.lit(last)) & (day % step == 0)).groupBy(
        "category").agg(F.collect_set((day / step).cast("int")).alias("seen"))
    count = (last - first).days // step + 1
    edges = F.concat(F.array(F.lit(-1)), F.sort_array(F.coalesce("seen", F.array().cast("array<int>"))),
                     F.array(F.lit(count)))
    # Each delivered window with the next one after it.
    steps = F.arrays_zip(F.slice(edges, F.lit(1), F.size(edges) - 1).alias("a"),
                         F.slice(edges, F.lit(2), F.size(edges) - 1).alias("b"))
    rows = categories.select("category").where(F.col("category").isNotNull()).join(known, "category", "left").select(
        "category", F.inline(steps)).where(F.col("b") - F.col("a") > 1)
    return rows.select(
        "category", F.date_add(F.lit(first), (F.col("a") + 1) * step).alias("first_day"),
        F.date_add(F.lit(first), (F.col("b") - 1) * step).alias("last_day"),
        (F.col("b") - F.col("a") - 1).cast("long").alias("n_windows"), (F.col("b") == count).alias("is_open"))
