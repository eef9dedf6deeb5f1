"""Status operators: what is missing, conflicting, restated, orphaned, ready or clean.

They replace a scheduler's partition bookkeeping with table questions.  Each
works on validated deliveries (``window_date``, ``category``, ``value``,
``loaded_at``, ``load_id``), aggregates per key before any join, and joins
the small per-key results to calendar grids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.periods import DAY_MICROS, key_text, week_start

KEY = ["partition_date", "static_partition"]


def _distinct_values(value: Column) -> Column:
    """Number of distinct values in a group, NULL counting as one value."""
    return F.count_distinct(value) + F.max(F.when(value.isNull(), 1).otherwise(0))


def first_and_current(valid: DataFrame) -> DataFrame:
    """Per (window_date, category): deliveries, distinct values, earliest and latest delivery.

    Order is ``loaded_at`` then ``load_id``.  Returns ``n_deliveries, n_values,
    first_value, current_value, first_loaded_at, current_loaded_at``.
    """
    order = F.struct("loaded_at", "load_id", "value")
    agg = valid.groupBy("window_date", "category").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        _distinct_values(F.col("value")).alias("n_values"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return agg.select(
        "window_date", "category", "n_deliveries", "n_values",
        F.col("_first.value").alias("first_value"), F.col("_last.value").alias("current_value"),
        F.col("_first.loaded_at").alias("first_loaded_at"), F.col("_last.loaded_at").alias("current_loaded_at"),
    )


def conflicting_deliveries(valid: DataFrame) -> DataFrame:
    """Keys delivered with two or more distinct values (NULL counting as one)."""
    fc = first_and_current(valid).where(F.col("n_values") >= 2)
    return fc.select(
        key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"),
        "n_deliveries", F.col("n_values").cast("long"), "first_value", "current_value",
    )


def restatement_log(valid: DataFrame) -> DataFrame:
    """Keys whose latest delivery's value differs from the earliest's (NULL differs from a number)."""
    fc = first_and_current(valid).where(~F.col("first_value").eqNullSafe(F.col("current_value")))
    return fc.select(
        key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"),
        "first_value", "current_value", "first_loaded_at", "current_loaded_at",
        (F.col("current_value") - F.col("first_value")).alias("delta"),
    )


def coverage_summary(valid: DataFrame, categories: DataFrame, first_day: _dt.date,
                     last_day: _dt.date) -> DataFrame:
    """Per declared category: windows expected, delivered, missing, multi-delivered and restated."""
    expected = (last_day - first_day).days + 1
    per_day = valid.where(F.col("window_date").between(F.lit(first_day), F.lit(last_day))).groupBy(
        "category", "window_date").agg(
        F.count(F.lit(1)).alias("n"), _distinct_values(F.col("value")).alias("nv"))
    per_cat = per_day.groupBy("category").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_if(F.col("n") >= 2).alias("multi"),
        F.count_if(F.col("nv") >= 2).alias("restated"),
    )
    out = categories.select("category").join(per_cat, "category", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    return out.select(
        "category", F.lit(expected).cast("long").alias("expected"), delivered.alias("delivered"),
        (F.lit(expected) - delivered).cast("long").alias("missing"),
        F.coalesce(F.col("multi"), F.lit(0)).cast("long").alias("multi"),
        F.coalesce(F.col("restated"), F.lit(0)).cast("long").alias("restated"),
    )


def orphan_keys(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored keys with no valid delivery: row count and largest version per key."""
    delivered = valid.select(key_text("window_date").alias("partition_date"),
                             F.col("category").alias("static_partition")).distinct()
    per_key = stored.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.max("_version").alias("max_version"))
    return per_key.join(delivered, KEY, "left_anti")


def duplicate_keys(stored: DataFrame) -> DataFrame:
    """Stored keys held by two or more rows, with their count and largest version."""
    return stored.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("_version").alias("max_version")
    ).where(F.col("n_rows") >= 2)


def weekly_daily_reconciliation(weekly_current: DataFrame, daily_current: DataFrame,
                                anchor: str = "TUE") -> DataFrame:
    """Each current weekly key on an ``anchor`` weekday beside the sum of its seven daily values."""
    weeks = weekly_current.where(week_start("window_date", anchor) == F.col("window_date"))
    sums = daily_current.groupBy(
        "category", week_start("window_date", anchor).alias("window_date")
    ).agg(F.sum("value").alias("daily_sum"), F.count(F.lit(1)).alias("n_days"))
    joined = weeks.join(sums, ["category", "window_date"], "left")
    return joined.select(
        key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"),
        F.col("value").alias("weekly_value"), F.col("daily_sum").cast("long"),
        F.coalesce(F.col("n_days"), F.lit(0)).cast("long").alias("n_days"),
        (F.col("value") - F.col("daily_sum")).cast("long").alias("diff"),
    )


def value_anomalies(current: DataFrame, min_values: int = 8, threshold: float = 5.0) -> DataFrame:
    """Values farther than ``threshold`` median absolute deviations from their category's median.

    Medians are exact (``percentile`` interpolates, so an even count gives the
    mean of the two middle values).  Groups hold one value per day of a
    category, so they are bounded by the calendar, not by raw volume.
    """
    vals = current.where(F.col("value").isNotNull())
    med = vals.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("value").cast("double"), 0.5).alias("median")
    ).where(F.col("n") >= min_values)
    dev = vals.join(med, "category").withColumn("dev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy("category").agg(F.percentile("dev", 0.5).alias("mad"))
    scored = dev.join(mad, "category").where((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad")))
    return scored.select(
        key_text("window_date").alias("partition_date"), F.col("category").alias("static_partition"),
        "value", "median", "mad", ((F.col("value") - F.col("median")) / F.col("mad")).alias("score"),
    )


def missing_keys(grid: DataFrame, delivered: DataFrame) -> DataFrame:
    """Grid keys with no delivery; ``delivered`` holds ``window_date, category``."""
    have = delivered.select("window_date", F.col("category").alias("static_partition")).distinct()
    return grid.join(have, ["window_date", "static_partition"], "left_anti")


def week_readiness(weekly_grid: DataFrame, daily_current: DataFrame, weekly_valid: DataFrame,
                   anchor: str = "TUE") -> DataFrame:
    """Per weekly grid key: days present, whether a weekly delivery exists, and readiness."""
    days = daily_current.groupBy(
        F.col("category").alias("static_partition"), week_start("window_date", anchor).alias("window_date")
    ).agg(F.count_distinct("window_date").alias("days_present"))
    weekly = weekly_valid.select("window_date", F.col("category").alias("static_partition")).distinct() \
        .withColumn("has_weekly", F.lit(True))
    joined = weekly_grid.join(days, ["static_partition", "window_date"], "left").join(
        weekly, ["static_partition", "window_date"], "left")
    present = F.coalesce(F.col("days_present"), F.lit(0)).cast("long")
    has = F.coalesce(F.col("has_weekly"), F.lit(False))
    return joined.select(
        "partition_date", "static_partition", present.alias("days_present"), has.alias("has_weekly"),
        ((present == 7) & has).alias("ready"),
    )


def quality_report(valid_rows: DataFrame) -> DataFrame:
    """Per key with valid rows: distinct rows, rows with a NULL or negative value, and the verdict.

    ``valid_rows`` carries the delivered columns plus ``window_date`` and
    ``category``; exact copies collapse to one before counting.  A key passes
    with one distinct row whose value is present and not negative.
    """
    distinct = valid_rows.select(
        "window_date", "category", "partition_date", "static_partition", "start_time", "end_time",
        "value", "loaded_at", "load_id").distinct()
    report = check(distinct, {"bad_value": F.col("value") >= 0}, key=["window_date", "category"])
    return report.select(
        "window_date", key_text("window_date").alias("partition_date"),
        F.col("category").alias("static_partition"), "n_rows", "n_bad_value", "passed",
    )


def freshness(valid: DataFrame, categories: DataFrame, as_of_micros: int, max_lag_seconds: int) -> DataFrame:
    """Per declared category: latest window end, its lag at ``as_of`` and whether it is stale."""
    latest = valid.groupBy("category").agg(F.max("window_date").alias("last_day"))
    end_us = F.unix_date(F.date_add("last_day", 1)).cast("long") * F.lit(DAY_MICROS)
    out = categories.select("category").join(latest, "category", "left")
    lag = ((F.lit(as_of_micros) - end_us) / F.lit(1_000_000)).cast("long")
    return out.select(
        "category", F.timestamp_micros(end_us).alias("latest_end"), lag.alias("lag_seconds"),
        (F.col("last_day").isNull() | (lag > max_lag_seconds)).alias("stale"),
    )


def reconcile(left: DataFrame, right: DataFrame, measure: str = "value") -> DataFrame:
    """Per key in either side: row counts, totals of ``measure`` and whether both agree."""
    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*KEY).agg(
            F.count(F.lit(1)).alias(f"{tag}_count"), F.sum(measure).cast("long").alias(f"{tag}_total"))
    joined = side(left, "left").join(side(right, "right"), KEY, "full_outer")
    lc = F.coalesce(F.col("left_count"), F.lit(0)).cast("long")
    rc = F.coalesce(F.col("right_count"), F.lit(0)).cast("long")
    return joined.select(
        *KEY, lc.alias("left_count"), rc.alias("right_count"), "left_total", "right_total",
        ((lc == rc) & F.col("left_total").eqNullSafe(F.col("right_total"))).alias("matches"),
    )


def check(df: DataFrame, rules: dict[str, Column], key: list[str] = KEY, unique_key: bool = True) -> DataFrame:
    """Count rule violations per key.

    ``rules`` maps a rule name to a predicate that holds for good rows; a NULL
    result counts as a violation.  With ``unique_key`` a key held by more than
    one distinct row also fails.  Returns ``key``, ``n_rows``, one
    ``n_<rule>`` column per rule and ``passed``.
    """
    counts = [F.count_if(~F.coalesce(pred, F.lit(False))).alias(f"n_{name}") for name, pred in rules.items()]
    report = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    ok = F.lit(True)
    for name in rules:
        ok = ok & (F.col(f"n_{name}") == 0)
    if unique_key:
        ok = ok & (F.col("n_rows") == 1)
    return report.withColumn("passed", ok)


def gate(df: DataFrame, report: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Rows of ``df`` whose key passed the ``report`` of :func:`check`."""
    return df.join(report.where(F.col("passed")).select(*key), key, "left_semi")


def stale_versions(upstream: DataFrame, downstream: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Downstream keys that are absent or built from older input than upstream now holds.

    Both sides carry ``_version``, the largest load number a row was built
    from.  Returns ``key``, ``upstream_version`` and ``downstream_version``
    (NULL when the downstream key is absent).
    """
    up = upstream.groupBy(*key).agg(F.max("_version").alias("upstream_version"))
    down = downstream.groupBy(*key).agg(F.max("_version").alias("downstream_version"))
    joined = up.join(down, key, "left")
    return joined.where(F.col("downstream_version").isNull()
                        | (F.col("downstream_version") < F.col("upstream_version")))


def lifecycle_violations(rows: DataFrame, categories: DataFrame, source: str) -> DataFrame:
    """Rows of a category dated outside its life: before ``added_on`` or on/after ``retired_on``.

    ``rows`` carries ``window_date`` and a cleaned ``category``.  Returns one row
    per (category, side) with the count and the first and last offending day;
    ``side`` is ``before_added`` or ``after_retired``.
    """
    life = categories.select("category", "added_on", "retired_on")
    joined = rows.select("window_date", "category").join(life, "category")
    side = (F.when(F.col("window_date") < F.col("added_on"), F.lit("before_added"))
            .when(F.col("retired_on").isNotNull() & (F.col("window_date") >= F.col("retired_on")),
                  F.lit("after_retired")))
    flagged = joined.withColumn("side", side).where(F.col("side").isNotNull())
    return flagged.groupBy("category", "side").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("window_date").alias("first_day"),
        F.max("window_date").alias("last_day"),
    ).select(F.lit(source).alias("source_table"), "category", "side", "n_rows", "first_day", "last_day")
