"""Partition grids: every window of a calendar paired with every category.

A grid is generated, not joined: each category row expands into its windows
with ``explode(sequence(...))``.  The work is spread over the category rows and
no pair is produced that is not part of the output.  Calendar bounds are
computed once from the definition's start, anchor, grace period and the
``as_of`` instant, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.periods import WEEKDAY_NUMBER, bound_text, key_text

GRID_COLUMNS = ["partition_date", "static_partition", "start_time", "end_time", "window_date"]

# Default calendars: days from 2025-05-01; weeks starting on Tuesdays from the
# first Tuesday on or after 2025-05-01; a partition is due one hour after its
# window ends; windows are listed as of 2025-09-01T01:00Z.
DEFAULT_START = _dt.date(2025, 5, 1)
DEFAULT_GRACE_MINUTES = 60
DEFAULT_AS_OF = _dt.datetime(2025, 9, 1, 1, 0, tzinfo=_dt.timezone.utc)
# Limit on the number of partition definitions handled by one grid job.
MAX_DEFINITIONS = 10_000


@dataclass(frozen=True)
class Calendar:
    """A calendar of windows: days (``anchor`` None) or weeks starting on ``anchor``."""

    start: _dt.date = DEFAULT_START
    anchor: str | None = None
    grace_minutes: int = DEFAULT_GRACE_MINUTES
    key_format: str = "%Y-%m-%d %H:%M:%S"

    @property
    def length_days(self) -> int:
        return 1 if self.anchor is None else 7

    def first_window(self) -> _dt.date:
        if self.anchor is None:
            return self.start
        # Python weekday(): Monday = 0; Spark dayofweek(): Sunday = 1.
        target = (WEEKDAY_NUMBER[self.anchor.upper()] - 2) % 7
        return self.start + _dt.timedelta(days=(target - self.start.weekday()) % 7)

    def last_window(self, as_of: _dt.datetime) -> _dt.date:
        """Latest window start whose end plus the grace period is at or before ``as_of``."""
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        limit = as_of.astimezone(_dt.timezone.utc) - _dt.timedelta(minutes=self.grace_minutes)
        return limit.date() - _dt.timedelta(days=self.length_days)

    def windows(self, as_of: _dt.datetime) -> tuple[_dt.date, _dt.date] | None:
        """First and last window start, or None when no window has ended."""
        first, last = self.first_window(), self.last_window(as_of)
        if first > last:
            return None
        last = first + _dt.timedelta(days=((last - first).days // self.length_days) * self.length_days)
        return first, last


DAILY = Calendar()
WEEKLY = Calendar(anchor="TUE")


def format_key(day: Column, key_format: str) -> Column:
    """Render a window start with a strftime-style ``key_format`` (``%Y %m %d %H %M %S``)."""
    if key_format == "%Y-%m-%d %H:%M:%S":
        return key_text(day)
    pieces: list[Column] = []
    i = 0
    while i < len(key_format):
        ch = key_format[i]
        if ch == "%" and i + 1 < len(key_format):
            code = key_format[i + 1]
            i += 2
            if code == "Y":
                pieces.append(F.lpad(F.year(day).cast("string"), 4, "0"))
            elif code == "m":
                pieces.append(F.lpad(F.month(day).cast("string"), 2, "0"))
            elif code == "d":
                pieces.append(F.lpad(F.dayofmonth(day).cast("string"), 2, "0"))
            elif code in "HMS":
                pieces.append(F.lit("00"))
            elif code == "%":
                pieces.append(F.lit("%"))
            else:
                raise ValueError(f"unsupported key format directive %{code}")
        else:
            pieces.append(F.lit(ch))
            i += 1
    return F.concat(*pieces)


def window_dates(calendar: Calendar, as_of: _dt.datetime) -> Column | None:
    """Array column of the calendar's ended window starts, or None when there are none."""
    span = calendar.windows(as_of)
    if span is None:
        return None
    first, last = span
    return F.sequence(F.lit(first), F.lit(last), F.expr(f"INTERVAL {calendar.length_days} DAYS"))


def grid(categories: DataFrame, calendar: Calendar = DAILY,
         as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every ended window of ``calendar`` times every declared category.

    Columns: ``partition_date, static_partition, start_time, end_time, window_date``.
    Empty, never an error, when no window has ended.
    """
    # Category codes are unique in the declared list, so no de-duplication (and no shuffle) is needed.
    cats = categories.select(F.col("category")).where(F.col("category").isNotNull())
    dates = window_dates(calendar, as_of)
    if dates is None:
        cats = cats.where(F.lit(False))
        dates = F.array().cast("array<date>")
    exploded = cats.select(F.col("category"), F.explode(dates).alias("window_date"))
    return exploded.select(
        format_key(F.col("window_date"), calendar.key_format).alias("partition_date"),
        F.col("category").alias("static_partition"),
        bound_text("window_date").alias("start_time"),
        bound_text(F.date_add("window_date", calendar.length_days)).alias("end_time"),
        F.col("window_date"),
    )


def calendars_of(defs: DataFrame, grain: str) -> list[tuple[str, Calendar]]:
    """Read the (small, fixed) partition definitions of one grain into calendars.

    Definitions are configuration, a handful of rows; the count is checked
    before they are brought to the driver.
    """
    rows = defs.where(F.col("grain") == grain).select(
        "def_name", "start_date", "week_anchor", "grace_minutes", "key_format"
    ).limit(MAX_DEFINITIONS + 1).collect()
    if len(rows) > MAX_DEFINITIONS:
        raise ValueError(f"more than {MAX_DEFINITIONS} partition definitions")
    out = []
    for r in sorted(rows, key=lambda r: r.def_name):
        if grain == "week" and (r.week_anchor or "").upper() not in WEEKDAY_NUMBER:
            raise ValueError(f"weekly definition {r.def_name!r} has no valid week_anchor")
        out.append((r.def_name, Calendar(
            start=r.start_date,
            anchor=None if grain == "day" else r.week_anchor,
            grace_minutes=int(r.grace_minutes or 0),
            key_format=r.key_format or "%Y-%m-%d %H:%M:%S",
        )))
    return out


def definition_grid(spark: SparkSession, defs: DataFrame, categories: DataFrame, grain: str,
                    as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Grid of every definition of ``grain`` (``day`` or ``week``), tagged with ``def_name``."""
    parts = [grid(categories, cal, as_of).select(F.lit(name).alias("def_name"), *GRID_COLUMNS)
             for name, cal in calendars_of(defs, grain)]
    if not parts:
        schema = "def_name string, partition_date string, static_partition string, start_time string, " \
                 "end_time string, window_date date"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_categories(categories: DataFrame, first_day: _dt.date = _dt.date(2025, 5, 1),
                      last_day: _dt.date = _dt.date(2025, 8, 31)) -> DataFrame:
    """(day, category) for each day in [first_day, last_day] on which the category is in use.

    In use: ``added_on`` on or before the day and ``retired_on`` NULL or after it.
    The ``active`` flag is not consulted.
    """
    lo = F.greatest(F.col("added_on"), F.lit(first_day))
    hi = F.least(F.lit(last_day), F.coalesce(F.date_sub("retired_on", 1), F.lit(last_day)))
    spans = categories.where(F.col("category").isNotNull() & F.col("added_on").isNotNull()).select(
        "category", lo.alias("lo"), hi.alias("hi")
    ).where(F.col("lo") <= F.col("hi"))
    return spans.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAYS"))).alias("day"), "category"
    )
