"""Calendar arithmetic on Spark columns.

Every function here is independent of ``spark.sql.session.timeZone``: days are
``DateType`` values, instants are compared through ``unix_micros`` and texts are
built from the ISO form of a date, so the same data gives the same windows in
any session.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
DAY_SECONDS = 86_400

# Spark's dayofweek() numbering of the weekday anchors: Sunday = 1 ... Saturday = 7.
WEEKDAY_NUMBER = {"SUN": 1, "MON": 2, "TUE": 3, "WED": 4, "THU": 5, "FRI": 6, "SAT": 7}

# Text of a partition key and of a window bound for a midnight window start.
KEY_SUFFIX = " 00:00:00"
BOUND_SUFFIX = "T00:00:00+00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_MICROS)).cast("int"))


def week_start(day: Column | str, anchor: str | Column = "TUE") -> Column:
    """The latest ``anchor`` weekday on or before ``day`` (the day itself if it is one).

    ``anchor`` is a weekday code (``MON`` .. ``SUN``) or a column holding one.
    """
    d = _col(day)
    if isinstance(anchor, str):
        number = F.lit(WEEKDAY_NUMBER[anchor.upper()])
    else:
        number = weekday_number(anchor)
    return F.date_sub(d, F.pmod(F.dayofweek(d) - number, F.lit(7)))


def weekday_number(code: Column) -> Column:
    """Map a weekday code column (``MON`` .. ``SUN``) to Spark's dayofweek numbering."""
    expr = F.lit(None).cast("int")
    for name, number in WEEKDAY_NUMBER.items():
        expr = F.when(F.upper(code) == name, F.lit(number)).otherwise(expr)
    return expr


def key_text(day: Column | str) -> Column:
    """Partition key text ``YYYY-MM-DD 00:00:00`` of a window starting at ``day``."""
    return F.concat(_col(day).cast("string"), F.lit(KEY_SUFFIX))


def bound_text(day: Column | str) -> Column:
    """ISO 8601 bound ``YYYY-MM-DDT00:00:00+00:00`` of midnight UTC on ``day``."""
    return F.concat(_col(day).cast("string"), F.lit(BOUND_SUFFIX))


def day_micros(day: Column | str) -> Column:
    """Microseconds since the epoch of midnight UTC on ``day``."""
    return F.unix_date(_col(day)).cast("long") * F.lit(DAY_MICROS)


def epoch_seconds(day: Column | str) -> Column:
    """Seconds since 1970-01-01 UTC of midnight on ``day``; 64-bit, exact beyond 2038."""
    return F.unix_date(_col(day)).cast("long") * F.lit(DAY_SECONDS)


def parse_key_date(key: Column | str) -> Column:
    """The date of a key that reads exactly ``YYYY-MM-DD 00:00:00`` and names a real day, else NULL."""
    k = _col(key)
    shaped = k.rlike(r"^\d{4}-\d{2}-\d{2} 00:00:00$")
    return F.when(shaped, F.substring(k, 1, 10).try_cast("date"))


def instant(value: _dt.datetime | _dt.date | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, whatever the session time zone.

    Accepts an aware or naive ``datetime`` (naive means UTC), a ``date``
    (midnight UTC) or an ISO 8601 text (no offset means UTC).
    """
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int((value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def instant_micros(value: _dt.datetime | _dt.date | str) -> int:
    """Microseconds since the epoch of a UTC instant given as for :func:`instant`."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return int((value - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
