"""Column-level building blocks; every function returns a ``pyspark.sql.Column``."""

from tidemark.functions.periods import (
    DAY_MICROS,
    WEEKDAY_NUMBER,
    bound_text,
    day_micros,
    epoch_seconds,
    instant,
    key_text,
    parse_key_date,
    utc_day,
    week_start,
)
from tidemark.functions.text import clean_code
from tidemark.functions.bounds import has_offset, parse_instant

__all__ = [
    "DAY_MICROS",
    "WEEKDAY_NUMBER",
    "bound_text",
    "clean_code",
    "day_micros",
    "epoch_seconds",
    "has_offset",
    "instant",
    "key_text",
    "parse_instant",
    "parse_key_date",
    "utc_day",
    "week_start",
]
