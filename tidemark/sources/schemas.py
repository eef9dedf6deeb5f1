"""Declared schemas of the input tables and of the layers this package writes.

Inputs are always read with these schemas, never inferred: inference would
re-type values and a changed upstream file would silently change the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CATEGORIES = _struct(("category", S), ("label", S), ("active", B), ("added_on", D), ("retired_on", D))

PARTITION_DEFS = _struct(
    ("def_name", S), ("grain", S), ("start_date", D), ("week_anchor", S),
    ("key_format", S), ("grace_minutes", I), ("cron", S),
)

RAW_FEED = _struct(
    ("partition_date", S), ("static_partition", S), ("start_time", S), ("end_time", S),
    ("value", L), ("loaded_at", TS), ("load_id", L),
)

READINGS = _struct(
    ("reading_id", L), ("category", S), ("event_time", TS), ("amount", L),
    ("feed", S), ("source", S), ("ingested_at", TS), ("note", S),
)

MART_STATE = _struct(
    ("partition_date", S), ("static_partition", S), ("start_time", S), ("end_time", S),
    ("value", L), ("window_date", D), ("_version", L),
)

LOAD_RUNS = _struct(
    ("run_id", L), ("asset", S), ("partition_date", S), ("static_partition", S), ("status", S),
    ("attempt", I), ("started_at", TS), ("finished_at", TS), ("rows_written", L), ("error", S),
)

BACKFILL_REQUESTS = _struct(
    ("request_id", L), ("asset", S), ("range_start", D), ("range_end", D),
    ("categories", T.ArrayType(S, True)), ("requested_at", TS), ("reason", S),
)

INPUTS = {
    "categories": CATEGORIES,
    "partition_defs": PARTITION_DEFS,
    "daily_raw": RAW_FEED,
    "weekly_raw": RAW_FEED,
    "readings": READINGS,
    "daily_mart_state": MART_STATE,
    "load_runs": LOAD_RUNS,
    "backfill_requests": BACKFILL_REQUESTS,
}

# Layers written by this package.  Every stored layer carries ``window_date``
# (the window start and the only directory partition column) and ``_version``
# (the largest load number among the rows it was built from).
KEY = ["partition_date", "static_partition"]
STORED_EXTRA = [("window_date", D), ("_version", L)]

RAW_LAYER = _struct(
    ("partition_date", S), ("static_partition", S), ("start_time", S), ("end_time", S), ("value", L),
    *STORED_EXTRA,
)
WEEKLY_MART_LAYER = _struct(
    ("partition_date", S), ("static_partition", S), ("start_time", S), ("end_time", S),
    ("weekly_value", L), ("daily_sum", L), *STORED_EXTRA,
)
EXPORT_LAYER = _struct(
    ("partition_date", S), ("static_partition", S), ("export_time", S),
    ("total_value", L), ("record_count", L), *STORED_EXTRA,
)
QUARANTINE_LAYER = _struct(
    ("feed", S), ("partition_date", S), ("static_partition", S), ("start_time", S), ("end_time", S),
    ("value", L), ("loaded_at", TS), ("load_id", L), ("reason", S), ("window_date", D),
)
READINGS_LAYER = _struct(
    ("reading_id", L), ("category", S), ("event_time", TS), ("amount", L), ("feed", S),
    ("source", S), ("ingested_at", TS), ("note", S), ("category_clean", S), ("status", S),
    ("event_day", D),
)

# The stored raw layer also keeps the delivery time, so a late delivery with an
# older ``loaded_at`` never replaces a newer one, whatever order loads run in.
RAW_LOAD_LAYER = _struct(
    ("partition_date", S), ("static_partition", S), ("start_time", S), ("end_time", S), ("value", L),
    ("loaded_at", TS), *STORED_EXTRA,
)

LAYERS = {
    "raw_load": RAW_LOAD_LAYER,
    "raw": RAW_LAYER,
    "weekly_mart": WEEKLY_MART_LAYER,
    "export": EXPORT_LAYER,
    "quarantine": QUARANTINE_LAYER,
    "readings": READINGS_LAYER,
}


def raw_columns() -> list[str]:
    """Columns of the raw, staging and daily mart layers as queries return them."""
    return ["partition_date", "static_partition", "start_time", "end_time", "value"]
