"""Parsing of ISO 8601 window bounds into instants.

Deliveries write bounds as ``2025-05-06T00:00:00+00:00``, without an offset
(read as UTC), or in another offset for the same instant.  Comparing the texts
would treat equal instants as different, so bounds are parsed to TIMESTAMP
values first and compared as instants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, time with optional fraction, optional offset (Z, +HH:MM or +HHMM).
_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}:?\d{2})?$"
_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def has_offset(text: Column | str) -> Column:
    """True when an ISO 8601 text carries an explicit offset or ``Z``."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_extract(t, _ISO, 3) != F.lit(""), F.lit(False)) & t.rlike(_ISO)


def parse_instant(text: Column | str) -> Column:
    """TIMESTAMP instant denoted by an ISO 8601 text; no offset means UTC; NULL if unreadable."""
    t = F.col(text) if isinstance(text, str) else text
    offset = F.regexp_extract(t, _ISO, 3)
    offset = F.when(offset == "", F.lit("Z")).otherwise(
        F.regexp_replace(offset, r"^([+-]\d{2})(\d{2})$", "$1:$2")
    )
    normal = F.concat(F.regexp_extract(t, _ISO, 1), F.lit("T"), F.regexp_extract(t, _ISO, 2), offset)
    return F.when(t.rlike(_ISO), F.try_to_timestamp(normal, F.lit(_PATTERN)))
