"""Cleaning of category codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a category code before it is compared.
CODE_PADDING = " \t"


def clean_code(code: Column | str) -> Column:
    """Trim spaces and tabs from both ends and upper-case; NULL stays NULL.

    No other folding is applied, so a full-width look-alike stays distinct from
    the ASCII code and is later reported as unknown.
    """
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.btrim(c, F.lit(CODE_PADDING)))
