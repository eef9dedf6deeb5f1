"""Distribution summaries: quantiles with bounded memory, computed the same way for groups of any size.

One aggregation keeps a sketch of fixed size per group and reads its values at
evenly spaced ranks.  The two order statistics around a quantile are picked
from these and interpolated, so small groups get the exact interpolated
quantile and large ones an error of a small share of a rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ACCURACY = 20_000
# Evenly spaced ranks at which each group's values are read.
STEPS = 2_000


def quantiles(df: DataFrame, keys: list[str], value: Column, probs: dict[str, float],
              count_name: str = "n", accuracy: int = ACCURACY) -> DataFrame:
    """Per group of ``keys``: the row count and one column per entry of ``probs`` (name -> quantile)."""
    ranks = [i / STEPS for i in range(STEPS + 1)]
    groups = df.select(*keys, value.cast("double").alias("_v")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name), F.count("_v").alias("_n"),
        F.percentile_approx("_v", ranks, accuracy).alias("_at"))

    def ordered(k: Column) -> Column:
        """The k-th smallest value, counted from 1."""
        return F.get("_at", F.floor(k * STEPS / F.col("_n")).cast("int"))

    def quantile(p: float) -> Column:
        place = F.lit(p) * (F.col("_n") - 1)
        low = ordered(F.floor(place) + 1)
        return low + (place - F.floor(place)) * (ordered(F.ceil(place) + 1) - low)

    return groups.select(*keys, count_name, *[quantile(p).alias(name) for name, p in probs.items()])
