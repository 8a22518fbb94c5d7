"""Runs of missing days inside keyed daily series.

Row-based windows such as the centered moving average span date gaps, so a gap
shifts which days share a frame. This operator lists each maximal run of missing
calendar days strictly between two days a series has, using ``lead`` over the
series' own window: no calendar table is generated and nothing is exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def date_gaps(series: DataFrame, keys: Sequence[str], date_col: str = "dte") -> DataFrame:
    """``(keys..., gap_start, gap_end, days)`` for each run of missing days in a series.

    A day is present if the series has a row for it, whatever its values.
    """
    d = F.col(date_col)
    dated = series.where(d.isNotNull()).select(*keys, d.alias("_day"))
    with_next = dated.withColumn("_next", F.lead("_day").over(Window.partitionBy(*keys).orderBy("_day")))
    gaps = with_next.where(F.datediff("_next", "_day") > 1)
    return gaps.select(
        *keys,
        F.date_add("_day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "_day") - 1).cast("int").alias("days"))
