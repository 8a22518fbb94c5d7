"""Recovery milestones: when a series' smoothed ratio to 2019 climbs back to set levels.

The smoothed ratio is the centered seven-row mean of the daily ratio, the same
frame as the anomaly moving average. A series' trough is its earliest day with
the least smoothed ratio; a milestone is the first day on or after the trough
whose smoothed ratio reaches the level. Measuring from the trough keeps days
before a disruption, already at the 2019 level, from counting as recovery.

Everything runs in one partitioning by the series keys: the frame, the trough
(a whole-series window aggregate) and the per-series result (a grouped
aggregate on the same keys, so no further shuffle). A daily series holds at
most one row per day, so no partition grows with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.numeric import MICROS, quotient, to_micros
from rebound.operators.anomalies import DEFAULT_RADIUS, centered_frame

# Percent-of-2019 levels reported by default.
DEFAULT_LEVELS = (50, 75, 90)


def recovery_milestones(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                        ratio_col: str = "pct_2019", order_col: str = "total",
                        levels: Sequence[int] = DEFAULT_LEVELS,
                        radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Per series with a smoothed ratio: ``trough_date``, ``trough_pct`` and ``reached_<level>_on``.

    A smoothed ratio reaches ``level`` percent when ``sum * 100 >= level * count``
    over the frame's millionths, an exact integer test. ``reached_<level>_on`` is
    NULL when the series never gets there after its trough. ``trough_pct`` is the
    unrounded smoothed ratio at the trough as a percent. Undated rows are ignored.
    """
    dated = long.where(F.col(date_col).isNotNull())
    frame = centered_frame(keys, date_col, order_col, radius)
    micros = to_micros(F.col(ratio_col))
    framed = dated.withColumns({"_s": F.sum(micros).over(frame), "_n": F.count(micros).over(frame)})
    smoothed = framed.where(F.col("_n") > 0).withColumn(
        "_mean", quotient(F.col("_s"), F.col("_n") * F.lit(MICROS)))
    # Doubles from one division of exact integers order exactly like the fractions.
    lowest = F.struct(F.col("_mean"), F.col(date_col).alias("day"), F.col("_s").alias("s"), F.col("_n").alias("n"))
    with_trough = smoothed.withColumn("_trough", F.min(lowest).over(Window.partitionBy(*keys)))
    after = F.col(date_col) >= F.col("_trough.day")
    reached = [
        F.min(F.when(after & (F.col("_s") * F.lit(100) >= F.col("_n") * F.lit(level * MICROS)),
                     F.col(date_col))).alias(f"reached_{level}_on")
        for level in levels
    ]
    out = with_trough.groupBy(*keys).agg(F.min("_trough").alias("_trough"), *reached)
    return out.select(
        *keys, F.col("_trough.day").alias("trough_date"),
        quotient(F.col("_trough.s"), F.col("_trough.n") * F.lit(MICROS // 100)).alias("trough_pct"),
        *[f"reached_{level}_on" for level in levels])
