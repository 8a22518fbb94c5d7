"""Complete keyed daily series: one row per calendar day, missing values estimated.

Row-based windows and monthly sums suffer from gaps. Here each row of a series
is expanded over the days up to the next one, so no calendar table is joined, and a
missing value is estimated from the nearest reported values of the same weekday.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.calendar import iso_weekday


def every_day(series: DataFrame, keys: Sequence[str], date_col: str = "dte", value_col: str = "total") -> DataFrame:
    """``(keys..., date, value)`` for each day from a series' first to its last, NULL where it has no row."""
    following = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    dated = series.where(F.col(date_col).isNotNull()).select(
        *keys, F.col(date_col).alias("_own"), F.col(value_col).alias("_value"), following.alias("_next"))
    # The row of a repeated date stands for that day alone.
    until = F.greatest("_own", F.date_sub("_next", 1))
    spread = dated.withColumn(date_col, F.explode(F.sequence("_own", until)))
    return spread.select(*keys, date_col, F.when(F.col(date_col) == F.col("_own"), F.col("_value")).alias(value_col))


def fill_by_weekday(series: DataFrame, keys: Sequence[str], date_col: str = "dte", value_col: str = "total",
                    out_col: str = "filled_total") -> DataFrame:
    """Every day of a series with its value, or an estimate where that is missing.

    The estimate is the mean of the nearest earlier and the nearest later reported value
    of the same weekday, or the only one of them; NULL if the weekday has none. Estimates
    never rest on other estimates.
    """
    weekday = Window.partitionBy(*keys, "_weekday")
    # Both frames grow from their first row, so each is one pass over a series.
    earlier = F.last(value_col, ignorenulls=True).over(weekday.orderBy(F.col(date_col).asc()))
    later = F.last(value_col, ignorenulls=True).over(weekday.orderBy(F.col(date_col).desc()))
    days = every_day(series, keys, date_col, value_col).withColumn("_weekday", iso_weekday(F.col(date_col)))
    near = days.withColumns({"_earlier": earlier.cast("double"), "_later": later.cast("double")})
    estimate = F.coalesce((F.col("_earlier") + F.col("_later")) / 2, "_earlier", "_later")
    return near.select(*keys, date_col, value_col, F.coalesce(F.col(value_col).cast("double"), estimate).alias(out_col))
