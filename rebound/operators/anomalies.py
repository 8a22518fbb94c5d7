"""Centered moving averages and anomaly flags over keyed daily series.

The moving average is row-based: the mean of the non-NULL values among a row and
up to ``radius`` rows on each side, in date order within its series. Frames span
date gaps and shrink at the series ends; a NULL value takes a slot but no share
of the mean. The window is partitioned by the series keys, so a series is the unit
of work: adding series adds parallelism, and a daily series holds at most a few
thousand rows, whatever the size of the table.

The mean is carried as an exact sum and count, so the threshold test and the
rounding of the percent deviation are decided in integers (see
``rebound.functions.numeric``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.numeric import quotient, round_quotient, threshold_parts

DEFAULT_RADIUS = 3
DEFAULT_THRESHOLD = 0.2

_SUM = "_ma_sum"
_COUNT = "_ma_count"


def centered_frame(keys: Sequence[str], date_col: str = "dte", value_col: str = "total",
                   radius: int = DEFAULT_RADIUS):
    """Rows ``-radius .. +radius`` around each row, by date (NULL dates last) within a series.

    A series should hold one row per date. Where a date repeats, the rows are put
    in value order (NULL last) so that the result is still deterministic.
    """
    return (Window.partitionBy(*keys)
            .orderBy(F.col(date_col).asc_nulls_last(), F.col(value_col).asc_nulls_last())
            .rowsBetween(-radius, radius))


def with_moving_sum(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                    value_col: str = "total", radius: int = DEFAULT_RADIUS) -> DataFrame:
    """Attach the exact frame sum and non-NULL count behind the moving average."""
    w = centered_frame(keys, date_col, value_col, radius)
    return long.withColumns({_SUM: F.sum(value_col).over(w), _COUNT: F.count(value_col).over(w)})


def moving_average(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                   value_col: str = "total", radius: int = DEFAULT_RADIUS,
                   out_col: str = "ma7") -> DataFrame:
    """Every row with its centered moving average ``out_col`` (NULL if the frame has no value)."""
    framed = with_moving_sum(long, keys, date_col, value_col, radius)
    return framed.withColumn(out_col, quotient(F.col(_SUM), F.col(_COUNT))).drop(_SUM, _COUNT)


def _deviation_columns(value: Column, s: Column, n: Column, threshold) -> dict[str, Column]:
    p, q = threshold_parts(threshold)
    dev = value * n - s  # n * (value - mean), exact
    positive_mean = s > 0  # n > 0 whenever s is not NULL
    return {
        "ma7": quotient(s, n),
        "delta": F.when(value.isNotNull(), quotient(dev, n)),
        "pct_delta": F.when(value.isNotNull() & positive_mean,
                            round_quotient(dev * F.lit(100), s, 1)),
        "is_anomaly": F.coalesce(
            positive_mean & value.isNotNull() & (F.abs(dev) * F.lit(q) >= s * F.lit(p)),
            F.lit(False)),
    }


def flag_anomalies(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                   value_col: str = "total", radius: int = DEFAULT_RADIUS,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Every row with ``ma7``, ``delta``, ``pct_delta`` and ``is_anomaly``.

    ``delta`` is ``total - ma7``; ``pct_delta`` is ``100 * delta / ma7`` rounded to
    one place, half away from zero, and is NULL unless the total is present and the
    mean is positive. ``is_anomaly`` is true exactly when ``|total - ma7| >=
    threshold * ma7`` with a positive mean, tested in exact arithmetic; it is never
    NULL. Scaling a series by a positive integer changes no flag.
    """
    framed = with_moving_sum(long, keys, date_col, value_col, radius)
    cols = _deviation_columns(F.col(value_col), F.col(_SUM), F.col(_COUNT), threshold)
    return framed.withColumns(cols).drop(_SUM, _COUNT)


def anomaly_summary(flags: DataFrame, keys: Sequence[str], flag_col: str = "is_anomaly") -> DataFrame:
    """Per series: ``anomaly_days``, ``total_days`` (all rows) and their share in percent.

    The share is rounded to two places, half away from zero.
    """
    counts = flags.groupBy(*keys).agg(
        F.count_if(F.col(flag_col)).alias("anomaly_days"),
        F.count(F.lit(1)).alias("total_days"))
    return counts.withColumn(
        "pct_days_anomalous",
        round_quotient(F.col("anomaly_days") * F.lit(100), F.col("total_days"), 2))


def keep_series_with_values(long: DataFrame, keys: Sequence[str], value_col: str = "total") -> DataFrame:
    """Drop series whose values are all NULL (same partitioning as the series windows)."""
    present = F.count(value_col).over(Window.partitionBy(*keys))
    return long.withColumn("_present", present).where(F.col("_present") > 0).drop("_present")
