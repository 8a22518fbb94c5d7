"""Comparison against 2019 and rebasing of series to a baseline window.

Indexed recovery rebases each series so that the mean of its baseline window is
100. The anchor is the series' first date in the anchor year, else its first date
overall, even when that day's value is missing. The window is ``anchor_days``
calendar days from the anchor: gaps and NULL values shrink the sample and never
extend the window. A series with no value in its window has no output; a
non-positive baseline keeps the rows with a NULL index.

Anchor and baseline are whole-series window aggregates over one partitioning by
the series keys: one scan and one shuffle, with no join back to a per-series
lookup table that could grow as large as the series count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.calendar import in_years, period_band
from rebound.functions.numeric import MICROS, quotient, to_micros

DEFAULT_ANCHOR_YEAR = 2020
DEFAULT_BASELINE_DAYS = 10


def anchor_expr(date: Column, anchor_year: int) -> tuple[Column, Column]:
    """(first date in the anchor year, first date overall) as aggregate expressions."""
    return F.min(F.when(in_years(date, anchor_year, anchor_year), date)), F.min(date)


def anchor_dates(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                 anchor_year: int = DEFAULT_ANCHOR_YEAR) -> DataFrame:
    """Per series with a dated row: ``anchor_dte``, the first date in the anchor year, else the first date."""
    in_year, first = anchor_expr(F.col(date_col), anchor_year)
    return (long.groupBy(*keys).agg(F.coalesce(in_year, first).alias("anchor_dte"))
            .where(F.col("anchor_dte").isNotNull()))


def with_baseline(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                  value_col: str = "total", anchor_year: int = DEFAULT_ANCHOR_YEAR,
                  days: int = DEFAULT_BASELINE_DAYS) -> DataFrame:
    """Attach ``anchor_dte`` and the exact baseline sum and count to every row."""
    series = Window.partitionBy(*keys)
    date = F.col(date_col)
    in_year, first = anchor_expr(date, anchor_year)
    anchored = long.withColumn("anchor_dte", F.coalesce(in_year.over(series), first.over(series)))
    in_window = ((date >= F.col("anchor_dte")) & (date < F.date_add(F.col("anchor_dte"), days))
                 & F.col(value_col).isNotNull())
    windowed = F.when(in_window, F.col(value_col))
    return anchored.withColumns({
        "_base_sum": F.sum(windowed).over(series),
        "_base_count": F.count(windowed).over(series),
    })


def baseline_means(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                   value_col: str = "total", anchor_year: int = DEFAULT_ANCHOR_YEAR,
                   days: int = DEFAULT_BASELINE_DAYS) -> DataFrame:
    """Per series with a value in its window: ``base_total``, the mean over the window."""
    in_year, first = anchor_expr(F.col(date_col), anchor_year)
    anchors = long.groupBy(*keys).agg(F.coalesce(in_year, first).alias("_anchor"))
    date = F.col(date_col)
    rows = long.join(anchors, list(keys)).where(
        (date >= F.col("_anchor")) & (date < F.date_add(F.col("_anchor"), days))
        & F.col(value_col).isNotNull())
    return rows.groupBy(*keys).agg(
        quotient(F.sum(value_col), F.count(value_col)).alias("base_total"))


def indexed_recovery(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                     value_col: str = "total", anchor_year: int = DEFAULT_ANCHOR_YEAR,
                     days: int = DEFAULT_BASELINE_DAYS,
                     out_col: str = "index_baseline100") -> DataFrame:
    """Every row of each series that has a baseline, with ``100 * value / baseline``.

    The index is ``100 * value * n / s`` for window sum ``s`` over ``n`` values:
    one division of exact integers. It is NULL when the value is NULL or the
    baseline is not positive. Not rounded.
    """
    based = with_baseline(long, keys, date_col, value_col, anchor_year, days)
    s, n, value = F.col("_base_sum"), F.col("_base_count"), F.col(value_col)
    index = F.when((s > 0) & value.isNotNull(), quotient(value * n * F.lit(100), s))
    return (based.where(n > 0).withColumn(out_col, index)
            .drop("anchor_dte", "_base_sum", "_base_count"))


def compare_to_2019(long: DataFrame, ratio_col: str = "pct_2019", date_col: str = "dte",
                    bands=None) -> DataFrame:
    """Add ``pct_of_2019`` (``100 * ratio``), ``pct_change_vs_2019`` (``100 * (ratio - 1)``) and ``period_band``.

    The ratio is a fraction, 1.0 meaning equal to the comparable 2019 day. Both
    percents are one exact division of the ratio's millionths; not rounded.
    """
    micros = to_micros(F.col(ratio_col))
    band = period_band(F.col(date_col)) if bands is None else period_band(F.col(date_col), bands)
    return long.withColumns({
        "pct_of_2019": micros.cast("double") / F.lit(MICROS / 100),
        "pct_change_vs_2019": (micros - F.lit(MICROS)).cast("double") / F.lit(MICROS / 100),
        "period_band": band,
    }).drop(ratio_col)
