"""Monthly levels of series, freed of which weekdays each month had or missed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.functions.calendar import iso_weekday, month_start

#: Fitting ends when no level moves by more than this share, or after so many passes.
PRECISION = 1e-13
PASSES = 20_000


def fit_levels(days: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Levels per month (row) that, times a factor per weekday (column), match both sets of sums.

    ``days`` counts the days of each month and weekday, ``totals`` sums their values. Rows
    and columns are matched in turns until both hold. The factors of the weekdays present
    average 1.
    """
    present = days.sum(0) > 0
    days, by_month, by_weekday = days[:, present].astype(float), totals.sum(1), totals[:, present].sum(0)
    factors, levels = np.ones(days.shape[1]), np.zeros(len(days))

    def share(sums: np.ndarray, fitted: np.ndarray) -> np.ndarray:
        return np.divide(sums, fitted, out=np.zeros_like(fitted), where=fitted > 0)

    for _ in range(PASSES):
        before, levels = levels, share(by_month, days @ factors)
        factors = share(by_weekday, levels @ days)
        size = factors.mean()
        if size == 0:
            break
        factors, levels = factors / size, levels * size
        if np.all(np.abs(levels - before) <= PRECISION * levels):
            break
    return levels


def monthly_levels(series: DataFrame, keys: Sequence[str], date_col: str = "dte", value_col: str = "total") -> DataFrame:
    """Per series and month, ``n_days`` with a value and ``riders_per_day``, the month's level.

    A day's expected value is its month's level times its weekday's factor. Months with a
    gap on quiet days, or with five Sundays, thus compare fairly with others. Days
    without a value are left out. Spark sums the days by month and weekday first, so a
    series reaches its task as seven numbers a month at most.
    """
    keys = list(keys)
    month, weekday = month_start(F.col(date_col)).alias("month"), iso_weekday(F.col(date_col)).alias("_weekday")
    valued = series.where(F.col(value_col).isNotNull() & F.col(date_col).isNotNull())
    sums = valued.groupBy(*keys, month, weekday).agg(
        F.count("*").alias("_days"), F.sum(F.col(value_col).cast("double")).alias("_total"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        months, place = np.unique(rows["month"].to_numpy(), return_inverse=True)
        days, totals = np.zeros((len(months), 7)), np.zeros((len(months), 7))
        cell = place, rows["_weekday"].to_numpy() - 1
        days[cell], totals[cell] = rows["_days"], rows["_total"]
        levels = pd.DataFrame({k: [rows[k].iat[0]] * len(months) for k in keys})
        levels["month"], levels["n_days"], levels["riders_per_day"] = months, days.sum(1).astype(int), fit_levels(days, totals)
        return levels

    schema = T.StructType([series.schema[k] for k in keys]).add("month", T.DateType()).add(
        "n_days", T.LongType()).add("riders_per_day", T.DoubleType())
    return sums.groupBy(*keys).applyInPandas(fit, schema)
