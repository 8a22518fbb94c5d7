"""Damped seasonal forecast of monthly ridership per series.

Recovery after a disruption levels off, so a straight-line trend overshoots.
The forecast for each calendar month of a target year starts from the same
month of the year before and applies a damped share of the series' growth:
``base * (1 + damping * (growth - 1))``. ``growth`` compares the newest value of each
calendar month with that of a year earlier, so months of the target year that have
been observed bring the trend up to date. Daily means are forecast, then scaled by
the days in the target month, and months count by their days with a total, so a
month that has only begun hardly moves the trend.

All target years come from one grouped aggregate over per-(series, month) partials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.calendar import month_start
from rebound.functions.numeric import MICROS, quotient, to_micros

DEFAULT_DAMPING = 0.5


def monthly_daily_means(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                        total_col: str = "total", ratio_col: str = "pct_2019") -> DataFrame:
    """Per series and month: riders, days with a total, mean daily riders and mean percent of 2019."""
    d = F.col(date_col)
    grouped = long.where(d.isNotNull()).groupBy(*keys, month_start(d).alias("month")).agg(
        F.sum(total_col).alias("riders"),
        F.count(total_col).alias("days"),
        F.sum(to_micros(F.col(ratio_col))).alias("_micros_sum"),
        F.count(ratio_col).alias("_micros_n"))
    return grouped.select(
        *keys, "month", "riders", "days",
        quotient(F.col("riders"), F.col("days")).alias("avg_daily_riders"),
        quotient(F.col("_micros_sum"), F.col("_micros_n") * F.lit(MICROS // 100)).alias("avg_pct_of_2019"))


def damped_seasonal_forecast(monthly: DataFrame, keys: Sequence[str], target_years: Sequence[int],
                             damping: float = DEFAULT_DAMPING, use_observed: bool = True) -> DataFrame:
    """Forecast each calendar month of each of ``target_years``, next to what was observed.

    ``monthly`` is the output of ``monthly_daily_means``; a year's forecast reads its rows
    of that year and the two before it. Months without a value a year earlier get no forecast.
    Without ``use_observed`` the target year's own rows don't enter the forecast, as for a
    year that is held out. ``last_year_avg_daily_riders`` is the value a year earlier,
    ``actual_riders``, ``actual_avg_daily_riders`` and ``actual_days`` are the month itself.
    """
    # A month serves the forecasts of its own year and of the next two.
    spread = monthly.withColumn("_ago", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))).withColumns(
        {"_year": F.year("month") + F.col("_ago"), "_moy": F.month("month")}).where(F.col("_year").isin(*target_years))
    own = F.struct("riders", "days", "avg_daily_riders", "avg_pct_of_2019")
    months = spread.groupBy(*keys, "_year", "_moy").agg(
        *[F.max(F.when(F.col("_ago") == ago, own)).alias(name) for ago, name in enumerate(("_now", "_base", "_prior"))])
    seen = F.lit(use_observed) & F.col("_now.avg_daily_riders").isNotNull()
    months = months.withColumns({"_newer": F.when(seen, F.col("_now")).otherwise(F.col("_base")),
                                 "_older": F.when(seen, F.col("_base")).otherwise(F.col("_prior"))})

    def factor(measure: str) -> Column:
        newer, older, days = F.col(f"_newer.{measure}"), F.col(f"_older.{measure}"), F.col("_newer.days")
        year = Window.partitionBy(*keys, "_year")
        both = newer.isNotNull() & older.isNotNull()
        growth = quotient(F.sum(F.when(both, newer * days)).over(year), F.sum(F.when(both, older * days)).over(year))
        return 1 + F.lit(float(damping)) * (F.coalesce(growth, F.lit(1.0)) - 1)

    month = F.make_date("_year", "_moy", F.lit(1))
    grown = months.withColumns({"_riders": factor("avg_daily_riders"), "_pct": factor("avg_pct_of_2019")})
    daily = F.greatest(F.col("_base.avg_daily_riders") * F.col("_riders"), F.lit(0.0))
    return grown.where(F.col("_base.avg_daily_riders").isNotNull()).select(
        month.alias("month"), *keys,
        F.round(daily * F.dayofmonth(F.last_day(month))).cast("long").alias("forecast_riders"),
        daily.alias("forecast_avg_daily_riders"),
        (F.col("_base.avg_pct_of_2019") * F.col("_pct")).alias("forecast_pct_of_2019"),
        F.col("_base.avg_daily_riders").alias("last_year_avg_daily_riders"),
        F.col("_now.riders").alias("actual_riders"), F.col("_now.avg_daily_riders").alias("actual_avg_daily_riders"),
        F.col("_now.days").alias("actual_days"))


def mean_absolute_percentage_error(predicted: str) -> Column:
    """Mean of ``|predicted - actual| / actual`` in percent over forecast rows, an aggregate.

    Compares column ``predicted`` with the actual mean daily riders. Each month counts by
    its days with a total, so a month with gaps or repeated days still takes part.
    """
    actual, days = F.col("actual_avg_daily_riders"), F.col("actual_days")
    error = F.when(actual > 0, F.abs(F.col(predicted) - actual) / actual)
    return F.sum(error * days) / F.sum(F.when(actual > 0, days)) * 100
