"""Forecast of 2026 monthly ridership per mode, from the wide daily table.

The monthly series of the wide table feeds a damped seasonal forecast (see
``rebound.operators.forecast``). Months of the target year already observed update
the trend and carry their actual riders next to the forecast, for monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.operators import forecast, reshape
from rebound.sources.tables import read_wide_daily

TARGET_YEAR = 2026


def mode_monthly_means(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_daily_means(reshape.unpivot_measures(read_wide_daily(spark, root)), ["mode"])


def recovery_forecast(spark: SparkSession, root: str, target_year: int = TARGET_YEAR,
                      damping: float = forecast.DEFAULT_DAMPING) -> DataFrame:
    """Forecast riders and percent of 2019 per mode for each month of ``target_year``."""
    predicted = forecast.damped_seasonal_forecast(mode_monthly_means(spark, root), ["mode"], [target_year], damping)
    return predicted.select(
        "month", "mode", "forecast_riders", "forecast_avg_daily_riders", "forecast_pct_of_2019", "actual_riders")


def recovery_forecast_2026(spark: SparkSession, root: str) -> DataFrame:
    """Monthly riders per mode forecast for 2026 from the monthly series."""
    return recovery_forecast(spark, root, TARGET_YEAR)


def forecast_backtest(spark: SparkSession, root: str, years: tuple[int, ...] = (2023, 2024, 2025),
                      damping: float = forecast.DEFAULT_DAMPING) -> DataFrame:
    """Held-out accuracy per mode: each year forecast from the years before it.

    Reports the mean absolute percentage error of the damped forecast next to
    the plain seasonal-naive one (last year's same month), weighted by observed
    days, so the damping can be assessed on the data itself.
    """
    held_out = forecast.damped_seasonal_forecast(
        mode_monthly_means(spark, root), ["mode"], years, damping, use_observed=False)
    scored = held_out.where("actual_avg_daily_riders > 0").groupBy(F.year("month").alias("held_out_year"), "mode")
    return scored.agg(
        F.count(F.lit(1)).alias("months"),
        forecast.mean_absolute_percentage_error("forecast_avg_daily_riders").alias("damped_mape_pct"),
        forecast.mean_absolute_percentage_error("last_year_avg_daily_riders").alias("seasonal_naive_mape_pct"))
