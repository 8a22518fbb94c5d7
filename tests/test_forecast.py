"""The 2026 forecast: arithmetic against pandas, and accuracy on held-out years."""

import calendar

import pandas as pd
from pyspark.sql import functions as F

from rebound.operators import forecast
from rebound.plans import forecast as plan


def test_forecast_arithmetic_matches_pandas(spark, data_dir):
    monthly = plan.mode_monthly_means(spark, f"{data_dir}/sf0.01")
    got = forecast.damped_seasonal_forecast(monthly, ["mode"], [2026], 0.5).toPandas()
    m = monthly.toPandas()
    values = {(r.mode, r.month.year, r.month.month): (r.avg_daily_riders, r.days) for r in m.itertuples() if r.days}
    assert len(got) == 72
    for row in got.itertuples():
        newer = older = 0
        for k in range(1, 13):
            year = 2026 if (row.mode, 2026, k) in values else 2025
            mean, days = values[row.mode, year, k]
            newer, older = newer + mean * days, older + values[row.mode, year - 1, k][0] * days
        daily = values[row.mode, 2025, row.month.month][0] * (1 + 0.5 * (newer / older - 1))
        days = calendar.monthrange(2026, row.month.month)[1]
        assert abs(row.forecast_avg_daily_riders - daily) < 1e-6 * daily
        assert abs(row.forecast_riders - daily * days) <= 0.51


def later_months_error(monthly, year, known):
    """Error from May on, with the first four months of the year observed or not."""
    seen = monthly.where((F.year("month") < year) | (F.month("month") <= 4) if known else F.year("month") < year)
    actual = monthly.where((F.year("month") == year) & (F.month("month") > 4) & (F.col("avg_daily_riders") > 0))
    predicted = forecast.damped_seasonal_forecast(seen.where(F.year("month") <= year), ["mode"], [year])
    error = F.abs(F.col("forecast_avg_daily_riders") / F.col("avg_daily_riders") - 1)
    return predicted.join(actual.select("mode", "month", "avg_daily_riders"), ["mode", "month"]).agg(F.avg(error)).first()[0]


def test_observed_months_improve_the_later_ones(spark, data_dir):
    monthly = plan.mode_monthly_means(spark, f"{data_dir}/sf0.01").cache()
    for year in (2023, 2024, 2025):
        assert later_months_error(monthly, year, True) < later_months_error(monthly, year, False) < 0.06


def test_forecast_covers_every_month_and_mode(spark, data_dir):
    out = plan.recovery_forecast_2026(spark, f"{data_dir}/sf0.01")
    assert out.count() == 72
    assert out.where(F.col("forecast_riders").isNull()).count() == 0


def test_backtest_reports_each_mode_and_year(spark, data_dir):
    rows = plan.forecast_backtest(spark, f"{data_dir}/sf0.01").collect()
    assert len(rows) == 18
    assert all(r.months > 0 for r in rows)
    assert sum(r.damped_mape_pct for r in rows) < sum(r.seasonal_naive_mape_pct for r in rows)
    for year in (2024, 2025):
        damped, naive = (sum(r[c] for r in rows if r.held_out_year == year) / 6 for c in ("damped_mape_pct", "seasonal_naive_mape_pct"))
        assert damped < naive and damped < 5


def test_backtest_scores_every_month_with_riders(spark, data_dir):
    scored = plan.forecast_backtest(spark, f"{data_dir}/sf0.01").collect()
    assert sum(r.months for r in scored) == 6 * 12 * 3
