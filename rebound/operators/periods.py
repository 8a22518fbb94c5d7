"""Calendar profiles and roll-ups of keyed daily series.

Each is one grouped aggregate, so Spark combines map-side before the shuffle:
a hot key (one agency or mode holding a third of all rows) is reduced in every
task before its partial results meet. Means are carried as exact sums and counts
and divided once at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions.calendar import WEEKEND_DAYS, day_type, iso_weekday, month_start
from rebound.functions.numeric import MICROS, quotient, to_micros


def measure_sums(total_col: str = "total", ratio_col: str = "pct_2019") -> list[Column]:
    """Exact partial sums behind the two means: riders and ratio millionths."""
    return [
        F.sum(total_col).alias("_riders_sum"),
        F.count(total_col).alias("_riders_n"),
        F.sum(to_micros(F.col(ratio_col))).alias("_micros_sum"),
        F.count(ratio_col).alias("_micros_n"),
    ]


def mean_riders() -> Column:
    return quotient(F.col("_riders_sum"), F.col("_riders_n"))


def mean_ratio() -> Column:
    """Mean ratio as a fraction (1.0 = the 2019 level)."""
    return quotient(F.col("_micros_sum"), F.col("_micros_n") * F.lit(MICROS))


def mean_percent() -> Column:
    """Mean ratio as a percent (100 = the 2019 level)."""
    return quotient(F.col("_micros_sum"), F.col("_micros_n") * F.lit(MICROS // 100))


_PARTIALS = ("_riders_sum", "_riders_n", "_micros_sum", "_micros_n")


def _with_any_measure(long: DataFrame, total_col: str, ratio_col: str, require_measure: bool) -> DataFrame:
    if not require_measure:
        return long
    return long.where(F.col(total_col).isNotNull() | F.col(ratio_col).isNotNull())


def seasonal_profile(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                     total_col: str = "total", ratio_col: str = "pct_2019",
                     require_measure: bool = False) -> DataFrame:
    """Mean riders and mean ratio per series, ISO weekday and month, pooled over all years.

    ``avg_pct_of_2019`` stays a fraction here (1.0 = 2019 level). A NULL date forms
    its own group. With ``require_measure``, rows with neither value are ignored, so
    groups holding only such rows vanish.
    """
    d = F.col(date_col)
    rows = _with_any_measure(long, total_col, ratio_col, require_measure)
    grouped = rows.groupBy(*keys, iso_weekday(d).alias("dow"), F.month(d).cast("int").alias("month"))
    return (grouped.agg(*measure_sums(total_col, ratio_col))
            .withColumns({"avg_riders": mean_riders(), "avg_pct_of_2019": mean_ratio()})
            .drop(*_PARTIALS))


def weekend_vs_weekday(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                       total_col: str = "total", ratio_col: str = "pct_2019",
                       weekend: Sequence[int] = WEEKEND_DAYS) -> DataFrame:
    """Mean percent of 2019, mean riders and row count per series and day type.

    ``n_days`` counts rows, NULL values and repeated rows included; a NULL date is
    a weekday. Holidays get no special treatment.
    """
    grouped = long.groupBy(*keys, day_type(F.col(date_col), weekend).alias("day_type"))
    return (grouped.agg(*measure_sums(total_col, ratio_col), F.count(F.lit(1)).alias("n_days"))
            .withColumns({"avg_pct_of_2019": mean_percent(), "avg_riders": mean_riders()})
            .select(*keys, "day_type", "avg_pct_of_2019", "avg_riders", "n_days"))


def monthly_series(long: DataFrame, keys: Sequence[str], date_col: str = "dte",
                   total_col: str = "total", ratio_col: str = "pct_2019",
                   require_measure: bool = False) -> DataFrame:
    """Summed riders and mean percent of 2019 per series and calendar month.

    Undated rows are dropped; partial months are not scaled and missing months
    are not filled. A month whose totals are all NULL has NULL riders, not 0.
    """
    d = F.col(date_col)
    rows = _with_any_measure(long.where(d.isNotNull()), total_col, ratio_col, require_measure)
    grouped = rows.groupBy(month_start(d).alias("month"), *keys)
    return (grouped.agg(*measure_sums(total_col, ratio_col))
            .withColumns({"riders": F.col("_riders_sum"), "avg_pct_of_2019": mean_percent()})
            .select("month", *keys, "riders", "avg_pct_of_2019"))
