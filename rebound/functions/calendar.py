"""Calendar expressions: ISO weekday, month start, period bands and day types.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Year tests are written as date ranges, which Parquet can push down.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Period bands of the recovery study: (label, first year, last year), both years
# inclusive; the first match wins and other years, or a missing date, are "Other".
# The second label uses an en dash (U+2013).
DEFAULT_BANDS: tuple[tuple[str, int, int], ...] = (
    ("2020 (drop)", 2020, 2020),
    ("2021–2025 (recovery)", 2021, 2025),
)
OTHER_BAND = "Other"

# ISO weekday numbers (Monday 1 .. Sunday 7) that make a weekend.
WEEKEND_DAYS: tuple[int, ...] = (6, 7)


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7 (``dayofweek`` would make Sunday 1)."""
    return (F.weekday(d) + F.lit(1)).cast("int")


def month_start(d: Column) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(d, "month")


def in_years(d: Column, first: int, last: int) -> Column:
    """``first <= year(d) <= last`` written as a date range so it can reach the scan."""
    return (d >= F.lit(_dt.date(first, 1, 1))) & (d <= F.lit(_dt.date(last, 12, 31)))


def period_band(d: Column, bands: Sequence[tuple[str, int, int]] = DEFAULT_BANDS,
                other: str = OTHER_BAND) -> Column:
    """Label a date by the first band whose year range holds it, else ``other``."""
    expr = None
    for label, first, last in bands:
        cond = in_years(d, first, last)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def day_type(d: Column, weekend: Sequence[int] = WEEKEND_DAYS) -> Column:
    """``Weekend`` for the given ISO weekdays, else ``Weekday`` (a NULL date too)."""
    return F.when(iso_weekday(d).isin(*weekend), F.lit("Weekend")).otherwise(F.lit("Weekday"))
