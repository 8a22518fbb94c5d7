"""Exact arithmetic for means, thresholds and rounding.

Ratios arrive as ``decimal(18,6)`` and totals as whole numbers. A mean computed
by ``avg`` in doubles can land a hair off an exact threshold (4 against a mean of
20/6 gives 0.19999999999999996) or off a rounding half. So every mean here is
carried as an exact integer sum and count, decisions are made in integers, and a
value is divided only once, at the end, as two exact doubles. The quotient of two
integers below 2**53 is then correctly rounded, the same in any IEEE engine.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Millionths in one unit of a decimal(18,6) ratio.
MICROS = 1_000_000


def to_micros(ratio: Column) -> Column:
    """A decimal(18,6) ratio as an exact count of millionths (bigint)."""
    return (ratio * F.lit(MICROS)).cast("long")


def quotient(num: Column, den: Column) -> Column:
    """``num / den`` as a double from one division of exact operands; NULL if ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def int_div(num: Column, den: Column) -> Column:
    """Floor division of integers without a rounded intermediate (``den > 0``)."""
    return F.call_function("div", num - F.pmod(num, den), den)


def round_quotient(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, half away from zero, as a double.

    Rounds in integers, ``(2*|num|*10^k + den) div (2*den)``, restores the sign,
    and only then divides by ``10^k``. NULL when ``den`` is not positive.
    """
    scale = 10**places
    magnitude = int_div(F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, signed.cast("double") / F.lit(float(scale)))


def threshold_parts(threshold: float | str | Fraction) -> tuple[int, int]:
    """A threshold such as 0.2 as an exact fraction ``(p, q)``, here ``(1, 5)``."""
    frac = Fraction(str(threshold)) if not isinstance(threshold, Fraction) else threshold
    return frac.numerator, frac.denominator


def micros_percent(micros: Column) -> Column:
    """A ratio in millionths as a percent (``100 * ratio``), exactly divided once."""
    return micros.cast("double") / F.lit(10_000.0)
