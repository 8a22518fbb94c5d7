"""Spells of days on which many members of a group fall below their usual level together.

A member's usual level on a day is the mean of its values one and two weeks before and
after. One low member may be a data fault; several at once point to the group's service.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebound.functions.numeric import quotient, threshold_parts

LOW_SHARE = 0.8
LEAST_LOW = 2
LEAST_LOW_SHARE = 0.5
WEEKS = 2
# A shortfall against a mean of one to four values is a whole number of twelfths.
_UNITS = 12


def against_usual(series: DataFrame, keys: Sequence[str], date_col: str = "dte", value_col: str = "total",
                  low_share: float | str | Fraction = LOW_SHARE) -> DataFrame:
    """Rows of ``series`` that have a usual level above 0, with ``is_low`` and the shortfall in twelfths.

    Rows without a value or date are left out. ``is_low``: the value is at most ``low_share``
    of the usual level, tested in integers.
    """
    day = F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date"))
    dated = series.where(F.col(value_col).isNotNull() & F.col(date_col).isNotNull()).withColumns(
        {"_weekday": F.pmod(day, F.lit(7)), "_week": F.floor(day / 7)})
    near = Window.partitionBy(*keys, "_weekday").orderBy("_week").rangeBetween(-WEEKS, WEEKS)
    p, q = threshold_parts(low_share)
    value, others, n = F.col(value_col), F.col("_others"), F.col("_n")
    return dated.withColumns({"_others": F.sum(value_col).over(near) - value, "_n": F.count(value_col).over(near) - 1}).where(
        (n > 0) & (others > 0)).withColumns({
            "is_low": value * n * F.lit(q) <= others * F.lit(p),
            "_short": others * (F.lit(_UNITS) / n).cast("long") - value * F.lit(_UNITS)})


def disruptions(series: DataFrame, group: str, member: str, date_col: str = "dte",
                value_col: str = "total") -> DataFrame:
    """One row per ``group`` and run of consecutive disrupted days.

    A day is disrupted if at least ``LEAST_LOW`` members, and at least the share
    ``LEAST_LOW_SHARE`` of those compared, are low. Returns the group, ``start_date``,
    ``end_date``, ``days``, ``members_hit`` (low on any of the days) and ``lost`` (the sum
    of their shortfalls on days they are low).

    Days are counted with partial sums, and only low rows meet them again, so a group
    with very many members is never gathered in one task.
    """
    compared = against_usual(series, [member], date_col, value_col)
    p, q = threshold_parts(LEAST_LOW_SHARE)
    low = F.count_if("is_low")
    disrupted = compared.groupBy(group, date_col).agg(low.alias("_low"), F.count(F.lit(1)).alias("_all")).where(
        (F.col("_low") >= LEAST_LOW) & (F.col("_low") * q >= F.col("_all") * p))
    # Consecutive days share the day that lies their row number before them.
    position = F.row_number().over(Window.partitionBy(group).orderBy(date_col))
    spells = disrupted.select(group, date_col, F.date_sub(F.col(date_col), position).alias("_spell"))
    per_member = compared.where("is_low").join(spells, [group, date_col]).groupBy(group, "_spell", member).agg(
        F.min(date_col).alias("_first"), F.max(date_col).alias("_last"), F.sum("_short").alias("_short"))
    return per_member.groupBy(group, "_spell").agg(
        F.min("_first").alias("start_date"), F.max("_last").alias("end_date"),
        F.count(F.lit(1)).alias("members_hit"), F.sum("_short").alias("_short")).select(
        group, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).alias("days"), "members_hit",
        quotient(F.col("_short"), F.lit(_UNITS)).alias("lost"))
