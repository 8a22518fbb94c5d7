"""Estimate final figures from how earlier ones grew as late reports came in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def figures_by_age(revisions: DataFrame, last_state: dt.date) -> DataFrame:
    """``riders`` of each ``mode`` and ``month`` at every ``age``, in months after the month's own end.

    ``revisions`` has a row (``mode``, ``month``, ``as_of``, ``riders``, ``line_days``) per month's
    end at which the figures changed. Ages end at ``last_state``, the last day of a month.
    ``is_last`` marks that state. Ages at which a month had no line-days have no row.
    """
    known = revisions.where(F.col("as_of") <= F.lit(last_state))
    changes = Window.partitionBy("mode", "month").orderBy("as_of")
    own = _month_number(F.col("month"))
    end = _month_number(F.lit(last_state)) - own
    first = F.greatest(_month_number(F.col("as_of")) - own, F.lit(0))
    until = F.coalesce(_month_number(F.lead("as_of").over(changes)) - own - 1, end)
    spans = known.select("mode", "month", "riders", "line_days", first.alias("first"), until.alias("until"), end.alias("end"))
    return (spans.where("first <= until and line_days > 0")
            .select("mode", "month", "riders", "end", F.explode(F.sequence("first", "until")).alias("age"))
            .select("mode", "month", "age", "riders", (F.col("age") == F.col("end")).alias("is_last")))


def estimate_final(revisions: DataFrame, last_state: dt.date) -> DataFrame:
    """``reported_riders`` of each ``mode`` and ``month`` at ``last_state`` and the ``estimated_riders`` to come.

    A mode's growth from one age to the next is the sum of its months' figures at the later age
    over that at the earlier one, for months that have both. The estimate is the reported figure
    times the growth at its age and at all greater ages. Where nothing is known of an age there
    is no growth. The modes' growth lists have one entry per month of the feed at most.
    """
    figures = figures_by_age(revisions, last_state)
    later = Window.partitionBy("mode", "month").orderBy("age")
    steps = figures.withColumn("next", F.when(F.lead("age").over(later) == F.col("age") + 1, F.lead("riders").over(later)))
    growth = (steps.where("riders is not null and next is not null").groupBy("mode", "age")
              .agg(F.sum("riders").alias("riders"), F.sum("next").alias("next")).where("riders <> 0")
              .groupBy("mode").agg(F.array_sort(F.collect_list(F.struct("age", (F.col("next") / F.col("riders")).alias("factor")))).alias("growth")))
    last = figures.where("is_last").join(growth, "mode", "left")
    still = F.filter("growth", lambda g: g["age"] >= F.col("age"))
    factor = F.coalesce(F.aggregate(still, F.lit(1.0), lambda product, g: product * g["factor"]), F.lit(1.0))
    return last.select("mode", "month", F.col("riders").alias("reported_riders"), (F.col("riders") * factor).alias("estimated_riders"))
