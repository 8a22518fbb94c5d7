"""Group series by the shape of their week, whatever their size."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.functions.calendar import WEEKEND_DAYS, iso_weekday
from rebound.functions.numeric import quotient

SHARES = tuple(f"share_{day}" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun"))
#: Starts tried; the grouping with the least squared distances is kept.
STARTS = 8


def week_profiles(series: DataFrame, keys: Sequence[str], date_col: str = "dte", value_col: str = "total") -> DataFrame:
    """Per series, each weekday's mean value as a share of the seven means.

    Series without a value on some weekday, or with only zeros, are left out.
    """
    weekday, value = iso_weekday(F.col(date_col)), F.col(value_col)
    sums = [F.sum(F.when(weekday == k, value)).alias(f"_sum{k}") for k in range(1, 8)]
    counts = [F.count(F.when(weekday == k, value)).alias(f"_n{k}") for k in range(1, 8)]
    means = [quotient(F.col(f"_sum{k}"), F.col(f"_n{k}")).alias(s) for k, s in enumerate(SHARES, 1)]
    whole = reduce(add, [F.col(s) for s in SHARES])
    return series.groupBy(*keys).agg(*sums, *counts).select(*keys, *means).where(whole > 0).select(
        *keys, *[(F.col(s) / whole).alias(s) for s in SHARES])


def week_groups(profiles: DataFrame, groups: int = 4, out_col: str = "week_group") -> DataFrame:
    """``profiles`` with a group number, 1 for the group with the least weekend share.

    K-means over all profiles from ``STARTS`` starts. Profiles that differ only by rounding
    count as one; with at most ``groups`` different ones, each is a group. ``profiles``
    is read several times, so it should be a stored table.
    """
    shape = [F.round(s, 12).alias(f"_{s}") for s in SHARES]
    shaped = profiles.select("*", *shape)
    columns = [f"_{s}" for s in SHARES]
    different = shaped.select(*columns).distinct().limit(groups + 1)
    if different.count() <= groups:
        grouped = shaped.withColumn("_group", F.array(*columns))
    else:
        points = VectorAssembler(inputCols=columns, outputCol="_point").transform(shaped)
        models = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-9, featuresCol="_point", predictionCol="_group").fit(points)
                  for seed in range(STARTS)]
        full = [m for m in models if len(m.summary.clusterSizes) == groups and min(m.summary.clusterSizes) > 0]
        grouped = min(full, key=lambda m: m.summary.trainingCost).transform(points)
    weekend = reduce(add, [F.avg(SHARES[day - 1]) for day in WEEKEND_DAYS])
    found = [r[0] for r in grouped.groupBy("_group").agg(weekend.alias("_weekend")).orderBy("_weekend", "_group").collect()]
    number = F.coalesce(*[F.when(F.col("_group") == F.lit(g), F.lit(k)) for k, g in enumerate(found, 1)], F.lit(None).cast("int"))
    return grouped.select(*profiles.columns, number.alias(out_col))
