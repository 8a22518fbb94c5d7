"""Latest-day snapshots and the recovery indicators read from them.

"Latest" is the greatest date in the whole table (or in each group), not the
last non-NULL value per series; every row on that date takes part. Ranking uses
unrounded values: for the highest recovery a missing value ranks above every
value, for the lowest it ranks after every value, and ties go to the key that
sorts first. Percents are rounded to two places, half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions.numeric import MICROS, round_quotient, to_micros


def latest_rows(df: DataFrame, date_col: str) -> DataFrame:
    """Rows of ``df`` on its greatest non-NULL date (none if no row has a date).

    The greatest date is a one-row aggregate, so broadcasting it is bounded and the
    semi join never shuffles ``df``.
    """
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), date_col, "left_semi")


def latest_rows_per_group(df: DataFrame, group_keys: Sequence[str], date_col: str) -> DataFrame:
    """Rows on each group's greatest date, with that date as ``latest_date``.

    The per-group maximum is a grouped aggregate (combined map-side, so a hot group
    costs no more than a cold one); joining it back on (group, date) spreads every
    group over its dates instead of gathering a whole group into one task.
    """
    latest = (df.where(F.col(date_col).isNotNull()).groupBy(*group_keys)
              .agg(F.max(date_col).alias("latest_date")))
    on = [df[k] == latest[k] for k in group_keys] + [df[date_col] == latest["latest_date"]]
    return df.join(latest, on, "inner").select(df["*"], latest["latest_date"])


def latest_row_per_group(df: DataFrame, group_keys: Sequence[str], date_col: str) -> DataFrame:
    """For a table with one row per (group, date): each group's row on its greatest date.

    Same columns as ``latest_rows_per_group``. With a single row per (group, date)
    the latest row is the greatest struct led by the date, so one grouped ``max``
    finds it; it is combined map-side and ``df`` is computed once, with no join back.
    """
    rest = [c for c in df.columns if c not in group_keys and c != date_col]
    best = F.max(F.struct(date_col, *rest)).alias("_latest")
    picked = df.where(F.col(date_col).isNotNull()).groupBy(*group_keys).agg(best)
    return picked.select(*group_keys, "_latest.*").select(
        *df.columns, F.col(date_col).alias("latest_date"))


def percent_2dp(ratio: Column) -> Column:
    """``100 * ratio`` rounded to two places, half away from zero."""
    return round_quotient(to_micros(ratio), F.lit(MICROS // 100), 2)


def average_recovery(micros_sum: Column, count: Column) -> Column:
    """``100 * mean ratio`` rounded to two places from an exact millionths sum and count."""
    return round_quotient(micros_sum, count * F.lit(MICROS // 100), 2)


def kpi_average(snapshot: DataFrame, ratio_col: str = "pct_2019") -> DataFrame:
    """One row: the unweighted mean percent of 2019 over all rows (NULL if none)."""
    return snapshot.agg(
        average_recovery(F.sum(to_micros(F.col(ratio_col))), F.count(ratio_col)).alias("avg_recovery_pct"))


def kpi_highest(snapshot: DataFrame, label_col: str = "mode", ratio_col: str = "pct_2019",
                out_col: str = "highest_recovery_pct") -> DataFrame:
    """The row with the highest ratio, a missing ratio ranking highest; ties by label."""
    best = snapshot.orderBy(F.col(ratio_col).desc_nulls_first(), F.col(label_col).asc()).limit(1)
    return best.select(label_col, percent_2dp(F.col(ratio_col)).alias(out_col))


def kpi_lowest(snapshot: DataFrame, label_col: str = "mode", ratio_col: str = "pct_2019",
               out_col: str = "lowest_recovery_pct") -> DataFrame:
    """The row with the lowest ratio, missing ratios ranking last; ties by label."""
    worst = snapshot.orderBy(F.col(ratio_col).asc_nulls_last(), F.col(label_col).asc()).limit(1)
    return worst.select(label_col, percent_2dp(F.col(ratio_col)).alias(out_col))


def group_kpis(snapshot: DataFrame, group_keys: Sequence[str], label_col: str,
               ratio_col: str = "pct_2019", label_prefix: str = "mode") -> DataFrame:
    """Per group: mean, highest and lowest recovery over the group's snapshot rows.

    ``min_by`` with a struct ordering picks each extreme in the same aggregate:
    for the highest, missing ratios first, then the greatest ratio, then the
    smallest label; for the lowest, present ratios first, then the least ratio,
    then the smallest label.
    """
    ratio, label = F.col(ratio_col), F.col(label_col)
    pick = F.struct(label.alias("label"), ratio.alias("ratio"))
    high = F.min_by(pick, F.struct(ratio.isNotNull(), -ratio, label))
    low = F.min_by(pick, F.struct(ratio.isNull(), ratio, label))
    agg = snapshot.groupBy(*group_keys).agg(
        average_recovery(F.sum(to_micros(ratio)), F.count(ratio_col)).alias("avg_recovery_pct"),
        high.alias("_high"), low.alias("_low"))
    return agg.select(
        *group_keys, "avg_recovery_pct",
        F.col("_high.label").alias(f"highest_{label_prefix}"),
        percent_2dp(F.col("_high.ratio")).alias("highest_recovery_pct"),
        F.col("_low.label").alias(f"lowest_{label_prefix}"),
        percent_2dp(F.col("_low.ratio")).alias("lowest_recovery_pct"))
