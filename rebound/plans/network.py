"""Jobs on the whole network's service, from the line feed: its daily table, disruptions, gaps and week shapes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebound.functions.calendar import month_start
from rebound.functions.modes import MODE_COLUMNS, ratio_column, total_column
from rebound.operators import disruptions, filling, levels, maturity, phases, upsert, week_shape
from rebound.plans.lines import build_line_series, clean_line_series, normalized_lines
from rebound.sources.tables import read_line_feed, read_lines, read_wide_daily
from rebound.sources.versioned import published, written

# The last day of the feed's last complete month.
LAST_STATE = dt.date(2026, 4, 30)
# Days of whole lines that one task completes, so that its sorts need the same memory however large the feed.
DAYS_PER_TASK = 250_000


def network_daily_wide(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide daily table of the recovery analyses from the line feed, write it and read it back."""
    return read_wide_daily(spark, write_network_daily(spark, root))


def write_network_daily(spark: SparkSession, root: str) -> str:
    """Write the wide daily table built from the line feed; returns its folder, a root for the recovery analyses.

    A mode's ratio is its riders over those of the comparable 2019 day, both summed
    over the lines with a positive total and ratio, so busy lines weigh more.
    """
    series = build_line_series(spark, root)
    total, ratio = F.col("total").cast("decimal(19,0)"), F.col("pct_2019")
    compared = (F.col("total") > 0) & (ratio > 0)
    measures, columns = [], []
    for prefix, label in MODE_COLUMNS:
        own = F.col("mode") == label
        measures += [F.sum(F.when(own, F.col("total"))).alias(total_column(prefix)),
                     F.sum(F.when(own & compared, total)).alias(f"_{prefix}_riders"),
                     F.sum(F.when(own & compared, total / ratio)).alias(f"_{prefix}_2019")]
        share = F.round(F.col(f"_{prefix}_riders") / F.col(f"_{prefix}_2019"), 6).cast("decimal(18,6)")
        columns += [F.col(total_column(prefix)), share.alias(ratio_column(prefix))]
    wide = series.groupBy(F.col("dte").alias("ride_date")).agg(*measures).select("ride_date", *columns)
    return written(wide, "mode_ridership_daily", root)


def agency_disruptions(spark: SparkSession, root: str) -> DataFrame:
    """Spells of days on which many lines of an agency fall below their usual riders together."""
    found = disruptions.disruptions(build_line_series(spark, root), "agency_id", "line_id")
    return found.withColumnsRenamed({"members_hit": "lines_hit", "lost": "riders_lost"})


def line_daily_filled(spark: SparkSession, root: str) -> DataFrame:
    """Each line's riders for every day from its first to its last, missing ones estimated.

    Missing days take memory too, so the days between each line's first and last are summed
    up first and tell over how many tasks the lines are spread. Of the precedence of reports,
    the report time and the total alone decide on a day's total.
    """
    feed = read_line_feed(spark, root).where("ride_date is not null").select("line_id", "ride_date", "reported_at", "total")
    spans = feed.groupBy("line_id").agg((F.datediff(F.max("ride_date"), F.min("ride_date")) + 1).alias("days"))
    tasks = 1 + (spans.agg(F.sum("days")).first()[0] or 0) // DAYS_PER_TASK
    latest = upsert.latest_per_key(feed, ["line_id", "ride_date"], upsert.FEED_RANK[:2]).repartition(tasks, "line_id")
    return filling.fill_by_weekday(clean_line_series(latest, read_lines(spark, root)), ["line_id"])


def line_week_groups(spark: SparkSession, root: str) -> DataFrame:
    """Lines in four groups by the shape of their week, from commuter lines to weekend ones."""
    profiles = week_shape.week_profiles(build_line_series(spark, root), ["line_id"])
    return week_shape.week_groups(published(profiles, "line_week_profiles", root))


def line_recovery_phases(spark: SparkSession, root: str) -> DataFrame:
    """When each line's recovery rose or fell for good: its phases of steady percent of 2019."""
    return phases.steady_phases(build_line_series(spark, root), ["line_id"])


def line_monthly_level(spark: SparkSession, root: str) -> DataFrame:
    """Each line's riders per day by month, whichever weekdays the month had or missed."""
    return levels.monthly_levels(build_line_series(spark, root), ["line_id"])


def monthly_riders_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each month's riders per mode stood at each month's end, where that changed.

    ``riders`` and ``line_days`` are the figures of the line series that the rows reported
    by the end of ``as_of`` (UTC) give. Rows without a report time are left out.

    A line-day's current row at a month's end is that of the last month with a report, so
    each (line, day, report month) adds the difference to the one before it, and all
    states come from one running sum.
    """
    reported = F.date_from_unix_date(F.floor(F.unix_seconds("reported_at") / 86400).cast("int"))
    feed = read_line_feed(spark, root).where("ride_date is not null and reported_at is not null")
    known = normalized_lines(read_lines(spark, root)).where("mode is not null").select("line_id", "mode")
    rows = feed.select(*upsert.FEED_COLUMNS, F.last_day(reported).alias("as_of"))
    states = upsert.latest_per_key(rows, ["line_id", "ride_date", "as_of"], upsert.FEED_RANK)
    counted = F.col("total").isNull() | (F.col("total") >= 0)
    figures = {"_riders": F.when(counted, F.coalesce("total", F.lit(0))).otherwise(0),
               "_totals": (F.col("total") >= 0).cast("long"), "_days": counted.cast("long")}
    before = Window.partitionBy("line_id", "ride_date").orderBy("as_of")
    changes = states.withColumns({k: F.coalesce(v, F.lit(0)) for k, v in figures.items()}).select(
        "line_id", "ride_date", "as_of", *[(F.col(k) - F.lag(k, 1, 0).over(before)).alias(k) for k in figures])
    monthly = changes.join(known, "line_id").groupBy("mode", month_start(F.col("ride_date")).alias("month"), "as_of").agg(
        *[F.sum(k).alias(k) for k in figures])
    until = Window.partitionBy("mode", "month").orderBy("as_of")
    running = monthly.select("mode", "month", "as_of", *[F.sum(k).over(until).alias(k) for k in figures])
    standing = running.select("mode", "month", "as_of", F.when(F.col("_totals") > 0, F.col("_riders")).alias("riders"),
                              F.col("_days").alias("line_days"))
    same = (F.col("riders").eqNullSafe(F.lag("riders").over(until))
            & (F.col("line_days") == F.lag("line_days", 1, 0).over(until)))
    return standing.withColumn("_same", same).where("not _same").drop("_same")


def final_riders_estimate(spark: SparkSession, root: str, last_state: dt.date = LAST_STATE) -> DataFrame:
    """Riders per mode and month as reported by ``last_state``, and what they will grow to.

    Late rows keep coming in for months. How much a month still grows is taken from how the
    mode's earlier months grew at the same age.
    """
    return maturity.estimate_final(monthly_riders_revisions(spark, root), last_state)
