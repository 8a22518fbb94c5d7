"""Keep one current row per key, and sort out rows unfit for analysis.

A feed may deliver a key many times: exact re-sends, corrections with a later
report time, backfills that arrive late. The current row of a key is the
greatest in a precedence order (latest report first, then deterministic
tie-breaks), so the result does not depend on arrival order or batching, and
merging rows already merged changes nothing.

The winner is one grouped aggregate, ``max(struct(precedence..., payload...))``:
struct comparison is field by field with NULL lowest, which is exactly the
precedence. Being an aggregate, it is combined map-side before the shuffle, so
a key delivered millions of times (a hot group of copies) is reduced in every
task first and never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Precedence of line-feed rows for one (line, day), greatest first: the latest
# report wins; among rows reported at the same instant, the greater total, then
# the greater ratio (NULL lowest), then the feed name last in binary order, then
# the greater agency id.
FEED_RANK = ("reported_at", "total", "pct_2019", "feed", "agency_id")

# Precedence of parsed report rows for one (agency, day): the latest received
# line wins, then the greater report id.
REPORT_RANK = ("received_at", "report_id")


FEED_COLUMNS = ("line_id", "ride_date", "agency_id", "total", "pct_2019", "reported_at", "feed")


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: Sequence[str]) -> DataFrame:
    """The row of each key that is greatest by the ``rank`` columns (NULL lowest); all columns kept."""
    payload = [c for c in df.columns if c not in keys and c not in rank]
    best = F.max(F.struct(*rank, *payload)).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in [*rank, *payload]]).select(*df.columns)


def latest_feed_rows(feed: DataFrame) -> DataFrame:
    """One current row per (line_id, ride_date) of a line feed; undated rows are left out."""
    dated = feed.select(*FEED_COLUMNS).where(F.col("ride_date").isNotNull())
    return latest_per_key(dated, ["line_id", "ride_date"], FEED_RANK)


def feed_quarantine(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Feed rows unfit for analysis, each with the first failed check as ``reason``.

    Checks in order: ``no_date``, ``unknown_line`` (no such ``line_id`` in
    ``lines``, or none at all), ``negative_total``. NULL totals and ratios are not failures;
    repeated rows each appear.

    One left join to the distinct ids of ``lines``. Spark broadcasts them while they
    are small; beyond that it shuffles by line, and adaptive execution splits a line
    that carries a large share of the feed.
    """
    known = lines.select("line_id").distinct().withColumn("_known", F.lit(True))
    joined = feed.join(known, "line_id", "left")
    reason = (F.when(F.col("ride_date").isNull(), F.lit("no_date"))
              .when(F.col("_known").isNull(), F.lit("unknown_line"))
              .when(F.col("total") < 0, F.lit("negative_total")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("line_id", "agency_id", "ride_date", "total", "pct_2019", "reported_at", "feed", "reason"))


def feed_revisions(feed: DataFrame) -> DataFrame:
    """(line, day) keys delivered as two or more distinct rows: version count, first and current total.

    Exact re-sends count once. The current row follows ``FEED_RANK``; the
    first is the earliest report (ties: the smaller total, NULL lowest).
    """
    keys = ["line_id", "ride_date"]
    # Exact copies collapse map-side in the distinct aggregate; its shuffle is keyed
    # by whole rows, so the distinct versions of a hot (line, day) spread over tasks.
    distinct = feed.select(*FEED_COLUMNS).where(F.col("ride_date").isNotNull()).distinct()
    # Both extremes are struct aggregates (NULL lowest, field by field), combined
    # per task before the shuffle by key: no key is ever gathered whole.
    first = F.min(F.struct(F.col("reported_at").isNull(), "reported_at", "total", "pct_2019", "feed"))
    current = F.max(F.struct(*FEED_RANK))
    counted = distinct.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"), first.alias("_first"), current.alias("_current"))
    return counted.where(F.col("versions") >= 2).select(
        *keys, "versions",
        F.col("_first.total").alias("first_total"),
        F.col("_current.total").alias("current_total"),
        F.col("_first.reported_at").alias("first_reported_at"),
        F.col("_current.reported_at").alias("current_reported_at"))
