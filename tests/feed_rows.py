"""Rows of the line feed and its dimensions for tests."""

import datetime as dt
from decimal import Decimal

from rebound.sources.tables import AGENCIES_SCHEMA, LINE_FEED_SCHEMA, LINES_SCHEMA

T0 = dt.datetime(2022, 1, 1, 6, 0)


def day(text):
    return dt.date.fromisoformat(text)


def days_between(first, last):
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def feed_row(line, agency, date, total, reported=T0, feed="api", ratio="0.5"):
    return (line, agency, date, total, None if ratio is None else Decimal(ratio), reported, feed)


def write_tables(spark, folder, line_rows, feed_rows, agency_rows=()):
    spark.createDataFrame(line_rows, LINES_SCHEMA).write.parquet(f"{folder}/lines.parquet")
    spark.createDataFrame(feed_rows, LINE_FEED_SCHEMA).write.parquet(f"{folder}/line_ridership.parquet")
    spark.createDataFrame(list(agency_rows), AGENCIES_SCHEMA).write.parquet(f"{folder}/agencies.parquet")
    return folder
