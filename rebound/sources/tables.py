"""Declared schemas of the input tables and readers for them.

Tables are read with their declared schema rather than an inferred one, so a
changed upstream file fails loudly instead of silently changing types. A table
``name`` under ``root`` is either the single file ``root/name.parquet`` or a
directory of that name holding Parquet parts; both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rebound.functions.modes import MODE_COLUMNS, ratio_column, total_column

RATIO_TYPE = T.DecimalType(18, 6)


def _wide_fields() -> list[T.StructField]:
    fields = [T.StructField("ride_date", T.DateType())]
    for prefix, _ in MODE_COLUMNS:
        fields.append(T.StructField(total_column(prefix), T.LongType()))
        fields.append(T.StructField(ratio_column(prefix), RATIO_TYPE))
    return fields


# Wide daily table: a date and a (total, ratio to 2019) pair per mode.
WIDE_DAILY_SCHEMA = T.StructType(_wide_fields())

AGENCIES_SCHEMA = T.StructType([
    T.StructField("agency_id", T.LongType()),
    T.StructField("agency_code", T.StringType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("joined_on", T.DateType()),
    T.StructField("modes_offered", T.ArrayType(T.StringType())),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

# Daily counts per line as delivered by the feed; a (line, day) may come many times.
LINE_FEED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("ride_date", T.DateType()),
    T.StructField("total", T.LongType()),
    T.StructField("pct_2019", RATIO_TYPE),
    T.StructField("reported_at", T.TimestampType()),
    T.StructField("feed", T.StringType()),
])

# Raw lines of uploaded CSV reports, one row per physical line.
REPORT_LINES_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw_line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "mode_ridership_daily": WIDE_DAILY_SCHEMA,
    "agencies": AGENCIES_SCHEMA,
    "lines": LINES_SCHEMA,
    "line_ridership": LINE_FEED_SCHEMA,
    "report_lines": REPORT_LINES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_wide_daily(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mode_ridership_daily")


def read_line_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "line_ridership")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lines")


def read_agencies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "agencies")


def read_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_lines")
