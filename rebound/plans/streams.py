"""Streaming jobs, run to the end of the data available now.

Each job keeps its tables and stream checkpoint in its own folder under the
cluster's shared folder (``spark.checkpoint.dir``), reads its source table as a
stream, processes everything available, stops, and returns the current table.
Run again with new source files, the same call resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.sources.versioned import job_folder
from rebound.streaming.feed import LineFeedStream
from rebound.streaming.reports import ReportStream


def stream_line_ridership_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The line feed read as a stream and upserted into one current row per line and day."""
    job = LineFeedStream(spark, root, job_folder(spark, "streams/line_ridership_upsert", root))
    job.run_available()
    return job.current_rows()


def stream_report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded report lines ingested as a stream into the per-agency wide daily table."""
    job = ReportStream(spark, root, job_folder(spark, "streams/report_ingest", root))
    job.run_available()
    return job.wide_rows()


def stream_line_monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Per-line monthly riders kept current as feed rows, corrections and late rows arrive."""
    job = LineFeedStream(spark, root, job_folder(spark, "streams/line_monthly_series", root), monthly=True)
    job.run_available()
    return job.monthly_rows()


def stream_line_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per-line anomaly flags kept current as days arrive, revising the rows each new day reaches."""
    job = LineFeedStream(spark, root, job_folder(spark, "streams/line_anomalies", root), anomaly_flags=True)
    job.run_available()
    return job.anomaly_rows()
