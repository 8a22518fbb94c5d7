"""Ingest uploaded report lines as they arrive and keep the agency wide table current.

Each micro-batch classifies its lines with the same per-line parser as the batch
job, so a file split across batches gives the same rows as one read whole.
Invalid lines go to the quarantine table; valid rows are merged into the wide
table keyed by (agency, day), where a row replaces the current one only when it
was received later (then by report id), so a re-sent file wins only for the
days it covers. Tables, checkpoint and commit rules are as in
``rebound.streaming.feed``; the wide table is partitioned by year and agency
bucket, so a batch rewrites only the (year, bucket) partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.operators import upsert
from rebound.sources.reports import (MEASURE_COLUMNS, classify_report_lines, parsed_report_rows,
                                     quarantined_report_lines)
from rebound.sources.tables import REPORT_LINES_SCHEMA, WIDE_DAILY_SCHEMA
from rebound.sources.versioned import VersionedTable
from rebound.streaming.merge import StateStream, merge_latest, year_bucket_part

# Agency buckets within each year of the wide table.
AGENCY_BUCKETS = 4

WIDE_STATE_SCHEMA = T.StructType(
    [T.StructField("agency_id", T.LongType()), T.StructField("ride_date", T.DateType())]
    + [WIDE_DAILY_SCHEMA[c] for c in MEASURE_COLUMNS]
    + [T.StructField("received_at", T.TimestampType()), T.StructField("report_id", T.LongType()),
       T.StructField("part", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(list(REPORT_LINES_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])


class ReportStream(StateStream):
    """Quarantine and wide daily table of uploaded reports under ``state_root``."""

    source = "report_lines"
    source_schema = REPORT_LINES_SCHEMA

    def __init__(self, spark: SparkSession, root: str, state_root: str):
        super().__init__(spark, root, state_root)
        self.wide = VersionedTable(spark, f"{self.state_root}/agency_daily_wide", WIDE_STATE_SCHEMA, "part")
        self.done = self.wide
        self.quarantine = VersionedTable(spark, f"{self.state_root}/quarantine", QUARANTINE_SCHEMA, "batch_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.is_done(batch_id):
            return
        classified = classify_report_lines(batch).persist()
        try:
            bad = quarantined_report_lines(classified).withColumn("batch_id", F.lit(batch_id).cast("long"))
            self.quarantine.replace_partitions(bad, version, touched=[str(batch_id)])
            rows = (parsed_report_rows(classified)
                    .select("agency_id", "ride_date", *MEASURE_COLUMNS, "received_at", "report_id")
                    .withColumn("part", year_bucket_part(F.col("ride_date"), F.col("agency_id"), AGENCY_BUCKETS)))
            merge_latest(self.wide, rows, ["agency_id", "ride_date"], upsert.REPORT_RANK, version, self.stream_id)
        finally:
            classified.unpersist()

    def wide_rows(self) -> DataFrame:
        return self.wide.read().select("agency_id", "ride_date", *MEASURE_COLUMNS)

    def quarantined_rows(self) -> DataFrame:
        return self.quarantine.read().select(*REPORT_LINES_SCHEMA.fieldNames())
