"""Keep line-feed tables current as feed rows, corrections and late rows arrive.

``LineFeedStream`` reads the feed as a Structured Streaming source and, in each
micro-batch, (1) appends undated rows to a quarantine table, (2) upserts dated
rows into the current-row table keyed by (line, day), and optionally (3) rebuilds
the monthly series of the months the batch touched and (4) revises the anomaly
flags that the batch's days reach. No watermark is set: a row is never dropped for
arriving late; a late row just rewrites the year it belongs to.

Every table is a ``VersionedTable`` under one state folder, next to the stream
checkpoint, partitioned by year and line bucket (``2023_b07``): a batch rewrites only
the partitions its lines and days fall in. The commit of version ``batch_id + 1`` is
the last step of a batch, so a restart after a failure redoes exactly the uncommitted
batch and never doubles a row.

A day changes the moving averages of at most three rows on each side. Flags are
computed over the whole series of each line in the batch, and written from three
rows before that line's earliest new day on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.operators import anomalies, periods, upsert
from rebound.plans.lines import clean_line_series
from rebound.sources.tables import LINE_FEED_SCHEMA, read_lines
from rebound.sources.versioned import VersionedTable
from rebound.streaming.merge import StateStream, merge_latest, part_bucket, touched_partitions, year_bucket_part

# Line buckets within each year of the state tables. More suit more lines; the number
# can't change once tables are filled.
LINE_BUCKETS = 4
PART = T.StructField("part", T.StringType())

LATEST_SCHEMA = T.StructType([LINE_FEED_SCHEMA[c] for c in upsert.FEED_COLUMNS] + [PART])
QUARANTINE_SCHEMA = T.StructType(list(LINE_FEED_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
MONTHLY_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("riders", T.LongType()), T.StructField("avg_pct_of_2019", T.DoubleType()), PART,
])
ANOMALY_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("dte", T.DateType()),
    T.StructField("total", T.LongType()), T.StructField("ma7", T.DoubleType()),
    T.StructField("delta", T.DoubleType()), T.StructField("pct_delta", T.DoubleType()),
    T.StructField("is_anomaly", T.BooleanType()), PART,
])


def state_part(date: Column, line_id: Column) -> Column:
    """Partition value of a state row: its year, then its line's bucket."""
    return year_bucket_part(date, line_id, LINE_BUCKETS)


class LineFeedStream(StateStream):
    """State tables of the line feed under ``state_root``; see the module docstring."""

    source = "line_ridership"
    source_schema = LINE_FEED_SCHEMA

    def __init__(self, spark: SparkSession, root: str, state_root: str,
                 monthly: bool = False, anomaly_flags: bool = False):
        super().__init__(spark, root, state_root)
        self.lines = read_lines(spark, root)
        self.latest = self.done = VersionedTable(spark, f"{self.state_root}/latest", LATEST_SCHEMA, "part")
        self.quarantine = VersionedTable(spark, f"{self.state_root}/quarantine", QUARANTINE_SCHEMA, "batch_id")
        self.monthly = VersionedTable(spark, f"{self.state_root}/monthly", MONTHLY_SCHEMA, "part") if monthly else None
        self.anomalies = (VersionedTable(spark, f"{self.state_root}/anomalies", ANOMALY_SCHEMA, "part")
                          if anomaly_flags else None)

    # -- one micro-batch ------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.is_done(batch_id):
            return
        batch = batch.persist()
        try:
            undated = batch.where(F.col("ride_date").isNull()).withColumn("batch_id", F.lit(batch_id).cast("long"))
            self.quarantine.replace_partitions(undated, version, touched=[str(batch_id)])
            dated = batch.where(F.col("ride_date").isNotNull()).select(*upsert.FEED_COLUMNS).withColumn(
                "part", state_part(F.col("ride_date"), F.col("line_id")))
            if self.monthly is not None:
                self._update_monthly(dated, version)
            if self.anomalies is not None:
                self._update_anomalies(dated, version)
            # Commit the current-row table last: it marks the batch as done.
            merge_latest(self.latest, dated, ["line_id", "ride_date"], upsert.FEED_RANK, version, self.stream_id)
        finally:
            batch.unpersist()

    def _latest_after(self, dated: DataFrame, parts: list[str]) -> DataFrame:
        """Current rows of partitions ``parts`` as they will be once ``dated`` is merged."""
        current = self.latest.read_partitions(parts)
        return upsert.latest_per_key(current.unionByName(dated), ["line_id", "ride_date"], upsert.FEED_RANK)

    def _update_monthly(self, dated: DataFrame, version: int) -> None:
        parts = touched_partitions(dated, "part")
        series = clean_line_series(self._latest_after(dated, parts), self.lines)
        rebuilt = periods.monthly_series(series, ["line_id"]).withColumn(
            "part", state_part(F.col("month"), F.col("line_id"))).select(*MONTHLY_SCHEMA.fieldNames())
        self.monthly.replace_partitions(rebuilt, version, touched=parts)

    def _update_anomalies(self, dated: DataFrame, version: int) -> None:
        touched = touched_partitions(dated, "part")
        buckets = {part_bucket(p) for p in touched}
        history = sorted({p for p in self.latest.current_parts() if part_bucket(p) in buckets} | set(touched))
        firsts = dated.groupBy("line_id").agg(F.min("ride_date").alias("_new"))
        series = clean_line_series(self._latest_after(dated, history), self.lines).join(firsts, "line_id")
        # The third row before a line's earliest new day is the first whose average can change.
        rows = Window.partitionBy("line_id").orderBy("dte")
        reached = F.coalesce(F.lead("dte", anomalies.DEFAULT_RADIUS).over(rows) >= F.col("_new"), F.lit(True))
        flags = (anomalies.flag_anomalies(series, ["line_id"]).withColumn("_reached", reached).where("_reached")
                 .withColumn("part", state_part(F.col("dte"), F.col("line_id"))).persist())
        try:
            starts = firsts.join(flags.groupBy("line_id").agg(F.min("dte").alias("_first")), "line_id", "left").select(
                "line_id", F.least("_first", "_new").alias("_start"))
            parts = sorted(set(touched_partitions(flags, "part")) | set(touched))
            kept = (self.anomalies.read_partitions(parts).join(starts, "line_id", "left")
                    .where(F.col("_start").isNull() | (F.col("dte") < F.col("_start"))))
            names = ANOMALY_SCHEMA.fieldNames()
            self.anomalies.replace_partitions(kept.select(*names).unionByName(flags.select(*names)), version, touched=parts)
        finally:
            flags.unpersist()

    # -- current tables -------------------------------------------------------

    def current_rows(self) -> DataFrame:
        return self.latest.read().select(*upsert.FEED_COLUMNS)

    def quarantined_rows(self) -> DataFrame:
        return self.quarantine.read().select(*LINE_FEED_SCHEMA.fieldNames())

    def monthly_rows(self) -> DataFrame:
        return self.monthly.read().select("line_id", "month", "riders", "avg_pct_of_2019")

    def anomaly_rows(self) -> DataFrame:
        return self.anomalies.read().select("line_id", "dte", "total", "ma7", "delta", "pct_delta", "is_anomaly")
