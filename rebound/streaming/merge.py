"""Merging micro-batches into keyed tables, exactly once.

Each micro-batch is merged with ``foreachBatch``: the partitions the batch touches are
read from the current version of the target table, unioned with the batch, cut
back to one row per key by the same precedence the batch jobs use, and written
as those partitions' new versions. The commit of version ``batch_id + 1`` makes the
result visible; a batch replayed after a restart finds its version committed and
does nothing, and a batch that failed before its commit is simply redone. Since
the precedence is a total order, merging in any order and batching gives the
same table as one batch job over all rows.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rebound.operators.upsert import latest_per_key
from rebound.sources.tables import table_path
from rebound.sources.versioned import VersionedTable


def year_bucket_part(date: Column, key: Column, buckets: int) -> Column:
    """Partition value of a state row: its year, then its key's bucket (``2023_b07``)."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")
    return F.concat(F.year(date).cast("string"), F.lit("_b"), F.lpad(bucket, 2, "0"))


def part_bucket(part: str) -> str:
    """The bucket of a partition value made by ``year_bucket_part``."""
    return part.rsplit("_", 1)[-1]


def touched_partitions(rows: DataFrame, part_col: str) -> list[str]:
    """Distinct partition values in a batch (bounded by years times key buckets, so small)."""
    return [r[0] for r in rows.select(F.col(part_col).cast("string")).distinct().collect() if r[0] is not None]


def merge_latest(table: VersionedTable, updates: DataFrame, keys: Sequence[str],
                 rank: Sequence[str], version: int, writer: str | None = None) -> list[str]:
    """Upsert ``updates`` into ``table``; returns the partitions rewritten."""
    parts = touched_partitions(updates, table.partition_col)
    current = table.read_partitions(parts)
    merged = latest_per_key(current.unionByName(updates.select(*table.schema.fieldNames())), keys, rank)
    table.replace_partitions(merged, version, writer=writer)
    return parts


def stream_table(spark: SparkSession, root: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of new Parquet files.

    The table may be a directory of parts (new files are picked up as they land)
    or a single file, which is read as a one-file stream.
    """
    path = table_path(root, name).rstrip("/")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, file_name = path.rsplit("/", 1)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rsplit("/", 1)[-1] == file_name:
        # A single file: stream its folder, filtered to that file's name.
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


class StateStream:
    """A stream merged into versioned tables under ``state_root``, next to its checkpoint.

    ``process_batch`` of a subclass merges one micro-batch and commits ``done``, the
    table whose versions count the batches, last.
    """

    source: str
    source_schema: T.StructType
    done: VersionedTable

    def __init__(self, spark: SparkSession, root: str, state_root: str):
        self.spark = spark
        self.root = root
        self.state_root = state_root.rstrip("/")
        self.stream_id: str | None = None
        self._named = threading.Event()

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def is_done(self, batch_id: int) -> bool:
        """Whether a batch was merged before; raises if another stream filled the tables.

        Batches are numbered from 0 by their checkpoint. With a new checkpoint over old
        tables, new rows would come under numbers already merged and be lost.
        """
        writer = self.done.writer()
        if writer is not None and self.stream_id is not None and writer != self.stream_id:
            raise RuntimeError(f"the tables under {self.state_root} belong to another checkpoint; use a new folder")
        return self.done.is_committed(batch_id + 1)

    def start(self, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream over its source table."""

        def run(batch: DataFrame, batch_id: int) -> None:
            self._named.wait()
            self.process_batch(batch, batch_id)

        rows = stream_table(self.spark, self.root, self.source, self.source_schema, max_files_per_trigger)
        writer = rows.writeStream.foreachBatch(run).option("checkpointLocation", f"{self.state_root}/checkpoint")
        query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
        self.stream_id = query.id  # kept in the checkpoint, so a restart has the same
        self._named.set()
        return query

    def run_available(self, max_files_per_trigger: int | None = None) -> None:
        """Process everything available now, then stop."""
        query = self.start(max_files_per_trigger, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
