"""Versioned Parquet tables with atomic commits, for jobs that replace or merge outputs.

Without a transactional table format on the classpath, a job that overwrote its
output in place would leave nothing readable if it failed half way. Instead,
every write goes to a fresh directory and becomes visible only when a small
commit file naming it is created under ``_commits/``; readers take the highest
committed version. Nothing is ever deleted or overwritten, so a failed or
repeated run leaves the previous version readable (old versions are kept for the
operator's own retention policy).

A version lists its partition directories. A merge rewrites only the partitions
its updates touch (for daily data, usually the latest months) and carries the
others over by reference, so the cost of a merge follows the size of the
update, not of the table. With Delta Lake or Iceberg available, ``MERGE INTO``
on such a table does the same job.

Paths are any the session can read and write (local, HDFS or object store).
Commit files and partition listings are themselves read and written with Spark,
so the table needs nothing beyond the DataFrame reader and writer.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"
_WIDTH = 12
_PART = "_part"
_NULL_PART = "__null__"


class VersionedTable:
    """A table at ``root`` whose current content is its highest committed version.

    A commit is a one-line JSON manifest written by Spark to
    ``_commits/<version>/``; it maps each partition value to the directory that
    holds it. One writer per table is assumed (a stream checkpoint or a scheduled
    job guarantees that); readers may come and go at any time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_col: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_col = partition_col
        self._current: tuple[int, dict] | None = None

    # -- commits -------------------------------------------------------------

    def _numbers(self) -> DataFrame:
        """The ``version`` of every commit, taken from the names of commit folders alone."""
        number = F.regexp_extract("path", rf"/{_COMMITS}/(\d+)/", 1)
        return (self.spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{self.root}/{_COMMITS}/*")
                .select(number.cast("long").alias("version")))

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        try:
            return [r[0] for r in self._numbers().distinct().orderBy("version").collect()]
        except AnalysisException:  # nothing committed yet
            return []

    def current_version(self) -> int:
        return self._latest()[0]

    def _latest(self) -> tuple[int, dict]:
        """The highest version and its manifest, the only one read however many there are."""
        if self._current is None:
            try:
                version = self._numbers().agg(F.max("version")).first()[0] or 0
            except AnalysisException:
                version = 0
            self._current = (version, self._manifest(version))
        return self._current

    def _manifest(self, version: int) -> dict:
        if version == 0:
            return {"parts": {}}
        if self._current is not None and self._current[0] == version:
            return self._current[1]
        # A version holds one manifest; should a retried write leave two, the first file
        # in name order decides, so every reader agrees.
        lines = self.spark.read.text(f"{self.root}/{_COMMITS}/{version:0{_WIDTH}d}").where("value <> ''")
        return json.loads(lines.orderBy(F.col("_metadata.file_path")).first()["value"])

    def commit(self, version: int, manifest: dict) -> bool:
        """Write the commit of ``version``, the one after the current; False if it was committed already."""
        self._current = None
        if self.is_committed(version):
            return False
        text = json.dumps(manifest, sort_keys=True)
        (self.spark.createDataFrame([(text,)], "value string").coalesce(1)
         .write.mode("append").text(f"{self.root}/{_COMMITS}/{version:0{_WIDTH}d}"))
        self._current = (version, json.loads(text))
        return True

    def is_committed(self, version: int) -> bool:
        return version <= self.current_version()

    def current_parts(self) -> dict[str, str]:
        """The current folder of each partition value."""
        return self._latest()[1]["parts"]

    def writer(self) -> str | None:
        """Who made the current version, if its writer gave a name."""
        return self._latest()[1].get("writer")

    # -- reading -------------------------------------------------------------

    def _paths(self, version: int | None = None) -> list[str]:
        manifest = self._manifest(self.current_version() if version is None else version)
        return [manifest["parts"][k] for k in sorted(manifest["parts"])]

    def read(self, version: int | None = None) -> DataFrame:
        """The table at ``version`` (default: the current one); empty before the first commit."""
        paths = self._paths(version)
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("mergeSchema", "false").parquet(*paths).select(
            *self.schema.fieldNames())

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Only the current partitions named by ``values`` (partitioned tables).

        Partition values are written into directory names, so they should be
        path-safe strings such as ISO dates.
        """
        parts = self.current_parts()
        paths = [parts[v] for v in sorted(set(values)) if v in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths).select(*self.schema.fieldNames())

    # -- writing -------------------------------------------------------------

    def stage(self, df: DataFrame) -> tuple[str, dict[str, str]]:
        """Write ``df`` to a fresh attempt directory; return it and its partition paths.

        Nothing is visible to readers until a version naming these paths is committed.
        """
        attempt = f"{self.root}/data/{uuid.uuid4().hex}"
        df = df.select(*self.schema.fieldNames())
        if self.partition_col is None:
            df.write.mode("errorifexists").parquet(attempt)
            return attempt, {"all": attempt}
        key = F.col(self.partition_col).cast("string")
        # Rebalanced by partition value before the write, so adaptive execution packs
        # each partition into few files (not one per task) and splits a skewed one.
        staged = df.withColumn(_PART, F.coalesce(key, F.lit(_NULL_PART))).hint("rebalance", _PART)
        staged.write.mode("errorifexists").partitionBy(_PART).parquet(attempt)
        # The partitions written are the directories holding the attempt's files.
        files = self.spark.read.schema(self.schema).parquet(attempt).inputFiles()
        values = {m.group(1) for m in (re.search(rf"/{_PART}=([^/]+)/", f) for f in files) if m}
        return attempt, {v: f"{attempt}/{_PART}={v}" for v in values}

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Make ``df`` the whole content of a new version; returns the version committed."""
        new_version = (self.current_version() + 1) if version is None else version
        _, parts = self.stage(df)
        self.commit(new_version, {"parts": parts})
        return new_version

    def replace_partitions(self, df: DataFrame, version: int | None = None,
                           touched: Sequence[str] = (), writer: str | None = None) -> int:
        """Replace the partitions present in ``df``, carrying every other partition over.

        Partitions named in ``touched`` that ``df`` no longer fills are dropped from
        the new version, so a merge that deletes the last rows of a month is kept.
        """
        current = self.current_version()
        new_version = (current + 1) if version is None else version
        _, parts = self.stage(df)
        merged = {k: v for k, v in self.current_parts().items() if k not in set(touched)}
        merged.update(parts)
        self.commit(new_version, {"parts": merged, "writer": writer})
        return new_version


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the session's ``spark.checkpoint.dir``.

    Where that is unset, the folder ``jobs`` in the warehouse, so that later sessions find the
    state too. Executors must all see it, so it is never a temporary folder of one machine.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/jobs"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def job_folder(spark: SparkSession, name: str, root: str) -> str:
    """The shared folder of job ``name`` over the tables under ``root``; the same in every run."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_folder(spark)}/{name}-{digest}"


def written(df: DataFrame, name: str, root: str) -> str:
    """Write ``df`` as the plain Parquet table ``name`` into a new folder of job ``name``; returns that folder.

    Folders begin with the UTC time of the run, so the last one by name is the latest.
    """
    folder = f"{job_folder(df.sparkSession, name, root)}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def published(df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as the plain Parquet table ``name`` and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(f"{written(df, name, root)}/{name}.parquet")
