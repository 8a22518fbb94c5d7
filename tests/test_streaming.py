"""Streaming jobs end equal to the batch jobs, whatever the batching, and survive restarts."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.plans import reports
from rebound.sources.versioned import VersionedTable
from rebound.streaming.reports import ReportStream


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split_tables(spark, data_dir, tmp_path_factory):
    """The feed and report tables rewritten as several files in shuffled order."""
    src = f"{data_dir}/sf0.001"
    root = str(tmp_path_factory.mktemp("tables"))
    feed = spark.read.parquet(f"{src}/line_ridership.parquet")
    feed.withColumn("_k", F.rand(11)).repartition(4, "_k").drop("_k").write.parquet(f"{root}/line_ridership.parquet")
    report = spark.read.parquet(f"{src}/report_lines.parquet")
    report.withColumn("_k", F.rand(5)).repartition(3, "_k").drop("_k").write.parquet(f"{root}/report_lines.parquet")
    shutil.copy(f"{src}/lines.parquet", f"{root}/lines.parquet")
    return src, root


def test_report_stream_equals_batch_jobs(spark, split_tables, tmp_path):
    src, root = split_tables
    job = ReportStream(spark, root, str(tmp_path / "state"))
    job.run_available(max_files_per_trigger=1)
    assert same_rows(job.wide_rows(), reports.agency_daily_wide(spark, src))
    assert same_rows(job.quarantined_rows(), reports.report_line_quarantine(spark, src))


def test_new_checkpoint_over_old_tables_is_refused(spark, split_tables, tmp_path):
    _, root = split_tables
    state = tmp_path / "state"
    ReportStream(spark, root, str(state)).run_available()
    (state / "checkpoint").rename(tmp_path / "lost")  # the checkpoint is gone, the tables are not
    with pytest.raises(Exception, match="another checkpoint"):
        ReportStream(spark, root, str(state)).run_available()


def test_a_batch_reads_one_manifest_however_many_there_are(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), T.StructType([T.StructField("k", T.LongType())]))
    for version in range(1, 6):
        table.commit(version, {"parts": {}, "writer": str(version)})
    for version in range(1, 5):  # older manifests are never opened, so damage to them doesn't matter
        for part in (tmp_path / "t" / "_commits" / f"{version:012d}").glob("part-*"):
            part.write_text("made up as damage")
            part.with_name(f".{part.name}.crc").unlink()
    again = VersionedTable(spark, str(tmp_path / "t"), table.schema)
    assert (again.current_version(), again.writer()) == (5, "5")
