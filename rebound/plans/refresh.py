"""Validate the wide daily table and publish the ten recovery analyses.

``recovery_report_refresh`` is the batch job a team schedules daily: it reads
the wide table with its declared schema, runs the checks first (a missing or
retyped column stops the run before anything is written), then writes every
analysis to a folder of the run. One commit names all folders, so readers see
either the previous run's outputs or this run's, never a mix; a run that fails
before it leaves the previous outputs readable.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rebound.functions.modes import MODE_COLUMNS
from rebound.operators import checks
from rebound.plans import wide
from rebound.sources.tables import WIDE_DAILY_SCHEMA, read_wide_daily, table_path
from rebound.sources.versioned import VersionedTable, job_folder

MANIFEST_SCHEMA = T.StructType([
    T.StructField("output", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])


def check_wide_schema(spark: SparkSession, root: str) -> None:
    """Fail unless the stored wide table has the thirteen expected columns with their types."""
    stored = spark.read.parquet(table_path(root, "mode_ridership_daily")).schema
    checks.require_columns(stored, WIDE_DAILY_SCHEMA)


def wide_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """Seven defect counts of the wide daily table, after checking its columns and types."""
    check_wide_schema(spark, root)
    return checks.wide_table_checks(read_wide_daily(spark, root))


def refresh_recovery_report(spark: SparkSession, root: str, out_root: str) -> list[tuple[str, int]]:
    """Write the checks and the ten analyses under ``out_root``; return (output, rows) per analysis."""
    outputs = {"wide_table_checks": wide_table_checks(spark, root)}
    outputs.update((name, job(spark, root)) for name, job in wide.ANALYSES.items())
    run = f"{out_root}/data/{uuid.uuid4().hex}"
    manifest = []
    for name, df in outputs.items():
        df.write.parquet(f"{run}/{name}")
        manifest.append((name, spark.read.schema(df.schema).parquet(f"{run}/{name}").count()))
    published = _published(spark, out_root)
    published.commit(published.current_version() + 1, {"parts": {name: f"{run}/{name}" for name in outputs}})
    return manifest[1:]


def _published(spark: SparkSession, out_root: str) -> VersionedTable:
    """The commits of a report; each output is a part of its own, with its own columns."""
    return VersionedTable(spark, out_root, MANIFEST_SCHEMA)


def recovery_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run and publish the ten analyses under the shared folder; the manifest of outputs."""
    manifest = refresh_recovery_report(spark, root, job_folder(spark, "recovery_report", root))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def read_output(spark: SparkSession, out_root: str, name: str, schema: T.StructType) -> DataFrame:
    """One output of the last published run."""
    return spark.read.schema(schema).parquet(_published(spark, out_root).current_parts()[name])


def _null_cells_sql(suffix: str) -> str:
    return " + ".join(f"CAST({p}{suffix} IS NULL AS BIGINT)" for p, _ in MODE_COLUMNS)


def _negative_cells_sql() -> str:
    return " + ".join(f"COALESCE(CAST({p}_total < 0 AS BIGINT), 0)" for p, _ in MODE_COLUMNS)


# The seven defect counts stated in SQL over a view named mode_ridership_daily.
WIDE_TABLE_CHECKS_SQL = f"""WITH d AS (
  SELECT ride_date, COUNT(*) AS variants FROM (SELECT DISTINCT * FROM mode_ridership_daily) GROUP BY ride_date
), r AS (
  SELECT ride_date, COUNT(*) AS n FROM mode_ridership_daily GROUP BY ride_date
)
SELECT 'rows' AS "check", CAST(COUNT(*) AS BIGINT) AS n FROM mode_ridership_daily
UNION ALL SELECT 'null_date', CAST(COUNT(*) AS BIGINT) FROM mode_ridership_daily WHERE ride_date IS NULL
UNION ALL SELECT 'repeated_date', CAST(COUNT(*) AS BIGINT) FROM r WHERE ride_date IS NOT NULL AND n > 1
UNION ALL SELECT 'conflicting_date', CAST(COUNT(*) AS BIGINT) FROM d WHERE ride_date IS NOT NULL AND variants > 1
UNION ALL SELECT 'null_total', CAST(COALESCE(SUM({_null_cells_sql('_total')}), 0) AS BIGINT) FROM mode_ridership_daily
UNION ALL SELECT 'null_ratio', CAST(COALESCE(SUM({_null_cells_sql('_pct_2019')}), 0) AS BIGINT) FROM mode_ridership_daily
UNION ALL SELECT 'negative_total', CAST(COALESCE(SUM({_negative_cells_sql()}), 0) AS BIGINT) FROM mode_ridership_daily"""
