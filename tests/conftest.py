import os
import tempfile

import pytest

from rebound.sources.tables import WIDE_DAILY_SCHEMA


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def wide_table(spark, tmp_path):
    """Write wide rows as ``mode_ridership_daily`` under a fresh folder; returns the folder."""

    def write(rows):
        folder = str(tmp_path)
        spark.createDataFrame(rows, WIDE_DAILY_SCHEMA).write.mode("errorifexists").parquet(
            f"{folder}/mode_ridership_daily.parquet")
        return folder

    return write
