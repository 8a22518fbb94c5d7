"""Published outputs: versioned commits, refresh atomicity and the refresh manifest."""

import pytest
from pyspark.sql import types as T

from rebound.operators.checks import SchemaMismatch
from rebound.plans import refresh
from rebound.sources.versioned import VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("month", T.StringType())])


def test_versions_replace_only_touched_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"), SCHEMA, "month")
    table.replace_partitions(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA), 1)
    table.replace_partitions(spark.createDataFrame([(3, "b")], SCHEMA), 2)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a"), (3, "b")]
    assert sorted(tuple(r) for r in table.read(1).collect()) == [(1, "a"), (2, "b")]
    table.replace_partitions(spark.createDataFrame([], SCHEMA), 3, touched=["a"])
    assert [tuple(r) for r in table.read().collect()] == [(3, "b")]
    assert table.versions() == [1, 2, 3]


def test_schema_check_rejects_a_retyped_column(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "x")], "ride_date long, subways_total string").write.parquet(
        f"{folder}/mode_ridership_daily.parquet")
    with pytest.raises(SchemaMismatch):
        refresh.wide_table_checks(spark, folder)
