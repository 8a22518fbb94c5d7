"""Ranking all rows across partitions, against a sort in Python."""

import contextlib
import random

from pyspark.sql import functions as F

from rebound.operators import ranking


@contextlib.contextmanager
def session_conf(spark, settings):
    """Run a block with other session settings, restoring the old ones."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rank_rows_matches_a_python_sort_across_many_partitions(spark):
    rng = random.Random(7)
    # Made-up values: many ties and NULLs, so the key decides most ranks.
    rows = [(i, None if rng.random() < 0.1 else rng.randint(0, 40)) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(13)
    # Keep all 17 range partitions so that offsets between partitions are exercised.
    with session_conf(spark, {"spark.sql.shuffle.partitions": "17",
                              "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = ranking.rank_rows(df, [F.col("v").desc_nulls_first(), F.col("id").asc()], "r")
        got = {r.id: r.r for r in ranked.collect()}
        parts = ranked.select(F.spark_partition_id().alias("p")).distinct().count()
    order = sorted(rows, key=lambda t: (t[1] is not None, -(t[1] or 0), t[0]))
    assert got == {row_id: n + 1 for n, (row_id, _) in enumerate(order)}
    assert parts > 1


def test_rank_rows_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert ranking.rank_rows(df, [F.col("v"), F.col("id")]).collect() == []
