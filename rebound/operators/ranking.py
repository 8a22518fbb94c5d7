"""Rank every row of a DataFrame in one total order, with no task holding all rows.

A window without ``partitionBy`` moves the whole input into one task. Instead,
rows are range-partitioned and sorted by the order, numbered within their
partition, and each partition's numbers are shifted by the row count of the
partitions before it. The per-partition counts form a table with one row per
partition, so its size is bounded by the partition count, never by the data;
that table is the only thing broadcast.

The numbered rows are checkpointed to the session's checkpoint folder before
the counts are taken: range boundaries come from sampling, and both uses must
see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebound.sources.versioned import shared_folder

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's position within its partition below it.
_POSITION_BITS = 33


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with ``rank_col`` = 1, 2, ... in ``order``, which should be a total order.

    Rows equal under ``order`` get distinct but arbitrary ranks, so end the order
    with a key. Triggers one job that materializes the sorted rows under the
    context's checkpoint folder (``spark.checkpoint.dir``).
    """
    shared_folder(df.sparkSession)  # gives the context a checkpoint folder where it has none
    numbered = df.orderBy(*order).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint()
    located = numbered.withColumns({
        "_part": F.shiftright(F.col("_row_id"), _POSITION_BITS),
        "_pos": F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
    })
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a window over it is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = located.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_pos") + F.lit(1)).drop(
        "_row_id", "_part", "_pos", "_offset")
