"""Reshape a wide daily table into keyed long series.

A wide table holds one row per date (and maybe per agency) with a column pair per
mode: ``<prefix>_total`` and ``<prefix>_pct_2019``. The long form has one row per
(keys, date, mode). ``DataFrame.unpivot`` plans a single scan and an ``Expand``,
where a union of per-mode selects would scan the table once per mode. NULL
measures and repeated rows are kept: N wide rows give exactly 6N long rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebound.functions.modes import MODE_COLUMNS, ratio_column, total_column


def unpivot_totals(wide: DataFrame, ids: Sequence[str] = (), date_col: str = "ride_date",
                   modes: Sequence[tuple[str, str]] = MODE_COLUMNS) -> DataFrame:
    """``(ids..., dte, mode, total)``: one row per wide row and mode.

    Only the total columns are read, so the ratios are pruned from the scan.
    """
    values = [F.col(total_column(prefix)).alias(label) for prefix, label in modes]
    long = wide.select(*ids, F.col(date_col).alias("dte"), *values).unpivot(
        [*ids, "dte"], values=[label for _, label in modes],
        variableColumnName="mode", valueColumnName="total")
    return long.select(*ids, "dte", "mode", F.col("total").cast("long").alias("total"))


def unpivot_ratios(wide: DataFrame, ids: Sequence[str] = (), date_col: str = "ride_date",
                   modes: Sequence[tuple[str, str]] = MODE_COLUMNS) -> DataFrame:
    """``(ids..., dte, mode, pct_2019)``: the ratio columns alone, one row per mode."""
    values = [F.col(ratio_column(prefix)).alias(label) for prefix, label in modes]
    long = wide.select(*ids, F.col(date_col).alias("dte"), *values).unpivot(
        [*ids, "dte"], values=[label for _, label in modes],
        variableColumnName="mode", valueColumnName="pct_2019")
    return long.select(*ids, "dte", "mode", F.col("pct_2019").cast("decimal(18,6)").alias("pct_2019"))


def unpivot_measures(wide: DataFrame, ids: Sequence[str] = (), date_col: str = "ride_date",
                     modes: Sequence[tuple[str, str]] = MODE_COLUMNS) -> DataFrame:
    """``(ids..., dte, mode, total, pct_2019)``: each total kept with its own row's ratio."""
    pairs = [
        F.struct(F.col(total_column(prefix)).cast("long").alias("total"),
                 F.col(ratio_column(prefix)).cast("decimal(18,6)").alias("pct_2019")).alias(label)
        for prefix, label in modes
    ]
    long = wide.select(*ids, F.col(date_col).alias("dte"), *pairs).unpivot(
        [*ids, "dte"], values=[label for _, label in modes],
        variableColumnName="mode", valueColumnName="m")
    return long.select(*ids, "dte", "mode", F.col("m.total").alias("total"),
                       F.col("m.pct_2019").alias("pct_2019"))
