"""Split series into phases of steady level: the best of all possible splits."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def best_split(values: np.ndarray, least_rows: int, phase_cost: float) -> list[int]:
    """Where phases start: the split with the least squared deviations from phase means, plus ``phase_cost`` a phase.

    The best split up to each row extends the best split up to some earlier row, so all
    splits are weighed in time that grows with the square of the length.
    """
    size = len(values)
    if size < 2 * least_rows:
        return [0]
    centered = values - values.mean()
    sums = np.concatenate(([0.0], np.cumsum(centered)))
    squares = np.concatenate(([0.0], np.cumsum(centered * centered)))
    cost, start = np.full(size + 1, np.inf), np.zeros(size + 1, int)
    cost[0] = 0.0
    for end in range(least_rows, size + 1):
        starts = np.arange(end - least_rows + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        whole = cost[starts] + within + phase_cost
        start[end] = whole.argmin()
        cost[end] = whole[start[end]]
    found, end = [], size
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def steady_phases(series: DataFrame, keys: Sequence[str], date_col: str = "dte", ratio_col: str = "pct_2019",
                  least_rows: int = 28, phase_cost: float = 0.5) -> DataFrame:
    """Per series, its phases: runs of at least ``least_rows`` rows, each near a level of its own.

    Returns ``keys``, the first and last date, the rows, the mean ratio in percent and its
    change from the phase before (null for the first). Rows without a ratio are left out;
    series too short for two phases are one. A series is handled in one task, so it should
    have no more than about a row a day.
    """
    keys = list(keys)

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_date", "_ratio"], ignore_index=True)
        ratios = rows["_ratio"].to_numpy()
        starts = np.array(best_split(ratios, least_rows, phase_cost))
        ends = np.append(starts[1:], len(rows))
        means = 100 * np.add.reduceat(ratios, starts) / (ends - starts)
        phases = rows.loc[starts, keys].reset_index(drop=True)
        phases["start_date"], phases["end_date"] = rows["_date"].to_numpy()[starts], rows["_date"].to_numpy()[ends - 1]
        phases["n_days"], phases["avg_pct_of_2019"] = ends - starts, means
        phases["change"] = [None, *np.diff(means)]
        return phases

    schema = T.StructType([series.schema[k] for k in keys]).add("start_date", T.DateType()).add("end_date", T.DateType()).add(
        "n_days", T.LongType()).add("avg_pct_of_2019", T.DoubleType()).add("change", T.DoubleType())
    rated = series.where(F.col(ratio_col).isNotNull() & F.col(date_col).isNotNull())
    rows = rated.select(*keys, F.col(date_col).alias("_date"), F.col(ratio_col).cast("double").alias("_ratio"))
    return rows.groupBy(*keys).applyInPandas(split, schema)
