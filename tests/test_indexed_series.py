"""Indexed recovery of lines and agencies, with values worked out by hand."""

import datetime as dt

import pytest

from rebound.operators.baseline import indexed_recovery

DAY = dt.date(2020, 3, 1)

# Made up. Window of the ten days from each series' first date in 2020: series 1 has 100 and
# 300 in it (mean 200), series 2 starts in 2021 (mean 50), series 3 has no value in its window,
# series 4 has a mean of zero.
ROWS = [
    (1, dt.date(2019, 12, 31), 50, 25.0),
    (1, DAY, 100, 50.0),
    (1, DAY + dt.timedelta(days=9), 300, 150.0),
    (1, DAY + dt.timedelta(days=10), 500, 250.0),  # the eleventh day is outside
    (1, DAY + dt.timedelta(days=11), None, None),
    (2, dt.date(2021, 1, 1), 50, 100.0),
    (2, dt.date(2021, 2, 1), 75, 150.0),
    (4, DAY, 0, None),
    (4, DAY + dt.timedelta(days=20), 5, None),
]
WITHOUT_BASELINE = [(3, DAY, None), (3, DAY + dt.timedelta(days=30), 9)]


@pytest.mark.parametrize("keys", [["line_id"], ["agency_id", "mode"]])
def test_each_series_is_rebased_to_its_own_window(spark, keys):
    rows = [(k, d, total) for k, d, total, _ in ROWS] + WITHOUT_BASELINE
    series = spark.createDataFrame(rows, "id bigint, dte date, total bigint")
    series = series.selectExpr("id as line_id", "id div 3 as agency_id", "concat('m', id) as mode", "dte", "total")
    got = indexed_recovery(series, keys).select("line_id", "dte", "total", "index_baseline100").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == ROWS
