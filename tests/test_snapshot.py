"""Latest-row operators on small made-up tables with missing dates."""

import datetime as dt

from rebound.operators.snapshot import latest_row_per_group, latest_rows_per_group


def test_one_aggregate_equals_join_back(spark):
    rows = [
        (1, dt.date(2024, 1, 1), 10, None),
        (1, dt.date(2024, 1, 3), None, "b"),
        (1, None, 99, "z"),
        (2, dt.date(2023, 12, 31), 5, "a"),
        (3, None, 7, "q"),
        (4, dt.date(2024, 2, 1), None, None),
    ]
    df = spark.createDataFrame(rows, "g long, d date, v long, s string")
    one = latest_row_per_group(df, ["g"], "d")
    joined = latest_rows_per_group(df, ["g"], "d")
    assert one.columns == joined.columns == ["g", "d", "v", "s", "latest_date"]
    assert sorted(one.collect()) == sorted(joined.collect())
    assert {r.g for r in one.collect()} == {1, 2, 4}
