"""Network jobs against brute-force readings of the line series, and on small made-up feeds."""

import datetime as dt

import numpy as np
import pytest
from feed_rows import day, feed_row, write_tables
from pyspark.sql import functions as F

from rebound.operators.week_shape import SHARES, week_groups
from rebound.plans import network


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def made_up(spark, tmp_path, totals, agency=10, ratio="0.5"):
    """A folder with one bus line per key of ``totals``, which maps lines to {day: total}."""
    return write_tables(
        spark, str(tmp_path), [(line, agency, "Bus", "A", None, None) for line in totals],
        [feed_row(line, agency, d, t, ratio=ratio) for line, days in totals.items() for d, t in days.items()])


def test_lines_with_long_gaps_are_filled_in_many_tasks(spark, tmp_path):
    # Made-up lines that reported on two days ten years apart: few rows to read, many days to fill.
    folder = made_up(spark, tmp_path, {line: {day("2010-01-01"): 1, day("2020-01-01"): 3} for line in range(200)})
    tasks = network.line_daily_filled(spark, folder).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 * 3653
    assert max(r["count"] for r in tasks) < 400_000


def test_a_fall_of_exactly_a_fifth_is_low(spark, tmp_path):
    # Made-up lines: on the 15th both carry 80 where 100 is usual; on the 16th one carries 81.
    week = {day("2022-03-08"): 100, day("2022-03-09"): 100, day("2022-03-15"): 80, day("2022-03-16"): 80}
    folder = made_up(spark, tmp_path, {1: week, 2: week | {day("2022-03-16"): 81}})
    got = [tuple(r) for r in network.agency_disruptions(spark, folder).collect()]
    assert got == [(10, day("2022-03-15"), day("2022-03-15"), 1, 2, 40.0)]


def test_a_month_that_empties_is_reported(spark, tmp_path):
    # Made-up feed: a count of 5 is corrected to a keying error a month later.
    date = day("2022-01-03")
    folder = write_tables(spark, str(tmp_path), [(1, 10, "Bus", "A", None, None)], [
        feed_row(1, 10, date, 5, dt.datetime(2022, 1, 31, 23, 59)),
        feed_row(1, 10, date, -5, dt.datetime(2022, 3, 1), "correction")])
    got = sorted(tuple(r) for r in network.monthly_riders_revisions(spark, folder).collect())
    month = day("2022-01-01")
    assert got == [("Bus", month, day("2022-01-31"), 5, 1), ("Bus", month, day("2022-03-31"), None, 0)]


def squared_distances(points, groups):
    return sum(((points[groups == g] - points[groups == g].mean(axis=0)) ** 2).sum() for g in set(groups))


def least_distances(points, k=4, starts=300):
    """The least sum of squared distances that many plain k-means runs from random members reach."""
    rng, best = np.random.default_rng(7), np.inf
    for _ in range(starts):
        centers = points[rng.choice(len(points), k, replace=False)]
        for _ in range(60):
            groups = ((points[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
            centers = np.array([points[groups == g].mean(axis=0) if (groups == g).any() else centers[g] for g in range(k)])
        best = min(best, squared_distances(points, groups))
    return best


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_week_groups_are_near_the_best(spark, data_dir, scale):
    rows = network.line_week_groups(spark, f"{data_dir}/{scale}").collect()
    points, groups = np.array([r[1:8] for r in rows]), np.array([r.week_group for r in rows])
    assert set(groups) == {1, 2, 3, 4}
    assert np.allclose(points.sum(axis=1), 1)
    assert squared_distances(points, groups) <= 1.05 * least_distances(points)
    weekend = [points[groups == g][:, 5:].sum(axis=1).mean() for g in (1, 2, 3, 4)]
    assert weekend == sorted(weekend)


@pytest.mark.parametrize("shapes, groups", [(0, []), (1, [1, 1]), (3, [1, 1, 2, 2, 3, 3]), (4, [1, 1, 2, 2, 3, 3, 4, 4])])
def test_few_different_weeks_are_groups_of_their_own(spark, shapes, groups):
    rows = [(2 * k + c, *[(1 - 0.1 * k) / 5] * 5, 0.05 * k, 0.05 * k) for k in range(shapes) for c in (0, 1)]
    profiles = spark.createDataFrame(rows, "line_id long, " + ", ".join(f"{s} double" for s in SHARES))
    got = week_groups(profiles)
    assert got.columns == ["line_id", *SHARES, "week_group"]
    assert [r.week_group for r in got.orderBy("line_id").collect()] == groups
