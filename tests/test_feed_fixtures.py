"""Line, agency, region and report jobs on small made-up tables, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from feed_rows import T0, day, feed_row, write_tables
from wide_rows import wide_row

from rebound.plans import refresh, reports
from rebound.sources.tables import REPORT_LINES_SCHEMA

T1 = T0 + dt.timedelta(days=40)
FRI, SAT, TUE, FEB = day("2022-01-07"), day("2022-01-08"), day("2022-01-11"), day("2022-02-01")
JAN = day("2022-01-01")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    line_rows = [(1, 10, " subway ", "A", None, None), (2, 10, "SUBWAY", "B", None, None), (3, 10, "Bus", "C", None, None),
                 (4, 20, "Metro North", "D", None, None), (5, 20, "metro-north", "E", None, None)]
    feed = [
        feed_row(1, 10, FRI, 100), feed_row(1, 10, FRI, 100),               # a re-sent copy
        feed_row(1, 10, FRI, 90, T1, "correction", "0.45"),
        feed_row(1, 10, FRI, 95, T1, "manual", "0.4"),                      # same time: the greater total
        feed_row(1, 10, SAT, 40, ratio="0.8"), feed_row(1, 10, TUE, None, ratio=None), feed_row(1, 10, None, 3),
        feed_row(2, 10, FRI, 50, ratio="0.6"), feed_row(2, 10, FRI, 50, ratio="0.7"),  # the greater ratio
        feed_row(2, 10, FEB, 60, ratio="1"),
        feed_row(3, 10, FRI, 10, ratio=None), feed_row(3, 10, FEB, -5),     # negative: not in the series
        feed_row(4, 20, FRI, 5), feed_row(9, 10, FRI, 5),                   # no known mode, no such line
        feed_row(5, 99, SAT, 7, ratio="0.25"),                              # the agency is that of the line
    ]
    agencies = [(10, "N", "North", "north", None, None, None), (20, "X", "Other", None, None, None, None)]
    return write_tables(spark, str(tmp_path_factory.mktemp("feed")), line_rows, feed, agencies)


@pytest.fixture(scope="module")
def report_folder(spark, tmp_path_factory):
    header = "report_date," + ",".join(f"{p}_riders,{p}_vs_2019" for p in (
        "subways", "buses", "lirr", "metro_north", "bridges_tunnels", "staten_island"))
    rows = [(1, 10, "a.csv", 1, T0, header), (2, 10, "a.csv", 2, T0, '01/07/2022,"1,000",50%,20,40.5%,,,,,,,,'),
            (3, 10, "a.csv", 3, T0, "junk"), (4, 10, "b.csv", 1, T1, header),
            (5, 10, "b.csv", 2, T1, "2022-01-07,900,45%,,,,,,,,,,"), (6, 10, "b.csv", 3, T1, "01/08/2022,7,20%,8,20%,,,,,,,,"),
            (7, 10, "b.csv", 4, T1, "")]
    folder = write_tables(spark, str(tmp_path_factory.mktemp("reports")), [(1, 10, "Subway", "A", None, None)],
                          [feed_row(1, 10, FRI, 950), feed_row(1, 10, TUE, 5)])
    spark.createDataFrame(rows, REPORT_LINES_SCHEMA).write.parquet(f"{folder}/report_lines.parquet")
    return folder


NONE = (None, None)
REPORTS = {
    # The re-sent day replaces the older one whole, its missing buses too.
    reports.agency_daily_wide: [(10, FRI, 900, Decimal("0.45"), *NONE * 5),
                                (10, SAT, 7, Decimal("0.2"), 8, Decimal("0.2"), *NONE * 4)],
    reports.agency_kpis_from_reports: [(10, SAT, 20.0, "Bridges_Tunnels", None, "Bus", 20.0)],
    reports.report_feed_reconciliation: [
        (10, "Subway", FRI, 900, 950, -50), (10, "Subway", SAT, 7, None, None), (10, "Bus", SAT, 8, None, None),
        (10, "Subway", TUE, None, 5, None)],
    reports.report_file_summary: [(10, "a.csv", 3, 0, 1, 1, 1, 1, FRI, FRI, T0, T0), (10, "b.csv", 4, 1, 1, 2, 0, 2, FRI, SAT, T1, T1)],
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report_job(spark, report_folder, job):
    got, expected = [tuple(r) for r in job(spark, report_folder).collect()], REPORTS[job]
    assert len(got) == len(expected)
    assert [row for row in expected if row not in got] == []


def test_wide_table_checks_count_each_defect(spark, wide_table):
    full, negative, missing = [(5, 0.5)] * 6, [(-1, 0.5), *[(5, 0.5)] * 5], [(None, None), (5, None), *[(5, 0.5)] * 4]
    folder = wide_table([wide_row("2022-01-01", full), wide_row("2022-01-01", full), wide_row("2022-01-02", full),
                         wide_row("2022-01-02", negative), wide_row(None, missing)])
    assert {tuple(r) for r in refresh.wide_table_checks(spark, folder).collect()} == {
        ("rows", 5), ("null_date", 1), ("repeated_date", 2), ("conflicting_date", 1), ("null_total", 1), ("null_ratio", 2),
        ("negative_total", 1)}
