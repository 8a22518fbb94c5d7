"""Recovery milestones against exact brute force, and the report re-send audit on built rows."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rebound.operators import milestones
from rebound.plans import reports

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Ratios as whole percents (None: not reported) with day gaps between rows.
ratio_series_st = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3), st.one_of(st.none(), st.integers(0, 120))),
    min_size=1, max_size=30)


def build_rows(series, start=dt.date(2020, 1, 1)):
    rows, day = [], start
    for gap, pct in series:
        day = day + dt.timedelta(days=gap)
        rows.append((day, None if pct is None else Decimal(pct) / 100))
    return rows


def brute_milestones(rows, levels=(50, 75, 90)):
    means = []
    for i, (day, _) in enumerate(rows):
        frame = [r for _, r in rows[max(0, i - 3): i + 4] if r is not None]
        if frame:
            means.append((Fraction(sum(frame)) / len(frame), day))
    if not means:
        return None
    trough_mean, trough_day = min(means)
    reached = []
    for level in levels:
        days = [d for m, d in means if d >= trough_day and m * 100 >= level]
        reached.append(min(days) if days else None)
    return (trough_day, float(trough_mean * 100), *reached)


def series_df(spark, rows, key="L1"):
    data = [(key, day, 1, ratio) for day, ratio in rows]
    return spark.createDataFrame(data, "series string, dte date, total long, pct_2019 decimal(18,6)")


@SETTINGS
@given(ratio_series_st)
def test_milestones_match_brute_force(spark, series):
    rows = build_rows(series)
    got = milestones.recovery_milestones(series_df(spark, rows), ["series"]).collect()
    expected = brute_milestones(rows)
    if expected is None:
        assert got == []
    else:
        assert len(got) == 1
        assert tuple(got[0])[1:] == expected


def test_milestones_start_at_the_trough_and_skip_undated_rows(spark):
    # Made-up series: at the 2019 level, a drop, then a climb back.
    pcts = [100] * 7 + [10] * 7 + [40, 60, 80, 95, 95, 95, 95, 95, 95, 95]
    rows = build_rows([(1, p) for p in pcts]) + [(None, Decimal("0.01"))]
    got = milestones.recovery_milestones(series_df(spark, rows), ["series"]).collect()[0]
    expected = brute_milestones(rows[:-1])
    assert tuple(got)[1:] == expected
    assert got.trough_date > rows[6][0]
    assert got.reached_90_on is not None and got.reached_90_on > got.trough_date


def test_resend_audit_counts_files_and_changed_values(spark, tmp_path):
    header = "report_date," + ",".join(
        f"{p}_riders,{p}_vs_2019" for p in ("subways", "buses", "lirr", "metro_north", "bridges_tunnels",
                                           "staten_island"))
    same = "01/05/2021,100,50%,,,,,,,,,,"
    changed = "01/05/2021,120,55%,,,,,,,,,,"
    other_day = "01/06/2021,90,45%,,,,,,,,,,"
    t0 = dt.datetime(2021, 1, 7, 8, 0)
    # Made-up uploads: one agency sends a file, re-sends it unchanged, then corrects it.
    files = [("a.csv", [header, same, other_day]), ("b.csv", [header, same]), ("c.csv", [header, changed])]
    rows, rid = [], 0
    for n, (name, lines) in enumerate(files):
        for i, raw in enumerate(lines):
            rid += 1
            rows.append((rid, 7, name, i + 1, t0 + dt.timedelta(hours=n, seconds=i), raw))
    spark.createDataFrame(
        rows, "report_id long, agency_id long, file_name string, line_no int, received_at timestamp, raw_line string"
    ).write.parquet(f"{tmp_path}/report_lines.parquet")
    got = {r.ride_date: r for r in reports.report_resend_audit(spark, str(tmp_path)).collect()}
    day = got[dt.date(2021, 1, 5)]
    assert (day.n_files, day.n_lines, day.n_versions, day.values_changed) == (3, 3, 2, True)
    assert day.first_received_at == t0 + dt.timedelta(seconds=1)
    assert day.last_received_at == t0 + dt.timedelta(hours=2, seconds=1)
    single = got[dt.date(2021, 1, 6)]
    assert (single.n_files, single.n_lines, single.n_versions, single.values_changed) == (1, 1, 1, False)
