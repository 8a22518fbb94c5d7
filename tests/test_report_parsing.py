"""The report-line parser against a plain Python reading of the same rules."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from rebound.sources.reports import classify_report_lines, parsed_report_rows, quarantined_report_lines
from rebound.sources.tables import REPORT_LINES_SCHEMA


def split_outside_quotes(line):
    """Split at each comma followed by an even number of double quotes."""
    fields, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line.count('"', i + 1) % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
    fields.append(line[start:])
    return [f.strip(" ") for f in fields]


def parse_date(text):
    try:
        if re.fullmatch(r"\d{2}/\d{2}/\d{4}", text):
            return dt.datetime.strptime(text, "%m/%d/%Y").date()
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return dt.datetime.strptime(text, "%Y-%m-%d").date()
    except ValueError:
        return None
    return None


def parse_by_hand(raw):
    line = raw[1:] if raw.startswith("﻿") else raw
    line = line[:-1] if line.endswith("\r") else line
    if line.strip(" ") == "":
        return "blank", None
    fields = split_outside_quotes(line)
    if fields[0] == "report_date":
        return "header", None
    day = parse_date(fields[0])
    ok = len(fields) == 13 and day is not None
    if ok:
        for i in range(1, 13, 2):
            ok = ok and re.fullmatch(r'(\d+|"\d+"|"\d{1,3}(,\d{3})+")?', fields[i]) is not None
            ok = ok and re.fullmatch(r"(\d+(\.\d+)?%)?", fields[i + 1]) is not None
    if not ok:
        return "invalid", None
    values = [day]
    for i in range(1, 13, 2):
        r, p = fields[i], fields[i + 1]
        values.append(int(r.replace('"', "").replace(",", "")) if r else None)
        values.append((Decimal(p[:-1]) / 100).quantize(Decimal("0.000001")) if p else None)
    return "data", tuple(values)


# Made-up report lines for the test, covering each rule once.
MADE_UP = [
    "report_date,subways_riders,subways_vs_2019,buses_riders,buses_vs_2019,lirr_riders,lirr_vs_2019,"
    "metro_north_riders,metro_north_vs_2019,bridges_tunnels_riders,bridges_tunnels_vs_2019,"
    "staten_island_riders,staten_island_vs_2019",
    "﻿03/16/2023,120650,,43583,67.6%,7049,79%,5832,71.5%,25084,91%,197,48%\r",
    ' 2024-02-29 , "1,234,567" , 52.44% ,,, "12" , 3% ,,,,,,',
    "02/30/2021,1,1%,2,2%,3,3%,4,4%,5,5%,6,6%",
    "13/45/2021,1,1%,2,2%,3,3%,4,4%,5,5%,6,6%",
    "N/A,1,1%,2,2%,3,3%,4,4%,5,5%,6,6%",
    "03/16/2023,1,1%,2,2%,3,3%,4,4%,5,5%,6",
    '03/16/2023,"12,34",1%,2,2%,3,3%,4,4%,5,5%,6,6%',
    "03/16/2023,1,1.%,2,2%,3,3%,4,4%,5,5%,6,6%",
    "   ", "\r", "", "﻿", "\x00\x00\x00", "end of file",
    '"03/16/2023,1,1%,2,2%,3,3%,4,4%,5,5%,6,6%',
    "03/16/2023,1,1%,2,2%,3,3%,4,4%,5,5%,6,6%\r\r",
    '03/16/2023,"1\x01234",1%,2,2%,3,3%,4,4%,5,5%,6,6%',
    'report_date,"x', 'report_date"x,y"', ' report_date ', 'report_date , a', '"report_date",a',
    "2021-01-01" + "," + " " * 5000 + "," * 11 + "x",
    "2021-01-01" + ", " * 12 + " " * 5000,
    "2024-02-29,12,1%,,,,,,,,,,",
]


def test_made_up_lines(spark):
    check_lines(spark, MADE_UP)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_uploaded_lines(spark, data_dir, scale):
    raw = [r.raw_line for r in spark.read.parquet(f"{data_dir}/{scale}/report_lines.parquet").collect()]
    check_lines(spark, raw)


def check_lines(spark, raw_lines):
    rows = [(n, 1, "f.csv", n, dt.datetime(2024, 1, 1), raw) for n, raw in enumerate(raw_lines)]
    df = spark.createDataFrame(rows, REPORT_LINES_SCHEMA)
    got = {r.report_id: r for r in classify_report_lines(df).collect()}
    for n, raw in enumerate(raw_lines):
        kind, values = parse_by_hand(raw)
        row = got[n]
        assert row.line_kind == kind, raw
        if kind == "data":
            spark_values = (row.ride_date,) + tuple(row[c] for c in row.asDict() if c.endswith(("_total", "_pct_2019")))
            assert spark_values == values, raw


@pytest.mark.parametrize("riders, percent, kind", [
    ("1", "52%", "data"),
    ("1", "1234567890123456%", "invalid"),
    ("1", "12345678901234567890%", "invalid"),
    ("12345678901234567890", "52%", "invalid"),
])
def test_numbers_too_large_for_their_column_make_a_line_invalid(spark, riders, percent, kind):
    line = f"03/01/2023,{riders},{percent}" + "," * 10  # made up
    rows = spark.createDataFrame([(1, 1, "f", 2, dt.datetime(2023, 3, 2), line)], REPORT_LINES_SCHEMA)
    classified = classify_report_lines(rows)
    assert [r.line_kind for r in classified.collect()] == [kind]
    assert parsed_report_rows(classified).count() == (kind == "data")
    assert quarantined_report_lines(classified).count() == (kind == "invalid")
