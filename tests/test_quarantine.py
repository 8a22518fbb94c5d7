"""Feed quarantine: the broadcast of line ids and the shuffle join give the same rows."""

import datetime as dt
from decimal import Decimal

from rebound.operators.upsert import feed_quarantine
from rebound.sources.tables import LINE_FEED_SCHEMA, LINES_SCHEMA

T0 = dt.datetime(2023, 3, 1, 6, 0)


def test_both_join_paths_agree(spark):
    lines = spark.createDataFrame([(1, 10, "Bus", "A", None, None), (2, 10, "Bus", "B", None, None)],
                                  LINES_SCHEMA)
    # Made-up feed: a hot unknown line, copies, no date, negative totals, a NULL line id.
    feed = [(7, 10, dt.date(2023, 3, 1), 5, Decimal("0.5"), T0, "api")] * 50
    feed += [
        (1, 10, dt.date(2023, 3, 1), -1, None, T0, "api"),
        (7, 10, dt.date(2023, 3, 2), -1, None, T0, "api"),
        (2, 10, None, -1, None, T0, "api"),
        (None, 10, dt.date(2023, 3, 3), 4, None, T0, "api"),
        (2, 10, dt.date(2023, 3, 3), 4, None, T0, "api"),
    ]
    df = spark.createDataFrame(feed, LINE_FEED_SCHEMA)

    def key(row):
        return tuple(str(x) for x in row)

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        broadcast = sorted(feed_quarantine(df, lines).collect(), key=key)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = sorted(feed_quarantine(df, lines).collect(), key=key)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert broadcast == shuffled
    reasons = [r.reason for r in broadcast]
    # The 50 copies, line 7's negative total (unknown comes first) and the NULL line id.
    assert reasons.count("unknown_line") == 52
    assert reasons.count("negative_total") == 1
    assert reasons.count("no_date") == 1
    assert len(reasons) == 54
