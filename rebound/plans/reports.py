"""Jobs over uploaded CSV reports ``report_lines`` (and, for reconciliation, the line feed).

Reports are parsed line by line into typed wide rows (``parse_report_lines``);
lines that are not blank, not a header and not valid data are quarantined.
``agency_daily_wide`` keeps one row per agency and day, the latest received
report winning with its twelve values taken whole. The agency analyses unpivot
that table with ``agency_id`` kept as a series key and apply the same operators
as the single-table analyses.

Partitioning: the upsert is an aggregate keyed by (agency, day), combined
map-side, so re-sent files and the hub agency's reports spread over all days;
per-series windows are keyed by (agency, mode), whose rows are bounded by the
number of days; grouped profiles combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebound.functions.modes import MODE_COLUMNS
from rebound.operators import anomalies, baseline, periods, reshape, snapshot, upsert
from rebound.plans.lines import build_line_series, daily_mode_totals
from rebound.sources.reports import (MEASURE_COLUMNS, classify_report_lines, parsed_report_rows,
                                     quarantined_report_lines)
from rebound.sources.tables import read_report_lines
from rebound.sources.versioned import published

SERIES = ["agency_id", "mode"]


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return classify_report_lines(read_report_lines(spark, root))


def latest_report_rows(parsed: DataFrame) -> DataFrame:
    """One wide row per (agency, day): the latest received line wins, then the greater report id."""
    latest = upsert.latest_per_key(parsed, ["agency_id", "ride_date"], upsert.REPORT_RANK)
    return latest.select("agency_id", "ride_date", *MEASURE_COLUMNS)


def build_agency_daily_wide(spark: SparkSession, root: str) -> DataFrame:
    return latest_report_rows(parsed_report_rows(_classified(spark, root)))


def parse_report_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid data lines of uploaded reports as typed wide daily rows, one per line."""
    return parsed_report_rows(_classified(spark, root))


def report_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Report lines that are neither blank, a header nor a valid data line, unchanged.

    They are written to a table of their own, for review.
    """
    return published(quarantined_report_lines(_classified(spark, root)), "report_line_quarantine", root)


def agency_daily_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide daily row per agency and date; a re-sent report replaces an older one whole."""
    return build_agency_daily_wide(spark, root)


def _agency_measures(spark: SparkSession, root: str) -> DataFrame:
    return reshape.unpivot_measures(build_agency_daily_wide(spark, root), ids=["agency_id"])


def _agency_totals(spark: SparkSession, root: str) -> DataFrame:
    return reshape.unpivot_totals(build_agency_daily_wide(spark, root), ids=["agency_id"])


def agency_daily_vs_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Per agency, day and mode: percent of and change against 2019, with the period band."""
    long = _agency_measures(spark, root).where(
        F.col("total").isNotNull() | F.col("pct_2019").isNotNull())
    out = baseline.compare_to_2019(long)
    return out.select("agency_id", "dte", "mode", "total", "pct_of_2019", "pct_change_vs_2019", "period_band")


def agency_seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean riders and ratio (a fraction) per agency, mode, ISO weekday and month."""
    out = periods.seasonal_profile(_agency_measures(spark, root), SERIES, require_measure=True)
    return out.select("agency_id", "mode", "dow", "month", "avg_riders", "avg_pct_of_2019")


def agency_monthly_from_reports(spark: SparkSession, root: str) -> DataFrame:
    """Monthly riders and mean percent of 2019 per agency and mode."""
    out = periods.monthly_series(_agency_measures(spark, root), SERIES, require_measure=True)
    return out.select("agency_id", "month", "mode", "riders", "avg_pct_of_2019")


def _agency_flags(spark: SparkSession, root: str) -> DataFrame:
    long = anomalies.keep_series_with_values(_agency_totals(spark, root), SERIES)
    return anomalies.flag_anomalies(long, SERIES)


def agency_daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Anomaly flags per agency and mode on report-derived daily totals."""
    return _agency_flags(spark, root).select(
        "agency_id", "mode", "dte", "total", "ma7", "delta", "pct_delta", "is_anomaly")


def agency_anomaly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per agency and mode: report days flagged anomalous, all days and the share flagged."""
    return anomalies.anomaly_summary(_agency_flags(spark, root), SERIES)


def agency_indexed_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Each agency and mode's report totals rebased to 100 over a ten-day baseline window."""
    out = baseline.indexed_recovery(_agency_totals(spark, root), SERIES)
    return out.select("agency_id", "mode", "dte", "total", "index_baseline100")


def agency_kpis_from_reports(spark: SparkSession, root: str) -> DataFrame:
    """Per agency on its latest reported date: mean, highest and lowest mode recovery."""
    latest = snapshot.latest_row_per_group(build_agency_daily_wide(spark, root), ["agency_id"], "ride_date")
    ratios = reshape.unpivot_ratios(latest, ids=["agency_id", "latest_date"])
    return snapshot.group_kpis(ratios, ["agency_id", "latest_date"], "mode")


def report_resend_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per agency and day: how many uploaded files and data lines reported it, and whether values changed.

    ``n_versions`` counts distinct sets of the twelve values; ``values_changed``
    is true when re-sent lines disagree. Both distinct counts are planned as a
    two-level aggregate, so the lines of a much re-sent day are reduced in many
    tasks before they meet.
    """
    parsed = parsed_report_rows(_classified(spark, root))
    audit = parsed.groupBy("agency_id", "ride_date").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct(F.struct(*MEASURE_COLUMNS)).alias("n_versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return audit.select("agency_id", "ride_date", "n_files", "n_lines", "n_versions",
                        (F.col("n_versions") > 1).alias("values_changed"),
                        "first_received_at", "last_received_at")


def report_file_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per uploaded file: how its lines were classified, the days it covers and when it arrived.

    Counts the file's lines of each kind (blank, header, data, invalid), the
    distinct days its data lines report, their first and last day, and the first
    and last receipt time, so a review can find files that are mostly junk or
    cover unexpected days. One grouped aggregate over the classified lines; the
    distinct day count is planned as a two-level aggregate, so a very large file
    is reduced in many tasks before its lines meet.
    """
    classified = _classified(spark, root)
    kind = F.col("line_kind")
    data_day = F.when(kind == "data", F.col("ride_date"))
    out = classified.groupBy("agency_id", "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(kind == k).alias(f"{k}_lines") for k in ("blank", "header", "data", "invalid")],
        F.count_distinct(data_day).alias("data_days"),
        F.min(data_day).alias("first_ride_date"),
        F.max(data_day).alias("last_ride_date"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return out


def report_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Report-derived daily totals against the line-feed roll-up per agency, mode and day."""
    keys = ["agency_id", "mode", "dte"]
    reported = (_agency_totals(spark, root).where(F.col("total").isNotNull())
                .select(*keys, F.col("total").alias("report_total")))
    rolled = (daily_mode_totals(build_line_series(spark, root)).where(F.col("total").isNotNull())
              .select(*keys, F.col("total").alias("lines_total")))
    joined = reported.join(rolled, keys, "full_outer")
    return joined.select(*keys, "report_total", "lines_total",
                         (F.col("report_total") - F.col("lines_total")).alias("diff"))


# --------------------------------------------------------------------------
# The same results stated in SQL over a view named report_lines (and the line
# feed views for reconciliation). Fields are split at commas followed by an even
# number of double quotes, by masking the other commas: the field rule as the
# format states it, not the whole-line patterns the Spark parser uses, so the two
# check each other.
# --------------------------------------------------------------------------

def _field(i: int) -> str:
    return f"fs[{i + 1}]"


_RIDERS_RE = r'^(\d+|"\d+"|"\d{1,3}(,\d{3})+")?$'
_PERCENT_RE = r"^(\d+(\.\d+)?%)?$"


def _valid_shape_sql() -> str:
    checks = ["len(fs) = 13"]
    for i in range(1, 13, 2):
        checks.append(f"regexp_full_match({_field(i)}, '{_RIDERS_RE}')")
        checks.append(f"regexp_full_match({_field(i + 1)}, '{_PERCENT_RE}')")
    return " AND ".join(checks)


def _values_sql() -> str:
    cols = []
    for n, (prefix, _) in enumerate(MODE_COLUMNS):
        r, p = _field(1 + 2 * n), _field(2 + 2 * n)
        cols.append(f"CASE WHEN {r} <> '' THEN TRY_CAST(regexp_replace({r}, '[\",]', '', 'g') AS BIGINT) END"
                    f" AS {prefix}_total")
        cols.append(f"CASE WHEN {p} <> '' THEN CAST(CAST(replace({p}, '%', '') AS DECIMAL(24,6)) * 0.01"
                    f" AS DECIMAL(18,6)) END AS {prefix}_pct_2019")
    return ",\n    ".join(cols)


_CLASSIFIED_CTE = f"""cleaned AS (
  SELECT *, regexp_replace(regexp_replace(raw_line, '^\\x{{FEFF}}', ''), '\\r$', '') AS l FROM report_lines
), split AS (
  SELECT *, list_transform(
      string_split(array_to_string(list_transform(string_split(l, '"'),
        lambda x, i: CASE WHEN (len(string_split(l, '"')) - i) % 2 = 1 THEN replace(x, ',', chr(1)) ELSE x END), '"'), ','),
      lambda x: trim(replace(x, chr(1), ','))) AS fs
  FROM cleaned
), dated AS (
  SELECT *, CASE
      WHEN regexp_full_match(fs[1], '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime(fs[1], '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(fs[1], '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(fs[1], '%Y-%m-%d') AS DATE)
    END AS ride_date
  FROM split
), classified AS (
  SELECT *, CASE WHEN trim(l) = '' THEN 'blank' WHEN fs[1] = 'report_date' THEN 'header'
      WHEN {_valid_shape_sql()} AND ride_date IS NOT NULL THEN 'data' ELSE 'invalid' END AS kind
  FROM dated
)"""

_PARSED_CTE = f"""{_CLASSIFIED_CTE}, parsed AS (
  SELECT report_id, agency_id, file_name, received_at, ride_date,
    {_values_sql()}
  FROM classified WHERE kind = 'data'
)"""

_MEASURE_LIST = ", ".join(MEASURE_COLUMNS)

_WIDE_CTE = f"""{_PARSED_CTE}, wide AS (
  SELECT agency_id, ride_date, {_MEASURE_LIST} FROM (
    SELECT *, row_number() OVER (PARTITION BY agency_id, ride_date ORDER BY received_at DESC, report_id DESC) AS rn
    FROM parsed) WHERE rn = 1
)"""

PARSE_REPORT_LINES_SQL = f"WITH {_PARSED_CTE}\nSELECT * FROM parsed"

REPORT_LINE_QUARANTINE_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT report_id, agency_id, file_name, line_no, received_at, raw_line FROM classified WHERE kind = 'invalid'"""

AGENCY_DAILY_WIDE_SQL = f"WITH {_WIDE_CTE}\nSELECT * FROM wide"

REPORT_FILE_SUMMARY_SQL = f"""WITH {_CLASSIFIED_CTE}
SELECT agency_id, file_name, COUNT(*) AS n_lines,
  COUNT(*) FILTER (WHERE kind = 'blank') AS blank_lines,
  COUNT(*) FILTER (WHERE kind = 'header') AS header_lines,
  COUNT(*) FILTER (WHERE kind = 'data') AS data_lines,
  COUNT(*) FILTER (WHERE kind = 'invalid') AS invalid_lines,
  COUNT(DISTINCT CASE WHEN kind = 'data' THEN ride_date END) AS data_days,
  MIN(CASE WHEN kind = 'data' THEN ride_date END) AS first_ride_date,
  MAX(CASE WHEN kind = 'data' THEN ride_date END) AS last_ride_date,
  MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM classified GROUP BY agency_id, file_name"""


def _agency_unpivot_sql(with_ratio: bool) -> str:
    parts = []
    for prefix, label in MODE_COLUMNS:
        ratio = f", {prefix}_pct_2019 AS pct_2019" if with_ratio else ""
        parts.append(f"SELECT agency_id, ride_date AS dte, '{label}' AS mode, {prefix}_total AS total{ratio} FROM wide")
    return "\n  UNION ALL ".join(parts)


_AGENCY_MEASURES_CTE = f"{_WIDE_CTE}, base AS (\n  {_agency_unpivot_sql(True)}\n)"
_AGENCY_TOTALS_CTE = f"{_WIDE_CTE}, base AS (\n  {_agency_unpivot_sql(False)}\n)"

_MICROS = "CAST(pct_2019 * 1000000 AS BIGINT)"

AGENCY_DAILY_VS_BASELINE_SQL = f"""WITH {_AGENCY_MEASURES_CTE}
SELECT agency_id, dte, mode, total,
  CAST({_MICROS} AS DOUBLE) / 10000.0 AS pct_of_2019,
  CAST({_MICROS} - 1000000 AS DOUBLE) / 10000.0 AS pct_change_vs_2019,
  CASE WHEN EXTRACT(YEAR FROM dte) = 2020 THEN '2020 (drop)'
       WHEN EXTRACT(YEAR FROM dte) BETWEEN 2021 AND 2025 THEN '2021–2025 (recovery)' ELSE 'Other' END AS period_band
FROM base WHERE total IS NOT NULL OR pct_2019 IS NOT NULL"""

AGENCY_SEASONAL_PROFILE_SQL = f"""WITH {_AGENCY_MEASURES_CTE}
SELECT agency_id, mode, CAST(isodow(dte) AS INTEGER) AS dow, CAST(EXTRACT(MONTH FROM dte) AS INTEGER) AS month,
  CAST(SUM(total) AS DOUBLE) / CAST(NULLIF(COUNT(total), 0) AS DOUBLE) AS avg_riders,
  CAST(SUM({_MICROS}) AS DOUBLE) / CAST(NULLIF(COUNT(pct_2019), 0) * 1000000 AS DOUBLE) AS avg_pct_of_2019
FROM base WHERE total IS NOT NULL OR pct_2019 IS NOT NULL GROUP BY 1, 2, 3, 4"""

AGENCY_MONTHLY_FROM_REPORTS_SQL = f"""WITH {_AGENCY_MEASURES_CTE}
SELECT agency_id, CAST(date_trunc('month', dte) AS DATE) AS month, mode, CAST(SUM(total) AS BIGINT) AS riders,
  CAST(SUM({_MICROS}) AS DOUBLE) / CAST(NULLIF(COUNT(pct_2019), 0) * 10000 AS DOUBLE) AS avg_pct_of_2019
FROM base WHERE total IS NOT NULL OR pct_2019 IS NOT NULL GROUP BY 1, 2, 3"""

_AGENCY_FLAGS_CTE = f"""{_AGENCY_TOTALS_CTE}, kept AS (
  SELECT * FROM base WHERE (agency_id, mode) IN (SELECT agency_id, mode FROM base WHERE total IS NOT NULL)
), framed AS (
  SELECT agency_id, mode, dte, total, SUM(total) OVER w AS s, COUNT(total) OVER w AS n FROM kept
  WINDOW w AS (PARTITION BY agency_id, mode ORDER BY dte ASC NULLS LAST, total ASC NULLS LAST
               ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), flags AS (
  SELECT *, CAST(total AS HUGEINT) * n - s AS dev,
    COALESCE(s > 0 AND total IS NOT NULL AND 5 * abs(CAST(total AS HUGEINT) * n - s) >= s, FALSE) AS is_anomaly
  FROM framed
)"""

AGENCY_DAILY_ANOMALIES_SQL = f"""WITH {_AGENCY_FLAGS_CTE}
SELECT agency_id, mode, dte, total,
  CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) END AS ma7,
  CASE WHEN n > 0 THEN CAST(dev AS DOUBLE) / CAST(n AS DOUBLE) END AS delta,
  CASE WHEN s > 0 AND total IS NOT NULL THEN
    CAST(sign(dev) * ((2 * abs(dev) * 100 * 10 + s) // (2 * s)) AS DOUBLE) / 10.0 END AS pct_delta,
  is_anomaly
FROM flags"""

AGENCY_ANOMALY_SUMMARY_SQL = f"""WITH {_AGENCY_FLAGS_CTE}
SELECT agency_id, mode, anomaly_days, total_days,
  CAST((2 * anomaly_days * 100 * 100 + total_days) // (2 * total_days) AS DOUBLE) / 100.0 AS pct_days_anomalous
FROM (SELECT agency_id, mode, COUNT(*) FILTER (WHERE is_anomaly) AS anomaly_days, COUNT(*) AS total_days
      FROM flags GROUP BY 1, 2)"""

_ROUND2 = "CAST(sign({m}) * ((2 * abs({m}) * 100 + 10000) // 20000) AS DOUBLE) / 100.0"

AGENCY_KPIS_FROM_REPORTS_SQL = f"""WITH {_AGENCY_MEASURES_CTE}, last AS (
  SELECT agency_id, MAX(dte) AS latest_date FROM base GROUP BY 1
), snap AS (
  SELECT b.*, l.latest_date, {_MICROS} AS m FROM base b
  JOIN last l ON l.agency_id = b.agency_id AND b.dte = l.latest_date
), hi AS (
  SELECT agency_id, mode, m FROM (SELECT *, row_number() OVER (PARTITION BY agency_id
    ORDER BY pct_2019 DESC NULLS FIRST, mode) AS rn FROM snap) WHERE rn = 1
), lo AS (
  SELECT agency_id, mode, m FROM (SELECT *, row_number() OVER (PARTITION BY agency_id
    ORDER BY pct_2019 ASC NULLS LAST, mode) AS rn FROM snap) WHERE rn = 1
), av AS (
  SELECT agency_id, latest_date, SUM(m) AS ms, COUNT(m) AS mn FROM snap GROUP BY 1, 2
)
SELECT av.agency_id, av.latest_date,
  CASE WHEN mn > 0 THEN CAST(sign(ms) * ((2 * abs(ms) * 100 + mn * 10000) // (2 * mn * 10000)) AS DOUBLE) / 100.0 END
    AS avg_recovery_pct,
  hi.mode AS highest_mode, {_ROUND2.format(m='hi.m')} AS highest_recovery_pct,
  lo.mode AS lowest_mode, {_ROUND2.format(m='lo.m')} AS lowest_recovery_pct
FROM av JOIN hi ON hi.agency_id = av.agency_id JOIN lo ON lo.agency_id = av.agency_id"""


def _reconciliation_sql() -> str:
    from rebound.plans.lines import _SERIES_CTE

    return f"""WITH {_AGENCY_TOTALS_CTE}, {_SERIES_CTE}, rep AS (
  SELECT agency_id, mode, dte, total AS report_total FROM base WHERE total IS NOT NULL
), lin AS (
  SELECT agency_id, mode, dte, CAST(SUM(total) AS BIGINT) AS lines_total FROM series GROUP BY 1, 2, 3
  HAVING SUM(total) IS NOT NULL
)
SELECT COALESCE(rep.agency_id, lin.agency_id) AS agency_id, COALESCE(rep.mode, lin.mode) AS mode,
  COALESCE(rep.dte, lin.dte) AS dte, rep.report_total, lin.lines_total, rep.report_total - lin.lines_total AS diff
FROM rep FULL OUTER JOIN lin ON rep.agency_id = lin.agency_id AND rep.mode = lin.mode AND rep.dte = lin.dte"""


REPORT_FEED_RECONCILIATION_SQL = _reconciliation_sql()

REPORT_RESEND_AUDIT_SQL = f"""WITH {_PARSED_CTE}
SELECT agency_id, ride_date, COUNT(DISTINCT file_name) AS n_files, COUNT(*) AS n_lines,
  COUNT(DISTINCT ({_MEASURE_LIST})) AS n_versions, COUNT(DISTINCT ({_MEASURE_LIST})) > 1 AS values_changed,
  MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM parsed GROUP BY 1, 2"""
