"""Parse uploaded CSV report lines into typed wide daily rows.

Agencies upload CSV files; each physical line arrives as one row of
``report_lines`` with its file name, line number and receipt time. A line is one
of four kinds:

* ``blank`` - nothing but spaces once a leading byte-order mark and a trailing
  carriage return are removed;
* ``header`` - its first field is ``report_date``;
* ``data`` - exactly 13 fields: a real calendar date (``MM/DD/YYYY`` or
  ``YYYY-MM-DD``), then a riders/percent pair for each of the six modes; riders
  are empty or digits, optionally double-quoted with thousands commas; percents
  are empty or a decimal number followed by ``%``; every number fits its column;
* ``invalid`` - anything else, kept byte for byte for review.

Every line lands in exactly one kind. Parsing is per line with built-in
expressions only (pattern matches, ``regexp_extract_all``, ``try_to_date``), so
the whole parse compiles into one whole-stage code-generated function and gives
the same answer however a file is split across tasks or stream batches.

Fields are separated by the commas outside double quotes. Rather than split
every line on that rule, the parser states each kind as a pattern over the whole
line. Inside a data line the only quotes wrap a riders field, so one pattern with
thirteen fields, spaces allowed around each, decides ``data``. The first field
of a line is ``report_date`` exactly when the line has an even number of quotes
(an odd count puts the line's first comma inside quotes) and the line starts with
``report_date`` followed by spaces and a comma or the end. Every quantifier that
meets spaces is possessive, so a failing line is rejected in linear time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebound.functions.modes import MODE_COLUMNS, ratio_column, total_column

HEADER_FIRST_FIELD = "report_date"
DATA_FIELDS = 1 + 2 * len(MODE_COLUMNS)

# One field of each kind, as it stands between its commas once spaces are trimmed.
_DATE_TEXT = r"\d{2}/\d{2}/\d{4}|\d{4}-\d{2}-\d{2}"
_RIDERS_TEXT = r'\d++|"\d++"|"\d{1,3}(?:,\d{3})++"'
_PERCENT_TEXT = r"\d++(?:\.\d++)?%"

# A whole data line: a date, then a riders and a percent field per mode, either may be empty.
DATA_LINE = ("^ *+(?:" + _DATE_TEXT + ") *+"
             + "".join(f", *+(?:{_RIDERS_TEXT})? *+, *+(?:{_PERCENT_TEXT})? *+" for _ in MODE_COLUMNS)
             + r"\z")
_HEADER_START = "^ *+" + HEADER_FIRST_FIELD + r" *+(?:,|\z)"
# One field of a line already known to be data: its text up to the next comma outside quotes.
_DATA_FIELD = r'(?:^|,)([^,"]*+(?:"[^"]*+"[^,"]*+)?)'


def _clean(raw: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(raw, r"^\uFEFF", ""), r"\r\z", "")


def _even_quotes(line: Column) -> Column:
    return ((F.length(line) - F.length(F.translate(line, '"', ""))) % 2) == 0


def data_fields(line: Column) -> Column:
    """The thirteen fields of a data line in order, spaces around them kept."""
    return F.regexp_extract_all(line, F.lit(_DATA_FIELD), 1)


def _report_date(field: Column) -> Column:
    return (F.when(F.contains(field, F.lit("/")), F.try_to_date(field, "MM/dd/yyyy"))
            .otherwise(F.try_to_date(field, "yyyy-MM-dd")))


def _riders(field: Column) -> Column:
    return F.when(field != "", F.translate(field, '",', "").try_cast("long"))


def _ratio(field: Column) -> Column:
    """A percent such as ``52.44%`` as the fraction 0.5244, exactly."""
    number = F.translate(field, "%", "").try_cast("decimal(24,6)")
    return F.when(field != "", (number / F.lit(100)).try_cast("decimal(18,6)"))


def classify_report_lines(report_lines: DataFrame) -> DataFrame:
    """Every report line with ``line_kind`` and, for data lines, its typed values."""
    cleaned = _clean(F.col("raw_line"))
    shaped = report_lines.withColumn("_line", cleaned).withColumn(
        "_shape", F.when(F.trim(F.col("_line")) == "", F.lit("blank"))
        .when(F.col("_line").rlike(_HEADER_START) & _even_quotes(F.col("_line")), F.lit("header"))
        .when(F.col("_line").rlike(DATA_LINE), F.lit("data"))
        .otherwise(F.lit("invalid")))
    fields = shaped.withColumn(
        "_fields", F.when(F.col("_shape") == "data", data_fields(F.col("_line"))))
    f = [F.trim(F.get(F.col("_fields"), i)) for i in range(DATA_FIELDS)]
    values = {"ride_date": _report_date(f[0])}
    for n, (prefix, _) in enumerate(MODE_COLUMNS):
        values[total_column(prefix)] = _riders(f[1 + 2 * n])
        values[ratio_column(prefix)] = _ratio(f[2 + 2 * n])
    typed = fields.withColumns(values)
    # A date that doesn't exist or a number too large for its column leaves a filled field without a value.
    unread = reduce(Column.__or__, [(field != "") & F.col(name).isNull() for field, name in zip(f, values)])
    kind = F.when((F.col("_shape") == "data") & unread, F.lit("invalid")).otherwise(F.col("_shape"))
    return typed.withColumn("line_kind", kind).withColumns(
        {name: F.when(F.col("line_kind") == "data", F.col(name)) for name in values}).drop("_line", "_shape", "_fields")


MEASURE_COLUMNS = tuple(c for prefix, _ in MODE_COLUMNS for c in (total_column(prefix), ratio_column(prefix)))


def _lines_of_kind(classified: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """Rows of one kind, selected through a generator rather than a filter.

    A filter on ``line_kind`` would be pushed below the projection that splits
    the fields and inline that split once per field reference; a one-or-none
    element array expanded by ``inline`` keeps the split computed once per line.
    """
    row = F.struct(*[F.col(c) for c in columns])
    return classified.select(F.inline(F.when(F.col("line_kind") == kind, F.array(row))))


def parsed_report_rows(classified: DataFrame) -> DataFrame:
    """Valid data lines as typed wide rows, one per line."""
    return _lines_of_kind(classified, "data",
                          ["report_id", "agency_id", "file_name", "received_at", "ride_date", *MEASURE_COLUMNS])


def quarantined_report_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither blank, a header nor valid data, columns unchanged."""
    return _lines_of_kind(classified, "invalid",
                          ["report_id", "agency_id", "file_name", "line_no", "received_at", "raw_line"])
