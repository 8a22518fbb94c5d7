"""Validation of the wide daily table before the analyses run.

The schema check reads only file footers and fails loudly when an expected column
is missing or has another type. The defect counts are one small pipeline: rows
are first grouped by their full content (so exact repeats collapse map-side),
then by date, then summed globally. The table holds one row per date in
principle, so every stage stays small whatever the data volume of other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebound.functions.modes import MODE_COLUMNS, ratio_column, total_column

# Names of the seven checks, in report order.
CHECKS = ("rows", "null_date", "repeated_date", "conflicting_date", "null_total", "null_ratio", "negative_total")


class SchemaMismatch(ValueError):
    """The table lacks an expected column or has it with another type."""


def require_columns(actual: T.StructType, expected: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every expected column exists with its type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in expected.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


def wide_table_checks(wide: DataFrame, date_col: str = "ride_date") -> DataFrame:
    """``(check, n)``: seven defect counts of a wide daily table, one row per check."""
    totals = [F.col(total_column(p)) for p, _ in MODE_COLUMNS]
    ratios = [F.col(ratio_column(p)) for p, _ in MODE_COLUMNS]
    columns = [date_col] + [c for p, _ in MODE_COLUMNS for c in (total_column(p), ratio_column(p))]

    def count_true(conds):
        return sum((F.when(c, 1).otherwise(0) for c in conds), F.lit(0))

    per_content = wide.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies")).withColumns({
        "_null_total": count_true([c.isNull() for c in totals]),
        "_null_ratio": count_true([c.isNull() for c in ratios]),
        "_negative": count_true([c < 0 for c in totals]),
    })
    copies = F.col("_copies")
    per_date = per_content.groupBy(date_col).agg(
        F.sum(copies).alias("_rows"),
        F.count(F.lit(1)).alias("_variants"),
        F.sum(copies * F.col("_null_total")).alias("_null_total"),
        F.sum(copies * F.col("_null_ratio")).alias("_null_ratio"),
        F.sum(copies * F.col("_negative")).alias("_negative"))
    dated = F.col(date_col).isNotNull()
    totals_row = per_date.agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(~dated, F.col("_rows")).otherwise(0)).alias("null_date"),
        F.count_if(dated & (F.col("_rows") > 1)).alias("repeated_date"),
        F.count_if(dated & (F.col("_variants") > 1)).alias("conflicting_date"),
        F.sum("_null_total").alias("null_total"),
        F.sum("_null_ratio").alias("null_ratio"),
        F.sum("_negative").alias("negative_total"))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.coalesce(F.col(name), F.lit(0)).cast("long").alias("n"))
        for name in CHECKS]))
    return totals_row.select(stacked.alias("c")).select("c.check", "c.n")
