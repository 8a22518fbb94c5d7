"""Transit mode labels and the column prefixes of the wide daily table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six transit modes of the wide daily table, in table order:
# (column prefix of <prefix>_total and <prefix>_pct_2019, canonical mode label).
MODE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("subways", "Subway"),
    ("buses", "Bus"),
    ("lirr", "LIRR"),
    ("metro_north", "Metro-North"),
    ("bridges_tunnels", "Bridges_Tunnels"),
    ("staten_island", "Staten_Island_Railway"),
)

MODE_LABELS: tuple[str, ...] = tuple(label for _, label in MODE_COLUMNS)

TOTAL_SUFFIX = "_total"
RATIO_SUFFIX = "_pct_2019"


def total_column(prefix: str) -> str:
    return prefix + TOTAL_SUFFIX


def ratio_column(prefix: str) -> str:
    return prefix + RATIO_SUFFIX


def canonical_mode(label: Column, labels: Sequence[str] = MODE_LABELS) -> Column:
    """Map a free-typed mode label to its canonical spelling, or NULL.

    White space at both ends and letter case are ignored; inner characters must
    match exactly, so ``" metro-north "`` maps to ``Metro-North`` but
    ``"Metro North"`` maps to nothing.
    """
    key = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    expr = None
    for canon in labels:
        cond = key == F.lit(canon.lower())
        expr = F.when(cond, F.lit(canon)) if expr is None else expr.when(cond, F.lit(canon))
    return expr
