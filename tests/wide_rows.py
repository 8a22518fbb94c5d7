"""Rows of the wide daily table for tests."""

import datetime as dt
from decimal import Decimal

from rebound.functions.modes import MODE_COLUMNS

MODES = [label for _, label in MODE_COLUMNS]


def d(text):
    return None if text is None else dt.date.fromisoformat(text)


def wide_row(date, pairs):
    """A wide row from a date and six (total, ratio) pairs in table order."""
    values = [d(date)]
    for total, ratio in pairs:
        values.append(total)
        values.append(None if ratio is None else Decimal(str(ratio)))
    return tuple(values)
