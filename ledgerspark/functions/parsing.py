"""Typed values from the text fields of a bill record."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.functions.text import UNICODE_SPACE
from ledgerspark.schemas import EXPENSE_TEXT, INCOME_TEXT

# A decimal numeral: optional '-', digits, optional fraction; no exponent,
# sign '+', currency sign or grouping (commas are removed before the check).
_NUMERAL = rf"^{UNICODE_SPACE}*-?[0-9]+(\.[0-9]+)?{UNICODE_SPACE}*$"
_TRADE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def amount_from_text(c: Column | str) -> Column:
    """Exact decimal(10,2) of the amount text, NULL when it does not parse.

    Thousands commas are removed, the value is rounded half away from zero
    to two places, and a rounded magnitude of 10^8 or more is NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col, ",", "")
    stripped = F.regexp_replace(text, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")
    return F.when(text.rlike(_NUMERAL), stripped.try_cast("decimal(10,2)"))


def trade_time_shape_ok(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.rlike(_TRADE_TIME_SHAPE), F.lit(False))


def trade_time_from_text(c: Column | str) -> Column:
    """Zone-less timestamp of 'YYYY-MM-DD HH:MM:SS' text; NULL for any other shape
    or for a date-time that does not exist (month 13, 30 February, hour 24)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(trade_time_shape_ok(col), col.try_cast("timestamp_ntz"))


def direction_from_text(c: Column | str) -> Column:
    """1 for the expense text, 0 for the income text, NULL for anything else."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col == F.lit(EXPENSE_TEXT), F.lit(1))
        .when(col == F.lit(INCOME_TEXT), F.lit(0))
        .cast("tinyint")
    )
