"""Column expressions shared by the operators; all are Spark built-ins."""

from ledgerspark.functions.text import (
    UNICODE_SPACE,
    contains_literal,
    merchant_key,
    ustrip,
)
from ledgerspark.functions.hashing import order_hash
from ledgerspark.functions.parsing import (
    amount_from_text,
    direction_from_text,
    trade_time_from_text,
)

__all__ = [
    "UNICODE_SPACE",
    "amount_from_text",
    "contains_literal",
    "direction_from_text",
    "merchant_key",
    "order_hash",
    "trade_time_from_text",
    "ustrip",
]
