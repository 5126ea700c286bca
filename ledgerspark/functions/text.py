"""String helpers: Unicode-aware strip, literal containment, merchant keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, as a regex class that both
# Java regex and RE2 accept.  Spark's trim() only removes ASCII spaces.
UNICODE_SPACE = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# Collation under which merchant names are the same merchant: root Unicode
# collation at primary strength, so case, accents and width are ignored while
# spaces and punctuation still count.
MERCHANT_COLLATION = "UNICODE_CI_AI"


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, U+3000, ...)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def contains_literal(haystack: Column, needle: Column) -> Column:
    """Case-sensitive literal substring test; '_', '*' and '(' are plain characters."""
    return F.instr(haystack, needle) > 0


def merchant_key(c: Column | str) -> Column:
    """The name under the merchant collation, for grouping and joining spellings."""
    col = F.col(c) if isinstance(c, str) else c
    return F.collate(col, MERCHANT_COLLATION)
