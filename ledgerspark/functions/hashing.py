"""Masking of transaction numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_CHARS = 32


def order_hash(c: Column | str, null_as_empty: bool = True) -> Column:
    """First 32 lowercase hex characters of the SHA-256 of the UTF-8 text.

    Unsalted and untrimmed, so equal order ids give equal hashes across
    files and loads.  With ``null_as_empty`` a NULL id is hashed as ''.
    """
    col = F.col(c) if isinstance(c, str) else c
    if null_as_empty:
        col = F.coalesce(col, F.lit(""))
    return F.substring(F.sha2(col, 256), 1, HASH_CHARS)
