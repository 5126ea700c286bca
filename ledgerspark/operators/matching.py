"""Keyword containment matching: the first rule whose keyword occurs in a name.

Two physical forms give the same answer:

* broadcast form: the rule table is shipped to every task and each name is
  tested against every keyword (a broadcast nested-loop join).  Used when the
  rule table is counted and found within a bound.
* substring form: each name emits its substrings of the keyword lengths that
  occur, and these are equi-joined to the keywords, so neither side has to
  fit in memory.  Used for rule tables beyond the bound.

Matching is literal and case-sensitive; an empty keyword occurs in every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import contains_literal
from ledgerspark.operators.sizing import is_small

# Rule rows that may be broadcast for the nested-loop form.
BROADCAST_RULES_MAX = 100_000


def first_match(
    names: DataFrame,
    name_col: str,
    rules: DataFrame,
    keyword_col: str,
    order_cols: list[str],
    payload_cols: list[str],
    broadcast_max: int = BROADCAST_RULES_MAX,
) -> DataFrame:
    """For each distinct non-NULL name, the payload of the matching rule with the
    smallest ``order_cols``; names with no match get NULL payloads.

    Returns ``name_col`` plus ``payload_cols``.
    """
    distinct_names = names.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    slim = rules.select(keyword_col, *order_cols, *payload_cols).where(F.col(keyword_col).isNotNull())
    order = F.struct(*[F.col(c) for c in order_cols])
    payload = F.struct(*[F.col(c) for c in payload_cols])
    if is_small(slim, broadcast_max):
        # One pass: every name meets every keyword in its own task; names
        # without a hit keep one row with NULL rule columns, which
        # ``min_by`` skips, so their payload is NULL.
        hits = distinct_names.join(
            F.broadcast(slim), contains_literal(F.col(name_col), F.col(keyword_col)), "left"
        )
        best = hits.groupBy(name_col).agg(F.min_by(payload, order).alias("_best"))
        return best.select(name_col, *[F.col("_best")[c].alias(c) for c in payload_cols])
    hits = _substring_hits(distinct_names, name_col, slim, keyword_col)
    best = hits.groupBy(name_col).agg(F.min_by(payload, order).alias("_best"))
    return distinct_names.join(best, name_col, "left").select(
        name_col, *[F.col("_best")[c].alias(c) for c in payload_cols]
    )


def _piece_of(name_col: str, n: int):
    """Element function: the ``n``-character substring starting at a position."""
    return lambda start: F.substring(F.col(name_col), start, F.lit(n))


def _substring_hits(names: DataFrame, name_col: str, rules: DataFrame, keyword_col: str) -> DataFrame:
    """Equi-join form of containment for rule tables too large to broadcast."""
    lengths = [
        r[0]
        for r in rules.select(F.length(keyword_col).alias("n")).distinct().collect()
        if r[0] is not None
    ]
    name_len = F.length(F.col(name_col))
    pieces = []
    for n in sorted(x for x in lengths if x > 0):
        starts = F.when(name_len >= n, F.sequence(F.lit(1), name_len - n + 1)).otherwise(
            F.array().cast("array<int>")
        )
        pieces.append(F.transform(starts, _piece_of(name_col, n)))
    hits = None
    if pieces:
        subs = names.select(
            name_col, F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("_piece")
        )
        hits = subs.join(rules, subs["_piece"] == rules[keyword_col], "inner").drop("_piece")
    if 0 in lengths:
        # Empty keywords occur in every name: pair each name with them by an
        # equi-join on a constant key.  They are at most the number of rules
        # with an empty keyword, so at most a few rows.
        empties = rules.where(F.length(keyword_col) == 0).withColumn("_all", F.lit(0))
        everyone = names.withColumn("_all", F.lit(0)).join(empties, "_all", "inner").drop("_all")
        hits = everyone if hits is None else hits.unionByName(everyone)
    if hits is None:
        hits = names.join(rules, F.lit(False), "inner")
    return hits
