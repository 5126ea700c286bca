"""Tying refunds to the purchases they give back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.session import materialize

# The word that marks a refund in the trade type.
REFUND = "退款"

_KEY = ["peer_id", "amount"]
_ORDER = ["trade_time", "trans_id"]
_START = Window.unboundedPreceding


def _moves(facts: DataFrame) -> DataFrame:
    """Purchases with step 1 and refunds with step -1; other facts are neither."""
    refund = F.coalesce(F.col("trade_type").contains(REFUND), F.lit(False))
    step = F.when((F.col("direction") == 0) & refund, -1).when((F.col("direction") == 1) & ~refund, 1)
    return facts.select(*_KEY, *_ORDER, step.alias("step")).where("step IS NOT NULL")


def _levels(moves: DataFrame) -> DataFrame:
    """Each move with its day and the number of open purchases it adds to or takes from.

    The running balance of a merchant and amount is summed within days, and the
    days' totals carry it on, so a busy merchant is spread over as many tasks
    as it has days.
    """
    dated = moves.withColumn("day", F.coalesce(F.to_date("trade_time"), F.lit("0001-01-01").cast("date")))
    totals = dated.groupBy(*_KEY, "day").agg(F.sum("step").alias("total"))
    earlier = Window.partitionBy(*_KEY).orderBy("day").rowsBetween(_START, -1)
    opening = totals.select(*_KEY, "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("opening"))
    within = Window.partitionBy(*_KEY, "day").orderBy(*_ORDER).rowsBetween(_START, Window.currentRow)
    balance = F.col("opening") + F.sum("step").over(within)
    level = F.when(F.col("step") == 1, balance).otherwise(balance + 1)
    return dated.join(opening, [*_KEY, "day"]).withColumn("level", level).drop("opening")


def match_refunds(facts: DataFrame) -> DataFrame:
    """One row per refund with the latest earlier purchase of the same merchant and amount
    that no earlier refund took; NULLs where there is none.

    Refunds and purchases pair up like brackets.  Count 1 up for a purchase
    and 1 down for a refund: the steps between two neighbouring counts go up
    and down in turn, so the step before a refund's is its purchase, and a
    refund without one has nothing to give back.  Refunds without a merchant
    match nothing.
    """
    moves = _moves(facts)
    refunds = moves.where("step = -1")
    # Most purchases are never refunded: only those that share a refund's merchant and amount go on.
    wanted = refunds.select(*_KEY).dropna().distinct()
    levels = materialize(_levels(moves.join(broadcast_if_small(wanted), _KEY, "left_semi")), "refund-levels")

    cell = [*_KEY, "level", "day"]
    purchase = F.struct("trans_id", "trade_time")
    ends = levels.groupBy(*cell).agg(F.max_by(purchase, F.struct(*_ORDER)).alias("end"))
    carried = ends.select(*cell, F.lag("end").over(Window.partitionBy(*_KEY, "level").orderBy("day")).alias("carried"))
    paired = levels.withColumn("same_day", F.lag(purchase).over(Window.partitionBy(*cell).orderBy(*_ORDER)))
    found = paired.where("step = -1").join(carried, cell).withColumn("purchase", F.coalesce("same_day", "carried"))
    alone = refunds.where("peer_id IS NULL OR amount IS NULL").withColumn("purchase", F.lit(None).cast(found.schema["purchase"].dataType))
    columns = [*_KEY, *_ORDER, "purchase"]
    return found.select(*columns).unionByName(alone.select(*columns)).select(
        F.col("trans_id").alias("refund_id"),
        "peer_id",
        "amount",
        F.col("trade_time").alias("refund_time"),
        F.col("purchase.trans_id").alias("purchase_id"),
        F.col("purchase.trade_time").alias("purchase_time"),
    )


# Equivalent SQL (DuckDB) over the fact view.

MATCH_REFUNDS_SQL = f"""
WITH moves AS (
  SELECT trans_id, trade_time, peer_id, amount, CASE WHEN direction = 0 THEN -1 ELSE 1 END AS step
  FROM fact_transactions
  WHERE direction IN (0, 1) AND (direction = 0) = coalesce(contains(trade_type, '{REFUND}'), false)),
levels AS (
  SELECT *, sum(step) OVER (PARTITION BY peer_id, amount ORDER BY trade_time, trans_id)
            + CASE WHEN step = -1 THEN 1 ELSE 0 END AS level
  FROM moves WHERE peer_id IS NOT NULL),
paired AS (
  SELECT *, lag(trans_id) OVER w AS purchase_id, lag(trade_time) OVER w AS purchase_time
  FROM levels WINDOW w AS (PARTITION BY peer_id, amount, level ORDER BY trade_time, trans_id))
SELECT trans_id AS refund_id, peer_id, amount, trade_time AS refund_time, purchase_id, purchase_time
FROM paired WHERE step = -1
UNION ALL
SELECT trans_id, peer_id, amount, trade_time, NULL, NULL FROM moves WHERE step = -1 AND peer_id IS NULL
"""
