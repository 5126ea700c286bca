"""Spending reports over the fact table.

No report filters on status or on a date range: all loaded history counts.
Category breakdowns join the category table with an inner join, so facts
without a (known) category appear in totals but in no breakdown row.  Sums
stay exact decimals; only shares are doubles.  Each report is one scan with
partial aggregation; the category table is broadcast after its size is
checked.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.session import materialize

EXPENSE = 1
INCOME = 0


def _categorized(facts: DataFrame, categories: DataFrame, direction: int) -> DataFrame:
    cats = broadcast_if_small(categories.select("category_id", "main_cat"))
    return facts.where(F.col("direction") == direction).join(cats, "category_id", "inner")


def category_breakdown(facts: DataFrame, categories: DataFrame, direction: int = EXPENSE) -> DataFrame:
    """Sum per main_cat, largest first, with each category's share of the sum."""
    grouped = (
        _categorized(facts, categories, direction)
        .groupBy("main_cat")
        .agg(F.sum("amount").alias("total"))
    )
    # The grouped frame has one row per category; the grand total is a
    # window over that small frame.
    grand = F.sum("total").over(_whole())
    share = F.when(grand != 0, F.col("total").cast("double") / grand.cast("double"))
    return grouped.select("main_cat", "total", share.alias("share")).orderBy(
        F.desc("total"), F.asc("main_cat")
    )


def _whole():
    return Window.partitionBy()


def expense_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return category_breakdown(facts, categories, EXPENSE)


def income_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return category_breakdown(facts, categories, INCOME)


def _month_bounds(month: str) -> tuple[_dt.datetime, _dt.datetime]:
    year, mon = (int(p) for p in month.split("-"))
    start = _dt.datetime(year, mon, 1)
    end = _dt.datetime(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def in_month(facts: DataFrame, month: str) -> DataFrame:
    """Facts of one calendar month, as a range on trade_time that reaches the scan."""
    start, end = _month_bounds(month)
    return facts.where(
        (F.col("trade_time") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("trade_time") < F.lit(end).cast("timestamp_ntz"))
    )


def category_summary(facts: DataFrame, categories: DataFrame, month: str | None = None) -> DataFrame:
    """Expense total and count per main_cat; all history unless a 'YYYY-MM' month is given."""
    if month is not None:
        facts = in_month(facts, month)
    return (
        _categorized(facts, categories, EXPENSE)
        .groupBy("main_cat")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    )


def trade_month(col: str = "trade_time"):
    return F.date_format(F.col(col), "yyyy-MM")


def monthly_expense_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    return (
        _categorized(facts, categories, EXPENSE)
        .groupBy(trade_month().alias("trade_month"), "main_cat")
        .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("transaction_count"))
    )


def daily_expense(facts: DataFrame) -> DataFrame:
    """Expense per calendar day (no time zone), ascending; empty days absent."""
    return (
        facts.where(F.col("direction") == EXPENSE)
        .groupBy(F.to_date("trade_time").alias("trade_date"))
        .agg(F.sum("amount").alias("total"))
        .orderBy("trade_date")
    )


def late_night_expense(facts: DataFrame, start: int = 22, end: int = 4) -> DataFrame:
    """Expense per hour with hour >= start or hour < end, in numeric hour order."""
    hour = F.hour("trade_time")
    return (
        facts.where((F.col("direction") == EXPENSE) & ((hour >= start) | (hour < end)))
        .groupBy(hour.alias("trade_hour"))
        .agg(F.sum("amount").alias("total"))
        .orderBy("trade_hour")
    )


def _zero() -> F.Column:
    return F.lit(0).cast("decimal(20,2)")


def period_summary(facts: DataFrame) -> DataFrame:
    """First and last expense date, total income, total expense and balance, in one scan."""
    is_exp = F.col("direction") == EXPENSE
    is_inc = F.col("direction") == INCOME
    day = F.to_date("trade_time")
    agg = facts.agg(
        F.min(F.when(is_exp, day)).alias("start_date"),
        F.max(F.when(is_exp, day)).alias("end_date"),
        F.coalesce(F.sum(F.when(is_inc, F.col("amount"))), _zero()).alias("total_income"),
        F.coalesce(F.sum(F.when(is_exp, F.col("amount"))), _zero()).alias("total_expense"),
    )
    return agg.withColumn("balance", (F.col("total_income") - F.col("total_expense")).cast("decimal(21,2)"))


def monthly_balance(facts: DataFrame) -> DataFrame:
    """Income, expense and balance per calendar month with at least one fact."""
    is_exp = F.col("direction") == EXPENSE
    is_inc = F.col("direction") == INCOME
    agg = facts.groupBy(trade_month().alias("trade_month")).agg(
        F.coalesce(F.sum(F.when(is_inc, F.col("amount"))), _zero()).alias("total_income"),
        F.coalesce(F.sum(F.when(is_exp, F.col("amount"))), _zero()).alias("total_expense"),
    )
    return agg.withColumn("balance", (F.col("total_income") - F.col("total_expense")).cast("decimal(21,2)"))


def uncategorized_spending(facts: DataFrame, categories: DataFrame, merchants: DataFrame) -> DataFrame:
    """Expense left out of the breakdowns, per merchant (NULL peer_id is its own row)."""
    cats = broadcast_if_small(categories.select("category_id").distinct())
    missing = facts.where(F.col("direction") == EXPENSE).join(cats, "category_id", "left_anti")
    per_peer = missing.groupBy("peer_id").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("amount").alias("total")
    )
    # A peer_id may in principle be stored twice; take its lowest-id spelling once.
    names = merchants.groupBy("peer_id").agg(F.min("original_name").alias("original_name"))
    return per_peer.join(names, "peer_id", "left").select("peer_id", "original_name", "facts", "total")


def top_merchants_by_expense(facts: DataFrame, merchants: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` merchants with the largest total expense (ties by peer_id),
    with their fact count; facts without a known merchant are left out."""
    per_peer = (
        facts.where((F.col("direction") == EXPENSE) & F.col("peer_id").isNotNull())
        .groupBy("peer_id")
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("facts"))
    )
    names = merchants.groupBy("peer_id").agg(F.min("original_name").alias("original_name"))
    return (
        per_peer.join(names, "peer_id", "inner")
        .orderBy(F.desc("total"), F.asc("peer_id"))
        .limit(limit)
        .select("peer_id", "original_name", "total", "facts")
    )


def essential_spending(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Expense of categorized facts split by the category's essential flag."""
    cats = broadcast_if_small(categories.select("category_id", "is_essential"))
    return (
        facts.where(F.col("direction") == EXPENSE)
        .join(cats, "category_id", "inner")
        .groupBy(F.col("is_essential").cast("tinyint").alias("is_essential"))
        .agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("facts"))
    )



def _hourly(facts: DataFrame) -> DataFrame:
    """Facts summed by direction, category and hour, in the columns that the reports read."""
    day, hour = F.to_date("trade_time").alias("day"), F.hour("trade_time").alias("hour")
    sums = facts.groupBy("direction", "category_id", day, hour).agg(F.sum("amount").alias("amount"))
    time = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return sums.select("direction", "category_id", time.alias("trade_time"), "amount")


def report_dataset(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """The spending report's content as one row of ordered arrays and formatted totals.

    The facts are read once and summed by hour; every series comes from those sums.
    The four series are small aggregates (one row per category, day or hour);
    they are unioned into one frame and folded by a single global aggregation,
    so no join of one-row frames is needed.
    """
    facts = materialize(_hourly(facts), "hourly-sums")
    exp = expense_by_category(facts, categories)
    inc = income_by_category(facts, categories)
    # Category series keep the breakdown order: total descending, then name.
    exp_pts = exp.select(
        F.lit("exp").alias("series"),
        F.struct(
            (-F.col("total")).alias("k"), F.col("main_cat").alias("k2"), F.col("total").alias("v")
        ).alias("cat"),
    )
    inc_pts = inc.select(
        F.lit("inc").alias("series"),
        F.struct(
            (-F.col("total")).alias("k"), F.col("main_cat").alias("k2"), F.col("total").alias("v")
        ).alias("cat"),
    )
    cats = exp_pts.unionByName(inc_pts)
    days = daily_expense(facts).select(
        F.lit("day").alias("series"),
        F.struct(F.col("trade_date").alias("k"), F.col("total").alias("v")).alias("day"),
    )
    hours = late_night_expense(facts).select(
        F.lit("hour").alias("series"),
        F.struct(F.col("trade_hour").alias("k"), F.col("total").alias("v")).alias("hour"),
    )
    summary = period_summary(facts).select(F.lit("sum").alias("series"), F.struct("*").alias("summary"))
    long = (
        cats.unionByName(days, allowMissingColumns=True)
        .unionByName(hours, allowMissingColumns=True)
        .unionByName(summary, allowMissingColumns=True)
    )

    def collected(series: str, field: str):
        return F.sort_array(F.collect_list(F.when(F.col("series") == series, F.col(field))))

    folded = long.agg(
        collected("exp", "cat").alias("_exp"),
        collected("inc", "cat").alias("_inc"),
        collected("day", "day").alias("_day"),
        collected("hour", "hour").alias("_hour"),
        F.first(F.col("summary"), ignorenulls=True).alias("_sum"),
    )

    def fmt(c):
        return F.col(c).cast("string")

    def totals(points):
        return F.transform(points, lambda p: p["v"].cast("decimal(20,2)"))

    return folded.select(
        F.transform("_exp", lambda p: p["k2"]).alias("expense_categories"),
        totals("_exp").alias("expense_totals"),
        F.transform("_inc", lambda p: p["k2"]).alias("income_categories"),
        totals("_inc").alias("income_totals"),
        F.transform("_day", lambda p: p["k"]).alias("days"),
        totals("_day").alias("day_totals"),
        F.transform("_hour", lambda p: p["k"]).alias("night_hours"),
        totals("_hour").alias("night_totals"),
        F.date_format(F.col("_sum.start_date"), "yyyy-MM-dd").alias("start_date"),
        F.date_format(F.col("_sum.end_date"), "yyyy-MM-dd").alias("end_date"),
        fmt("_sum.total_income").alias("total_income"),
        fmt("_sum.total_expense").alias("total_expense"),
        fmt("_sum.balance").alias("balance"),
    )


# Equivalent SQL (DuckDB) over ``fact_transactions``, ``dim_categories`` and
# ``dim_merchants`` views, stating what the reports above return.


def _breakdown_sql(direction: int) -> str:
    return f"""
WITH t AS (
  SELECT c.main_cat, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total
  FROM fact_transactions f JOIN dim_categories c ON f.category_id = c.category_id
  WHERE f.direction = {direction} GROUP BY c.main_cat)
SELECT main_cat, total,
       CASE WHEN sum(total) OVER () <> 0 THEN CAST(total AS DOUBLE) / CAST(sum(total) OVER () AS DOUBLE) END AS share
FROM t ORDER BY total DESC, main_cat
"""


EXPENSE_BY_CATEGORY_SQL = _breakdown_sql(EXPENSE)
INCOME_BY_CATEGORY_SQL = _breakdown_sql(INCOME)

CATEGORY_SUMMARY_SQL = """
SELECT c.main_cat, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS transaction_count
FROM fact_transactions f JOIN dim_categories c ON f.category_id = c.category_id
WHERE f.direction = 1 GROUP BY c.main_cat
"""

MONTHLY_CATEGORY_SUMMARY_SQL = """
SELECT c.main_cat, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS transaction_count
FROM fact_transactions f JOIN dim_categories c ON f.category_id = c.category_id
WHERE f.direction = 1 AND strftime(f.trade_time, '%Y-%m') = '2026-03' GROUP BY c.main_cat
"""

MONTHLY_EXPENSE_BY_CATEGORY_SQL = """
SELECT strftime(f.trade_time, '%Y-%m') AS trade_month, c.main_cat,
       CAST(sum(f.amount) AS DECIMAL(20,2)) AS total_amount, count(*) AS transaction_count
FROM fact_transactions f JOIN dim_categories c ON f.category_id = c.category_id
WHERE f.direction = 1 GROUP BY 1, 2
"""

DAILY_EXPENSE_SQL = """
SELECT CAST(trade_time AS DATE) AS trade_date, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM fact_transactions WHERE direction = 1 GROUP BY 1 ORDER BY 1
"""

LATE_NIGHT_EXPENSE_SQL = """
SELECT CAST(hour(trade_time) AS INTEGER) AS trade_hour, CAST(sum(amount) AS DECIMAL(20,2)) AS total
FROM fact_transactions WHERE direction = 1 AND (hour(trade_time) >= 22 OR hour(trade_time) < 4)
GROUP BY 1 ORDER BY 1
"""

PERIOD_SUMMARY_SQL = """
SELECT min(CASE WHEN direction = 1 THEN CAST(trade_time AS DATE) END) AS start_date,
       max(CASE WHEN direction = 1 THEN CAST(trade_time AS DATE) END) AS end_date,
       CAST(coalesce(sum(CASE WHEN direction = 0 THEN amount END), 0) AS DECIMAL(20,2)) AS total_income,
       CAST(coalesce(sum(CASE WHEN direction = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS total_expense,
       CAST(coalesce(sum(CASE WHEN direction = 0 THEN amount END), 0)
            - coalesce(sum(CASE WHEN direction = 1 THEN amount END), 0) AS DECIMAL(21,2)) AS balance
FROM fact_transactions
"""

MONTHLY_BALANCE_SQL = """
SELECT strftime(trade_time, '%Y-%m') AS trade_month,
       CAST(coalesce(sum(CASE WHEN direction = 0 THEN amount END), 0) AS DECIMAL(20,2)) AS total_income,
       CAST(coalesce(sum(CASE WHEN direction = 1 THEN amount END), 0) AS DECIMAL(20,2)) AS total_expense,
       CAST(coalesce(sum(CASE WHEN direction = 0 THEN amount END), 0)
            - coalesce(sum(CASE WHEN direction = 1 THEN amount END), 0) AS DECIMAL(21,2)) AS balance
FROM fact_transactions GROUP BY 1
"""

UNCATEGORIZED_SPENDING_SQL = """
SELECT f.peer_id, (SELECT min(m.original_name) FROM dim_merchants m WHERE m.peer_id = f.peer_id) AS original_name,
       count(*) AS facts, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total
FROM fact_transactions f
WHERE f.direction = 1
  AND (f.category_id IS NULL OR f.category_id NOT IN (SELECT category_id FROM dim_categories WHERE category_id IS NOT NULL))
GROUP BY f.peer_id
"""

TOP_MERCHANTS_BY_EXPENSE_SQL = """
SELECT f.peer_id, m.original_name, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total, count(*) AS facts
FROM fact_transactions f
JOIN (SELECT peer_id, min(original_name) AS original_name FROM dim_merchants GROUP BY peer_id) m
  ON f.peer_id = m.peer_id
WHERE f.direction = 1
GROUP BY f.peer_id, m.original_name
ORDER BY total DESC, f.peer_id
LIMIT 20
"""

ESSENTIAL_SPENDING_SQL = """
SELECT CAST(c.is_essential AS TINYINT) AS is_essential, CAST(sum(f.amount) AS DECIMAL(20,2)) AS total,
       count(*) AS facts
FROM fact_transactions f JOIN dim_categories c ON f.category_id = c.category_id
WHERE f.direction = 1 GROUP BY 1
"""
