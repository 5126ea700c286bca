"""Jobs on whole merchants: merging their spellings, and what new rules would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import merchant_key
from ledgerspark.operators.classify import RULE_ORDER, classify_by_rules
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.schemas import FACT_COLUMNS


def merge_variants(merchants: DataFrame, facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merchants whose names are equal under the merchant collation become one; returns both tables.

    The row with the lowest id gives id and spelling; the refined name and the
    category are the first that is set, in id order.  ``merged`` counts the
    rows of each merchant.  Facts move to the id that stays; those of no known
    merchant keep theirs.
    """

    def first_set(column: str) -> F.Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("peer_id"))).alias(column)

    groups = merchants.withColumn("_key", merchant_key("original_name"))
    merged = groups.groupBy("_key").agg(
        F.min("peer_id").alias("peer_id"),
        F.min_by("original_name", "peer_id").alias("original_name"),
        first_set("refined_name"),
        first_set("category_id"),
        F.count(F.lit(1)).alias("merged"),
    )
    # Only ids that change their merchant have to reach the facts.
    moved = groups.select("_key", F.col("peer_id").alias("_old")).join(merged.select("_key", F.col("peer_id").alias("_new")), "_key")
    moved = moved.where("_old <> _new").select("_old", "_new")
    whole = facts.join(broadcast_if_small(moved), facts["peer_id"] == moved["_old"], "left")
    return merged.drop("_key"), whole.withColumn("peer_id", F.coalesce("_new", "peer_id")).select(*FACT_COLUMNS)


def facts_of(merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """``merchants`` with the number of their ``facts``; facts are counted by merchant before the join."""
    counts = facts.where("peer_id IS NOT NULL").groupBy("peer_id").agg(F.count(F.lit(1)).alias("facts"))
    return merchants.join(counts, "peer_id", "left").withColumn("facts", F.coalesce("facts", F.lit(0).cast("long")))


def rule_change_impact(old_rules: DataFrame, new_rules: DataFrame, merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """``(old_cat, new_cat, merchants, facts, expense)``: how many merchants, and how much
    spending, go from one category to another when ``new_rules`` replace ``old_rules``.

    Merchants that no rule matches have the category NULL.  Stored categories play no part.
    """
    pairs = merchants.select("peer_id", "original_name")
    for rules, name in ((old_rules, "old_cat"), (new_rules, "new_cat")):
        found = classify_by_rules(merchants, rules.select("keyword", *RULE_ORDER, "main_cat", "sub_cat", "is_essential"), "original_name")
        pairs = pairs.join(found.select("original_name", F.col("main_cat").alias(name)), "original_name", "left")
    expense = F.sum(F.when(F.col("direction") == 1, F.col("amount")))
    spent = facts.where("peer_id IS NOT NULL").groupBy("peer_id").agg(F.count(F.lit(1)).alias("n"), expense.alias("spent"))
    return (
        pairs.join(spent, "peer_id", "left")
        .groupBy("old_cat", "new_cat")
        .agg(
            F.count(F.lit(1)).alias("merchants"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("facts"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(20,2)").alias("expense"),
        )
    )
