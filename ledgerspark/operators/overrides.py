"""Manual category fixes and reclassification of stored history.

Fixes are small tables applied in ``fix_no`` order (the last matching fix
wins), expressed as ``max_by`` aggregations and left joins, never loops.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import merchant_key
from ledgerspark.operators import classify as C
from ledgerspark.operators.loading import upsert_categories
from ledgerspark.operators.model import Model
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.schemas import FACT_COLUMNS, MERCHANT_COLUMNS


def override_merchant_categories(
    merchants: DataFrame, facts: DataFrame, overrides: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merchants matched by name (merchant collation) and facts matched by peer_id
    take the category of the last matching fix, or lose theirs if it names none;
    the two matches are independent."""
    by_name = overrides.groupBy(merchant_key("original_name").alias("_key")).agg(
        F.max_by(F.struct("category_id"), "fix_no").alias("_fix")
    )
    by_peer = overrides.groupBy("peer_id").agg(F.max_by(F.struct("category_id"), "fix_no").alias("_fix"))
    fixed_merchants = (
        merchants.withColumn("_key", merchant_key("original_name"))
        .join(broadcast_if_small(by_name), "_key", "left")
        .withColumn(
            "category_id", F.when(F.col("_fix").isNotNull(), F.col("_fix.category_id")).otherwise(F.col("category_id"))
        )
        .select(*MERCHANT_COLUMNS)
    )
    fixed_facts = (
        facts.join(broadcast_if_small(by_peer), "peer_id", "left")
        .withColumn(
            "category_id", F.when(F.col("_fix").isNotNull(), F.col("_fix.category_id")).otherwise(F.col("category_id"))
        )
        .select(*FACT_COLUMNS)
    )
    return fixed_merchants, fixed_facts


def override_fact_categories(facts: DataFrame, categories: DataFrame, overrides: DataFrame) -> DataFrame:
    """Facts fixed by trans_id take the lowest category id named by the last fix,
    or NULL when no category has that name; other facts keep theirs."""
    last = overrides.groupBy("trans_id").agg(F.max_by("main_cat", "fix_no").alias("_name"))
    ids = categories.groupBy("main_cat").agg(F.min("category_id").alias("_cat"))
    fixes = last.join(broadcast_if_small(ids), last["_name"] == ids["main_cat"], "left").select(
        "trans_id", "_cat", F.lit(True).alias("_fixed")
    )
    return (
        facts.join(broadcast_if_small(fixes), "trans_id", "left")
        .withColumn("category_id", F.when(F.col("_fixed"), F.col("_cat")).otherwise(F.col("category_id")))
        .select(*FACT_COLUMNS)
    )


def reclassify_history(
    merchants: DataFrame,
    facts: DataFrame,
    categories: DataFrame,
    rules: DataFrame,
    model: Model | None = None,
    load_time: _dt.datetime | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Relabel every stored merchant (rules, then the model) and carry the
    resulting category to all facts of that merchant.

    Returns (categories, merchants, facts).  Missing labels are added to the
    category table in order of the lowest peer_id using them.
    """
    names = merchants.select(F.col("original_name").alias("counterparty"))
    labels = C.classify_merchants(names, rules, model).select(
        F.col("counterparty").alias("original_name"), "main_cat"
    )
    labelled = merchants.join(labels, "original_name", "left")
    new_categories = upsert_categories(categories, labelled, load_time, order=["peer_id"])
    ids = new_categories.groupBy("main_cat").agg(F.min("category_id").alias("_cat"))
    relabelled = (
        labelled.join(broadcast_if_small(ids), "main_cat", "left")
        .withColumn("category_id", F.coalesce("_cat", "category_id"))
        .select(*MERCHANT_COLUMNS)
    )
    per_peer = relabelled.select("peer_id", F.col("category_id").alias("_merchant_cat"), F.lit(True).alias("_known"))
    new_facts = (
        facts.join(per_peer, "peer_id", "left")
        .withColumn(
            "category_id", F.when(F.col("_known"), F.col("_merchant_cat")).otherwise(F.col("category_id"))
        )
        .select(*FACT_COLUMNS)
    )
    return new_categories, relabelled, new_facts


def category_rows(merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """(kind, id, category_id) rows of merchants and facts."""
    return merchants.select(
        F.lit("merchant").alias("kind"), F.col("peer_id").alias("id"), "category_id"
    ).unionByName(facts.select(F.lit("fact").alias("kind"), F.col("trans_id").alias("id"), "category_id"))


# Equivalent SQL (DuckDB) over ``fact_transactions``, ``dim_categories`` and
# ``fact_overrides`` views.

OVERRIDE_FACT_CATEGORIES_SQL = """
WITH last AS (SELECT trans_id, arg_max(main_cat, fix_no) AS name FROM fact_overrides GROUP BY trans_id),
ids AS (SELECT main_cat, min(category_id) AS cat FROM dim_categories GROUP BY main_cat)
SELECT f.trans_id,
       CASE WHEN l.trans_id IS NOT NULL THEN i.cat ELSE f.category_id END AS category_id
FROM fact_transactions f LEFT JOIN last l ON f.trans_id = l.trans_id LEFT JOIN ids i ON l.name = i.main_cat
"""
