"""Corrections of stored tables: changed facts, repeated hashes and references that lead nowhere."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.cleaning import CLEAN_BILL_RECORDS_SQL
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.schemas import FACT_COLUMNS, MERCHANT_COLUMNS


def update_changed_facts(facts: DataFrame, records: DataFrame) -> DataFrame:
    """``facts`` with amount and status of the last clean record of their hash, by file name and record number.

    All other columns stay, as do facts without a record; nothing is inserted.
    Only hashes whose amount or status differ reach the fact rows, so the wide
    table is not shuffled when few facts changed.
    """
    latest = records.groupBy("trans_hash").agg(
        F.max_by(F.struct("amount", "status"), F.struct("source_file", "record_no")).alias("_new")
    )
    stored = facts.select("trans_hash", F.struct("amount", "status").alias("_old"))
    changed = stored.join(latest, "trans_hash").where(~F.col("_old").eqNullSafe(F.col("_new"))).select("trans_hash", "_new").distinct()
    whole = facts.join(broadcast_if_small(changed), "trans_hash", "left")
    for name in ("amount", "status"):
        whole = whole.withColumn(name, F.when(F.col("_new").isNull(), F.col(name)).otherwise(F.col(f"_new.{name}")))
    return whole.select(*FACT_COLUMNS)


@dataclass
class Repaired:
    """Repaired tables, the facts taken out, and every id that was cleared."""

    merchants: DataFrame
    facts: DataFrame
    removed: DataFrame
    cleared: DataFrame


def _known(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``df`` with the flag ``_known_<column>``: whether its id is one of ``ids``, or NULL."""
    flag = f"_known_{column}"
    listed = ids.select(F.col(column).alias("_id")).dropna().distinct().withColumn(flag, F.lit(True))
    joined = df.join(broadcast_if_small(listed), F.col(column) == F.col("_id"), "left").drop("_id")
    return joined.withColumn(flag, F.col(column).isNull() | F.col(flag).isNotNull())


def _cleared(df: DataFrame, table: str, key: str, column: str) -> DataFrame:
    return df.where(~F.col(f"_known_{column}")).select(
        F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.lit(column).alias("column_name"), F.col(column).alias("old_value")
    )


def _without_unknown(df: DataFrame, columns: list[str], ids: list[str]) -> DataFrame:
    return df.select([F.when(F.col(f"_known_{c}"), F.col(c)).alias(c) if c in ids else F.col(c) for c in columns])


def repair_star(categories: DataFrame, merchants: DataFrame, facts: DataFrame) -> Repaired:
    """One fact per hash, and no ids of merchants or categories that do not exist.

    Of facts with one hash that with the lowest id stays; facts without a hash
    all stay.  Ids that lead nowhere become NULL in facts and merchants.  Texts
    that are too long and flags other than 0 and 1 are left alone.
    """
    shared = facts.where("trans_hash IS NOT NULL").groupBy("trans_hash").agg(F.min("trans_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    shared = shared.where("_n > 1").drop("_n")
    marked = facts.join(broadcast_if_small(shared), "trans_hash", "left")
    later = F.coalesce(F.col("trans_id") > F.col("_first"), F.lit(False))
    kept = _known(_known(marked.where(~later), "peer_id", merchants), "category_id", categories)
    stores = _known(merchants, "category_id", categories)
    cleared = (
        _cleared(stores, "dim_merchants", "peer_id", "category_id")
        .unionByName(_cleared(kept, "fact_transactions", "trans_id", "peer_id"))
        .unionByName(_cleared(kept, "fact_transactions", "trans_id", "category_id"))
    )
    return Repaired(
        merchants=_without_unknown(stores, MERCHANT_COLUMNS, ["category_id"]),
        facts=_without_unknown(kept, FACT_COLUMNS, ["peer_id", "category_id"]),
        removed=marked.where(later).select(*FACT_COLUMNS),
        cleared=cleared,
    )


# Equivalent SQL (DuckDB) over the table views.

UPDATE_CHANGED_FACTS_SQL = f"""
WITH latest AS (
  SELECT trans_hash AS h, amount AS a, status AS s FROM ({CLEAN_BILL_RECORDS_SQL})
  QUALIFY row_number() OVER (PARTITION BY trans_hash ORDER BY source_file DESC, record_no DESC) = 1)
SELECT trans_id, trade_time, trade_type, CASE WHEN h IS NULL THEN amount ELSE a END AS amount, direction,
       payment_method, CASE WHEN h IS NULL THEN status ELSE s END AS status, trans_hash, peer_id, category_id,
       product_desc, raw_note
FROM fact_transactions LEFT JOIN latest ON trans_hash = h
"""

REPAIR_STAR_TABLES_SQL = """
WITH kept AS (
  SELECT * FROM fact_transactions
  QUALIFY trans_hash IS NULL OR row_number() OVER (PARTITION BY trans_hash ORDER BY trans_id) = 1)
SELECT trans_id, trade_time, trade_type, amount, direction, payment_method, status, trans_hash,
       m.peer_id, c.category_id, product_desc, raw_note
FROM kept k LEFT JOIN dim_merchants m ON k.peer_id = m.peer_id LEFT JOIN dim_categories c ON k.category_id = c.category_id
"""
