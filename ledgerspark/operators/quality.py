"""Data-quality views of the star schema and of the bill batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import merchant_key
from ledgerspark.schemas import LENGTH_LIMITS


def distinct_merchant_names(merchants: DataFrame) -> DataFrame:
    return merchants.select(F.col("original_name").alias("name")).distinct()


def merchant_name_variants(merchants: DataFrame) -> DataFrame:
    """Groups of merchants whose names are equal under the merchant collation but
    spelled differently; canonical is the spelling of the lowest peer_id."""
    grouped = merchants.groupBy(merchant_key("original_name").alias("_key")).agg(
        F.count_distinct("original_name").alias("_spellings"),
        F.sort_array(F.collect_list(F.struct("peer_id", "original_name"))).alias("_rows"),
    )
    return grouped.where(F.col("_spellings") >= 2).select(
        F.col("_rows")[0]["original_name"].alias("canonical"),
        F.transform("_rows", lambda r: r["peer_id"]).alias("peer_ids"),
        F.transform("_rows", lambda r: r["original_name"]).alias("names"),
    )


def category_mismatches(facts: DataFrame, merchants: DataFrame) -> DataFrame:
    """Facts whose category differs (NULL-aware) from their merchant's current one."""
    m = merchants.select("peer_id", F.col("category_id").alias("merchant_category_id"))
    return (
        facts.join(m, "peer_id", "inner")
        .where(~F.col("category_id").eqNullSafe(F.col("merchant_category_id")))
        .select("trans_id", "peer_id", F.col("category_id").alias("fact_category_id"), "merchant_category_id")
    )


def duplicate_orders(clean: DataFrame, facts: DataFrame) -> DataFrame:
    """Hashes carried by two or more valid records: first and last copy, change flags."""
    key = F.struct("source_file", "record_no")
    grouped = clean.groupBy("trans_hash").agg(
        F.count(F.lit(1)).alias("records"),
        F.min_by(F.struct("amount", "status"), key).alias("_first"),
        F.max_by(F.struct("amount", "status"), key).alias("_last"),
        (F.min("amount") != F.max("amount")).alias("amount_changed"),
    )
    stored = facts.select("trans_hash").distinct().withColumn("stored", F.lit(True))
    return (
        grouped.where(F.col("records") >= 2)
        .join(stored, "trans_hash", "left")
        .select(
            "trans_hash",
            "records",
            F.col("_first.amount").alias("first_amount"),
            F.col("_last.amount").alias("last_amount"),
            F.col("_first.status").alias("first_status"),
            F.col("_last.status").alias("last_status"),
            "amount_changed",
            F.coalesce("stored", F.lit(False)).alias("stored"),
        )
    )


def _rows(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (table_name, rule, violations)."""
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"`{r}`").cast("bigint").alias("violations")) for r in rules])
        ).alias("x")
    )
    return stacked.select(F.lit(table).alias("table_name"), "x.rule", "x.violations")


def _pk(df: DataFrame, col: str) -> DataFrame:
    """Rows whose id is NULL or shared with another row."""
    per = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("pk")
    )


def _shared(df: DataFrame, col: str, name: str) -> DataFrame:
    per = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return per.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias(name))


def _fk(df: DataFrame, col: str, target: DataFrame, target_col: str, name: str) -> DataFrame:
    keys = target.select(F.col(target_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    missing = df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
    return missing.agg(F.count(F.lit(1)).alias(name))


def _row_checks(df: DataFrame, table: str, not_null: list[str], flags: list[str]) -> DataFrame:
    exprs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]
    exprs += [
        F.count_if(F.length(c) > limit).alias(f"length:{c}") for c, limit in LENGTH_LIMITS[table].items()
    ]
    exprs += [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1)).alias(f"flag:{c}") for c in flags]
    return df.agg(*exprs)


def _one_row(frames: list[DataFrame]) -> DataFrame:
    """Combine one-row frames column-wise by joining on a constant key."""
    keyed = [f.withColumn("_one", F.lit(1)) for f in frames]
    return reduce(lambda a, b: a.join(b, "_one"), keyed).drop("_one")


def star_constraint_violations(categories: DataFrame, merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """Violation counts per (table, rule) of keys, not-null, uniqueness, references,
    lengths and 0/1 flags; rules without violations are listed with 0."""
    cat_nn = ["main_cat", "sub_cat", "is_essential"]
    cat = _one_row([_pk(categories, "category_id"), _row_checks(categories, "dim_categories", cat_nn, ["is_essential"])])
    cat_rules = ["pk"] + [f"not_null:{c}" for c in cat_nn] + [
        f"length:{c}" for c in LENGTH_LIMITS["dim_categories"]
    ] + ["flag:is_essential"]

    mer = _one_row(
        [
            _pk(merchants, "peer_id"),
            _row_checks(merchants, "dim_merchants", ["original_name"], []),
            _fk(merchants, "category_id", categories, "category_id", "fk:category_id"),
        ]
    )
    mer_rules = ["pk", "not_null:original_name", "fk:category_id"] + [
        f"length:{c}" for c in LENGTH_LIMITS["dim_merchants"]
    ]

    fact_nn = ["trade_time", "amount", "direction", "trans_hash"]
    fac = _one_row(
        [
            _pk(facts, "trans_id"),
            _row_checks(facts, "fact_transactions", fact_nn, ["direction"]),
            _shared(facts, "trans_hash", "unique:trans_hash"),
            _fk(facts, "category_id", categories, "category_id", "fk:category_id"),
            _fk(facts, "peer_id", merchants, "peer_id", "fk:peer_id"),
        ]
    )
    fac_rules = (
        ["pk"]
        + [f"not_null:{c}" for c in fact_nn]
        + ["unique:trans_hash", "fk:category_id", "fk:peer_id"]
        + [f"length:{c}" for c in LENGTH_LIMITS["fact_transactions"]]
        + ["flag:direction"]
    )
    return (
        _rows("dim_categories", cat, cat_rules)
        .unionByName(_rows("dim_merchants", mer, mer_rules))
        .unionByName(_rows("fact_transactions", fac, fac_rules))
    )


# Equivalent SQL (DuckDB) over the star-schema views.

DISTINCT_MERCHANT_NAMES_SQL = "SELECT DISTINCT original_name AS name FROM dim_merchants"

CATEGORY_MISMATCHES_SQL = """
SELECT f.trans_id, f.peer_id, f.category_id AS fact_category_id, m.category_id AS merchant_category_id
FROM fact_transactions f JOIN dim_merchants m ON f.peer_id = m.peer_id
WHERE f.category_id IS DISTINCT FROM m.category_id
"""


def _violations_sql() -> str:
    def count_if(cond: str) -> str:
        return f"count(*) FILTER (WHERE {cond})"

    parts = []

    def add(table: str, rule: str, expr: str, source: str) -> None:
        parts.append(f"SELECT '{table}' AS table_name, '{rule}' AS rule, CAST(({expr}) AS BIGINT) AS violations FROM {source}")

    def pk(table: str, col: str) -> None:
        add(
            table,
            "pk",
            f"coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0)",
            f"(SELECT {col} AS k, count(*) AS n FROM {table} GROUP BY {col})",
        )

    pk("dim_categories", "category_id")
    for c in ["main_cat", "sub_cat", "is_essential"]:
        add("dim_categories", f"not_null:{c}", count_if(f"{c} IS NULL"), "dim_categories")
    for c, n in LENGTH_LIMITS["dim_categories"].items():
        add("dim_categories", f"length:{c}", count_if(f"length({c}) > {n}"), "dim_categories")
    add("dim_categories", "flag:is_essential", count_if("is_essential IS NOT NULL AND is_essential NOT IN (0, 1)"), "dim_categories")
    pk("dim_merchants", "peer_id")
    add("dim_merchants", "not_null:original_name", count_if("original_name IS NULL"), "dim_merchants")
    add(
        "dim_merchants",
        "fk:category_id",
        count_if("category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_categories WHERE category_id IS NOT NULL)"),
        "dim_merchants",
    )
    for c, n in LENGTH_LIMITS["dim_merchants"].items():
        add("dim_merchants", f"length:{c}", count_if(f"length({c}) > {n}"), "dim_merchants")
    pk("fact_transactions", "trans_id")
    for c in ["trade_time", "amount", "direction", "trans_hash"]:
        add("fact_transactions", f"not_null:{c}", count_if(f"{c} IS NULL"), "fact_transactions")
    add(
        "fact_transactions",
        "unique:trans_hash",
        "coalesce(sum(n) FILTER (WHERE n > 1), 0)",
        "(SELECT trans_hash, count(*) AS n FROM fact_transactions WHERE trans_hash IS NOT NULL GROUP BY trans_hash)",
    )
    add(
        "fact_transactions",
        "fk:category_id",
        count_if("category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_categories WHERE category_id IS NOT NULL)"),
        "fact_transactions",
    )
    add(
        "fact_transactions",
        "fk:peer_id",
        count_if("peer_id IS NOT NULL AND peer_id NOT IN (SELECT peer_id FROM dim_merchants WHERE peer_id IS NOT NULL)"),
        "fact_transactions",
    )
    for c, n in LENGTH_LIMITS["fact_transactions"].items():
        add("fact_transactions", f"length:{c}", count_if(f"length({c}) > {n}"), "fact_transactions")
    add("fact_transactions", "flag:direction", count_if("direction IS NOT NULL AND direction NOT IN (0, 1)"), "fact_transactions")
    return "\nUNION ALL\n".join(parts)


STAR_CONSTRAINT_VIOLATIONS_SQL = _violations_sql()


def _duplicate_orders_sql() -> str:
    from ledgerspark.operators.cleaning import CLEAN_BILL_RECORDS_SQL

    return f"""
WITH c AS ({CLEAN_BILL_RECORDS_SQL}),
g AS (
  SELECT trans_hash, count(*) AS records,
         min(amount) <> max(amount) AS amount_changed
  FROM c GROUP BY trans_hash HAVING count(*) >= 2),
o AS (
  SELECT trans_hash, amount, status,
         row_number() OVER (PARTITION BY trans_hash ORDER BY source_file, record_no) AS up,
         row_number() OVER (PARTITION BY trans_hash ORDER BY source_file DESC, record_no DESC) AS down
  FROM c)
SELECT g.trans_hash, g.records, f.amount AS first_amount, l.amount AS last_amount,
       f.status AS first_status, l.status AS last_status, g.amount_changed,
       g.trans_hash IN (SELECT trans_hash FROM fact_transactions WHERE trans_hash IS NOT NULL) AS stored
FROM g JOIN o f ON f.trans_hash = g.trans_hash AND f.up = 1
       JOIN o l ON l.trans_hash = g.trans_hash AND l.down = 1
"""


DUPLICATE_ORDERS_SQL = _duplicate_orders_sql()
