"""The rule file: one ordered JSON object over the ten labels.

``{"餐饮": {"main_cat": "餐饮", "sub_cat": "...", "is_essential": 1,
"keywords": [...]}, ...}`` with the labels in match order, every label
present, non-ASCII characters unescaped.  On disk it is a folder holding one
UTF-8 text part, written by Spark and read back whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.schemas import DEFAULT_IS_ESSENTIAL, DEFAULT_SUB_CAT, LABELS

_ENTRY = "map<string, struct<main_cat: string, sub_cat: string, is_essential: int, keywords: array<string>>>"


def rules_to_json(rules: DataFrame) -> DataFrame:
    """One row, ``rules_json``: the rule set as the ordered JSON object."""
    spark = rules.sparkSession
    labels = spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(LABELS)],
        T.StructType([T.StructField("_pos", T.IntegerType()), T.StructField("main_cat", T.StringType())]),
    )
    order = F.struct("cat_rank", "kw_rank")
    per_cat = rules.where(F.col("main_cat").isin(LABELS)).groupBy("main_cat").agg(
        F.min_by(F.struct("sub_cat", "is_essential"), order).alias("_head"),
        F.sort_array(F.collect_list(F.struct("cat_rank", "kw_rank", "keyword"))).alias("_kws"),
    )
    entries = labels.join(F.broadcast(per_cat), "main_cat", "left").select(
        "_pos",
        F.concat(
            F.to_json(F.array(F.col("main_cat"))).substr(F.lit(2), F.length(F.to_json(F.array(F.col("main_cat")))) - 2),
            F.lit(":"),
            F.to_json(
                F.struct(
                    F.col("main_cat").alias("main_cat"),
                    F.coalesce(F.col("_head.sub_cat"), F.lit(DEFAULT_SUB_CAT)).alias("sub_cat"),
                    F.coalesce(F.col("_head.is_essential").cast("int"), F.lit(DEFAULT_IS_ESSENTIAL)).alias(
                        "is_essential"
                    ),
                    F.coalesce(
                        F.transform("_kws", lambda k: k["keyword"]), F.array().cast("array<string>")
                    ).alias("keywords"),
                )
            ),
        ).alias("_entry"),
    )
    folded = entries.agg(F.sort_array(F.collect_list(F.struct("_pos", "_entry"))).alias("_all"))
    return folded.select(
        F.concat(F.lit("{"), F.array_join(F.transform("_all", lambda e: e["_entry"]), ","), F.lit("}")).alias(
            "rules_json"
        )
    )


def write_rule_file(rules_json: DataFrame, path: str) -> None:
    """Replace the rule file at ``path`` with the one-row ``rules_json`` frame."""
    rules_json.select("rules_json").coalesce(1).write.mode("overwrite").text(path)


def parse_rule_json(texts: DataFrame, column: str = "value") -> DataFrame:
    """Rule rows from rule JSON texts, keeping category and keyword order."""
    with_pos = texts.select(
        F.from_json(F.col(column), _ENTRY).alias("_m"),
        F.posexplode(F.json_object_keys(F.col(column))).alias("_cpos", "_key"),
    )
    entry = with_pos.select((F.col("_cpos") + 1).alias("cat_rank"), F.col("_m")[F.col("_key")].alias("_e"))
    return entry.select(
        F.col("cat_rank").cast("int").alias("cat_rank"),
        F.col("_e.main_cat").alias("main_cat"),
        F.col("_e.sub_cat").alias("sub_cat"),
        F.col("_e.is_essential").cast("tinyint").alias("is_essential"),
        F.posexplode(F.col("_e.keywords")).alias("_kpos", "keyword"),
    ).select(
        "cat_rank",
        "main_cat",
        "sub_cat",
        "is_essential",
        (F.col("_kpos") + 1).cast("int").alias("kw_rank"),
        "keyword",
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Rule rows of the rule file at ``path`` (a file or a folder of one part)."""
    texts = spark.read.text(path, wholetext=True)
    return parse_rule_json(texts)
