"""Merchant classification: ordered keyword rules first, then the model.

Classification works on the distinct counterparties of a batch (few compared
with records); results are joined back to records by exact name.  A very
common counterparty is one row here, so its share of records does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import ustrip
from ledgerspark.operators.matching import first_match
from ledgerspark.operators.model import Model, ask_model
from ledgerspark.schemas import LABELS, OTHER_LABEL

RULE_ORDER = ["cat_rank", "kw_rank"]
RULE_PAYLOAD = ["main_cat", "sub_cat", "is_essential"]

# Characters at which a model reply is cut: line ends, commas and colons
# (ASCII and full-width) and the ideographic full stop.
_CUT_CHARS = "\r\n，,。:："


def classify_by_rules(records: DataFrame, rules: DataFrame, column: str = "counterparty") -> DataFrame:
    """Each distinct non-NULL name with the first category, in (cat_rank, kw_rank)
    order, having a keyword contained in it; NULLs when none matches."""
    matched = first_match(records, column, rules, "keyword", RULE_ORDER, RULE_PAYLOAD)
    return matched.select(
        column, "main_cat", "sub_cat", F.col("is_essential").cast("tinyint").alias("is_essential")
    )


def unmatched_names(records: DataFrame, rules: DataFrame, column: str = "counterparty") -> DataFrame:
    """Names no rule matches, with the number of distinct records carrying each."""
    misses = classify_by_rules(records, rules, column).where(F.col("main_cat").isNull()).select(column)
    counts = (
        records.where(F.col(column).isNotNull())
        .select(column, "source_file", "record_no")
        .distinct()
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    return misses.join(counts, column, "inner")


def sanitize_label(reply: Column) -> Column:
    """One of the ten labels, '其他' for anything else, NULL for a failed call.

    Strip Unicode white space, delete '"', and when a cut character remains
    keep the text before the first one and strip again.
    """
    stripped = F.replace(ustrip(reply), F.lit('"'), F.lit(""))
    cut = stripped.rlike(f"[{_CUT_CHARS}]")
    head = ustrip(F.regexp_extract(stripped, f"^([^{_CUT_CHARS}]*)", 1))
    text = F.when(cut, head).otherwise(stripped)
    return F.when(reply.isNull(), F.lit(None).cast("string")).when(
        text.isin(LABELS), text
    ).otherwise(F.lit(OTHER_LABEL))


def sanitize_model_labels(replies: DataFrame, column: str = "reply") -> DataFrame:
    return replies.withColumn("label", sanitize_label(F.col(column)))


def classify_by_model(
    records: DataFrame, rules: DataFrame, model: Model, column: str = "counterparty"
) -> DataFrame:
    """Ask the model once per distinct unmatched name; keep reply and sanitized label."""
    misses = classify_by_rules(records, rules, column).where(F.col("main_cat").isNull()).select(column)
    replies = ask_model(misses, column, model)
    return replies.select(column, "reply", sanitize_label(F.col("reply")).alias("label"))


def classify_merchants(
    records: DataFrame, rules: DataFrame, model: Model | None = None, column: str = "counterparty"
) -> DataFrame:
    """Every distinct name with a label: the rule's main_cat ('rule'), else the model's ('model')."""
    by_rules = classify_by_rules(records, rules, column).select(column, "main_cat")
    hits = by_rules.where(F.col("main_cat").isNotNull()).withColumn("source", F.lit("rule"))
    misses = by_rules.where(F.col("main_cat").isNull()).select(column)
    if model is None:
        asked = misses.select(column, F.lit(None).cast("string").alias("main_cat"))
    else:
        replies = ask_model(misses, column, model)
        asked = replies.select(column, sanitize_label(F.col("reply")).alias("main_cat"))
    from_model = asked.withColumn(
        "source", F.when(F.col("main_cat").isNotNull(), F.lit("model"))
    )
    return hits.unionByName(from_model)


def rule_coverage(records: DataFrame, rules: DataFrame, column: str = "counterparty") -> DataFrame:
    """Merchants and distinct records captured per rule category, plus a NULL row for misses."""
    labelled = classify_by_rules(records, rules, column).select(column, "main_cat")
    merchants = labelled.groupBy("main_cat").agg(F.count(F.lit(1)).alias("merchants"))
    recs = (
        records.where(F.col(column).isNotNull())
        .select(column, "source_file", "record_no")
        .distinct()
        .join(labelled, column, "inner")
        .groupBy("main_cat")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    cats = rules.select("main_cat").distinct().unionByName(
        rules.sparkSession.range(1).select(F.lit(None).cast("string").alias("main_cat"))
    )
    out = (
        cats.join(merchants, cats["main_cat"].eqNullSafe(merchants["main_cat"]), "left")
        .drop(merchants["main_cat"])
        .join(recs, cats["main_cat"].eqNullSafe(recs["main_cat"]), "left")
        .drop(recs["main_cat"])
    )
    return out.select(
        cats["main_cat"].alias("main_cat"),
        F.coalesce("merchants", F.lit(0)).cast("bigint").alias("merchants"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def keyword_conflicts(rules: DataFrame) -> DataFrame:
    """Keywords under two or more categories, ordered by first rank, with the match winner."""
    per_cat = rules.groupBy("keyword", "main_cat").agg(F.min("cat_rank").alias("rank"))
    grouped = per_cat.groupBy("keyword").agg(
        F.sort_array(F.collect_list(F.struct("rank", "main_cat"))).alias("_cats")
    )
    return grouped.where(F.size("_cats") >= 2).select(
        "keyword",
        F.transform("_cats", lambda x: x["main_cat"]).alias("categories"),
        F.col("_cats")[0]["main_cat"].alias("winner"),
    )


# Equivalent SQL (DuckDB) over ``bill_records``, ``keyword_rules`` and
# ``model_replies`` views, stating what the operators above return.

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_LABEL_LIST = ", ".join(f"'{x}'" for x in LABELS)


def _sanitized_sql(reply: str) -> str:
    s2 = f"replace(regexp_replace({reply}, '^{_WS}+|{_WS}+$', '', 'g'), '\"', '')"
    head = f"regexp_replace(regexp_extract({s2}, '^([^\\r\\n，,。:：]*)', 1), '^{_WS}+|{_WS}+$', '', 'g')"
    text = f"(CASE WHEN regexp_matches({s2}, '[\\r\\n，,。:：]') THEN {head} ELSE {s2} END)"
    return f"(CASE WHEN {reply} IS NULL THEN NULL WHEN {text} IN ({_LABEL_LIST}) THEN {text} ELSE '{OTHER_LABEL}' END)"


_BY_RULES = """
WITH names AS (SELECT DISTINCT counterparty FROM bill_records WHERE counterparty IS NOT NULL),
hits AS (
  SELECT n.counterparty,
         arg_min({'main_cat': r.main_cat, 'sub_cat': r.sub_cat, 'is_essential': r.is_essential},
                 [r.cat_rank, r.kw_rank]) AS best
  FROM names n JOIN keyword_rules r ON contains(n.counterparty, r.keyword)
  GROUP BY n.counterparty)
SELECT n.counterparty, h.best.main_cat AS main_cat, h.best.sub_cat AS sub_cat,
       CAST(h.best.is_essential AS TINYINT) AS is_essential
FROM names n LEFT JOIN hits h USING (counterparty)
"""

CLASSIFY_MERCHANTS_BY_RULES_SQL = _BY_RULES

UNMATCHED_MERCHANT_NAMES_SQL = f"""
SELECT c.counterparty, count(*) AS record_count
FROM ({_BY_RULES}) c JOIN (SELECT DISTINCT counterparty, source_file, record_no FROM bill_records) b
  ON b.counterparty = c.counterparty
WHERE c.main_cat IS NULL GROUP BY c.counterparty
"""

SANITIZE_MODEL_LABELS_SQL = f"SELECT counterparty, reply, {_sanitized_sql('reply')} AS label FROM model_replies"

CLASSIFY_BY_MODEL_SQL = f"""
SELECT c.counterparty, m.reply, {_sanitized_sql('m.reply')} AS label
FROM ({_BY_RULES}) c LEFT JOIN model_replies m ON m.counterparty = c.counterparty
WHERE c.main_cat IS NULL
"""

CLASSIFY_MERCHANTS_SQL = f"""
SELECT c.counterparty,
       CASE WHEN c.main_cat IS NOT NULL THEN c.main_cat ELSE {_sanitized_sql('m.reply')} END AS main_cat,
       CASE WHEN c.main_cat IS NOT NULL THEN 'rule'
            WHEN {_sanitized_sql('m.reply')} IS NOT NULL THEN 'model' END AS source
FROM ({_BY_RULES}) c LEFT JOIN model_replies m ON m.counterparty = c.counterparty
"""

RULE_COVERAGE_SQL = f"""
WITH c AS ({_BY_RULES}),
cats AS (SELECT DISTINCT main_cat FROM keyword_rules UNION ALL SELECT NULL),
m AS (SELECT main_cat, count(*) AS merchants FROM c GROUP BY main_cat),
r AS (SELECT c.main_cat, count(*) AS records
      FROM (SELECT DISTINCT counterparty, source_file, record_no FROM bill_records WHERE counterparty IS NOT NULL) b
      JOIN c ON b.counterparty = c.counterparty GROUP BY c.main_cat)
SELECT cats.main_cat, coalesce(m.merchants, 0) AS merchants, coalesce(r.records, 0) AS records
FROM cats LEFT JOIN m ON cats.main_cat IS NOT DISTINCT FROM m.main_cat
          LEFT JOIN r ON cats.main_cat IS NOT DISTINCT FROM r.main_cat
"""

KEYWORD_CONFLICTS_SQL = """
WITH per AS (SELECT keyword, main_cat, min(cat_rank) AS rank FROM keyword_rules GROUP BY keyword, main_cat)
SELECT keyword, list(main_cat ORDER BY rank, main_cat) AS categories,
       arg_min(main_cat, [rank]) AS winner
FROM per GROUP BY keyword HAVING count(*) >= 2
"""
