"""Rebuilding the keyword rule set from the model's rule replies.

Rules are long DataFrames, one row per (main_cat, keyword) with a ``kw_rank``
inside the category.  The steps run in a fixed order: parse replies,
normalize candidates, validate them against the merchant names, apply
manual pins, move keywords containing business patterns, keep one owner per
keyword, and backfill names no keyword covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.functions import ustrip
from ledgerspark.operators.matching import first_match
from ledgerspark.operators.keys import current_max, number_rows
from ledgerspark.session import materialize
from ledgerspark.schemas import (
    DEFAULT_IS_ESSENTIAL,
    DEFAULT_SUB_CAT,
    LABELS,
    NOISE_KEYWORDS,
    OTHER_LABEL,
    OWNERSHIP_PRIORITY,
    PATTERN_GROUPS,
)

FENCE = "```"
_SHORT_CODE = r"^[A-Za-z0-9_*-]{1,2}$"


def _label_rank(c: Column, order: list[str]) -> Column:
    """1-based position of ``c`` in ``order``; NULL when absent."""
    return F.when(c.isin(order), F.array_position(F.array(*[F.lit(x) for x in order]), c).cast("int"))


# Parsing -----------------------------------------------------------------------


def unfence(reply: Column) -> Column:
    """Strip the reply; when it starts with a code fence, drop its first line
    and everything from the last fence on."""
    s = ustrip(reply)
    nl = F.instr(s, "\n")
    after = F.when(nl > 0, s.substr(nl + 1, F.length(s))).otherwise(F.lit(""))
    last = F.instr(F.reverse(after), FENCE)
    cut = F.when(last > 0, after.substr(F.lit(1), F.length(after) - last - 2)).otherwise(after)
    return F.when(s.startswith(FENCE), cut).otherwise(s)


def parse_rule_replies(replies: DataFrame) -> DataFrame:
    """Each reply unwrapped, with ``ok`` (one complete JSON object) and its keys in order."""
    body = unfence(F.col("reply"))
    parsed = replies.select("reply_id", "batch_id", "stage", body.alias("body"))
    # The parser stops after the first value.  So the body is followed by its own
    # hash in a list: only behind one complete value is that the second element.
    mark = F.sha2("body", 256)
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), mark, F.lit('"]')))
    alone = F.try_variant_get(listed, "$[1]", "string") == mark
    is_object = F.coalesce(
        F.schema_of_variant(F.try_parse_json("body")).startswith("OBJECT") & alone, F.lit(False)
    )
    return parsed.select(
        "reply_id",
        "batch_id",
        "stage",
        is_object.alias("ok"),
        "body",
        F.when(is_object, F.json_object_keys("body")).alias("categories"),
    )


def candidate_occurrences(parsed: DataFrame, stage: str = "review") -> DataFrame:
    """Every string keyword of every label entry of the ok replies of ``stage``,
    stripped, with its position (reply_id, entry, element); repeats kept."""
    ok = parsed.where((F.col("stage") == stage) & F.col("ok"))
    entries = ok.select(
        "reply_id",
        "batch_id",
        F.from_json("body", "map<string,string>").alias("_map"),
        F.posexplode("categories").alias("entry_pos", "main_cat"),
    ).where(F.col("main_cat").isin(LABELS))
    values = entries.select(
        "reply_id", "batch_id", "entry_pos", "main_cat", F.try_parse_json(F.col("_map")[F.col("main_cat")]).alias("_v")
    ).where(F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)))
    elements = values.select(
        "reply_id",
        "batch_id",
        "entry_pos",
        "main_cat",
        F.posexplode(F.expr("try_variant_get(_v, '$.keywords', 'array<variant>')")).alias("elem_pos", "_e"),
    )
    return elements.where(F.schema_of_variant("_e") == "STRING").select(
        "reply_id", "batch_id", "entry_pos", "elem_pos", "main_cat", ustrip(F.col("_e").cast("string")).alias("keyword")
    )


def normalize_candidates(parsed: DataFrame, stage: str = "review") -> DataFrame:
    """Distinct (main_cat, keyword) candidates ranked by first occurrence."""
    occ = candidate_occurrences(parsed, stage)
    first = occ.groupBy("main_cat", "keyword").agg(
        F.min(F.struct("reply_id", "entry_pos", "elem_pos")).alias("_first")
    )
    w = Window.partitionBy("main_cat").orderBy("_first")
    return first.select(
        "main_cat",
        F.row_number().over(w).cast("int").alias("kw_rank"),
        "keyword",
        F.lit(DEFAULT_SUB_CAT).alias("sub_cat"),
        F.lit(DEFAULT_IS_ESSENTIAL).cast("tinyint").alias("is_essential"),
    )


def review_changes(parsed: DataFrame) -> DataFrame:
    """``(batch_id, main_cat, keyword, change)``: what the review of each batch 'added' to the
    proposal's candidates or 'removed' from them.

    A batch in which either stage has no reply that parses gives one row
    'not_compared' instead.
    """
    proposed, reviewed = F.col("stage") == "propose", F.col("stage") == "review"
    batches = parsed.where(proposed | reviewed).groupBy("batch_id").agg((F.bool_or(proposed & F.col("ok")) & F.bool_or(reviewed & F.col("ok"))).alias("whole"))
    stages = [candidate_occurrences(parsed, stage).withColumn("stage", F.lit(stage)) for stage in ("propose", "review")]
    found = stages[0].unionByName(stages[1]).groupBy("batch_id", "main_cat", "keyword")
    found = found.agg(F.min("stage").alias("first"), F.max("stage").alias("last")).where(F.col("first") == F.col("last"))
    changes = found.join(batches.where("whole"), "batch_id", "left_semi").select(
        "batch_id", "main_cat", "keyword", F.when(F.col("first") == "review", "added").otherwise("removed").alias("change")
    )
    none = F.lit(None).cast("string")
    rest = batches.where(~F.col("whole")).select("batch_id", none.alias("main_cat"), none.alias("keyword"), F.lit("not_compared").alias("change"))
    return changes.unionByName(rest)


# Validation ----------------------------------------------------------------------


def keyword_shape_ok(keyword: Column) -> Column:
    """The name-independent part of validity: not empty, not a placeholder,
    longer than one character, not a one- or two-character code."""
    k = ustrip(keyword)
    return (
        k.isNotNull()
        & (F.length(k) > 1)
        & ~k.isin(NOISE_KEYWORDS)
        & ~k.rlike(_SHORT_CODE)
    )


def valid_keywords(df: DataFrame, keyword_col: str, merchants: DataFrame) -> DataFrame:
    """Rows of ``df`` whose keyword, stripped, passes the shape checks and is
    exactly some merchant's original_name."""
    names = merchants.select(F.col("original_name").alias("_name")).distinct()
    shaped = df.where(keyword_shape_ok(F.col(keyword_col)))
    return shaped.join(names, ustrip(F.col(keyword_col)) == F.col("_name"), "left_semi")


def validate_keywords(candidates: DataFrame, merchants: DataFrame) -> DataFrame:
    kept = valid_keywords(candidates, "keyword", merchants)
    w = Window.partitionBy("main_cat").orderBy("kw_rank")
    return kept.select("main_cat", F.row_number().over(w).cast("int").alias("kw_rank"), "keyword")


def dropped_keyword_audit(parsed: DataFrame, merchants: DataFrame, limit: int = 20) -> DataFrame:
    """The number of rejected candidate occurrences and the first ``limit`` of them."""
    occ = candidate_occurrences(parsed)
    kept = valid_keywords(occ, "keyword", merchants).select(
        "reply_id", "entry_pos", "elem_pos", F.lit(True).alias("_valid")
    )
    dropped = occ.join(kept, ["reply_id", "entry_pos", "elem_pos"], "left").where(F.col("_valid").isNull())
    order = ["reply_id", "entry_pos", "elem_pos"]
    total = dropped.agg(F.count(F.lit(1)).alias("total"))
    first = dropped.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return (
        first.withColumn("_one", F.lit(1))
        .join(total.withColumn("_one", F.lit(1)), "_one")
        .select(F.row_number().over(w).cast("int").alias("seq"), "main_cat", "keyword", "total")
    )


# Pins, patterns, ownership, backfill ----------------------------------------------------


def pin_keywords(rules: DataFrame, pins: DataFrame) -> DataFrame:
    """Each pinned keyword leaves every category and is appended to its target;
    targets outside the ten labels do nothing; the last pin of a keyword wins."""
    valid = pins.where(F.col("target_cat").isin(LABELS))
    last = valid.groupBy("keyword").agg(
        F.max_by("target_cat", "pin_rank").alias("main_cat"), F.max("pin_rank").alias("_order")
    )
    kept = rules.join(last.select("keyword"), "keyword", "left_anti").select(
        "main_cat", "keyword", F.lit(0).alias("_pinned"), F.col("kw_rank").alias("_order")
    )
    pinned = last.select("main_cat", "keyword", F.lit(1).alias("_pinned"), "_order")
    w = Window.partitionBy("main_cat").orderBy("_pinned", "_order")
    return kept.unionByName(pinned).select(
        "main_cat", F.row_number().over(w).cast("int").alias("kw_rank"), "keyword"
    )


def pattern_table(spark: SparkSession, groups=PATTERN_GROUPS) -> DataFrame:
    rows = [(rank, target, pattern) for rank, (target, pats) in enumerate(groups) for pattern in pats]
    schema = T.StructType(
        [
            T.StructField("group_rank", T.IntegerType()),
            T.StructField("target_cat", T.StringType()),
            T.StructField("pattern", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def apply_pattern_overrides(rules: DataFrame, patterns: DataFrame | None = None) -> DataFrame:
    """A keyword containing a pattern moves to the first matching group's category
    (kept once); other keywords stay where they are."""
    patterns = patterns if patterns is not None else pattern_table(rules.sparkSession)
    targets = first_match(rules, "keyword", patterns, "pattern", ["group_rank"], ["target_cat"])
    moved = rules.join(targets, "keyword", "left").select(
        F.coalesce("target_cat", "main_cat").alias("main_cat"),
        "keyword",
        F.col("target_cat").isNotNull().cast("int").alias("_moved"),
        F.struct(_label_rank(F.col("main_cat"), LABELS).alias("c"), F.col("kw_rank").alias("k")).alias("_pos"),
    )
    once = moved.groupBy("main_cat", "keyword").agg(F.min(F.struct("_moved", "_pos")).alias("_o"))
    w = Window.partitionBy("main_cat").orderBy("_o")
    return once.select("main_cat", F.row_number().over(w).cast("int").alias("kw_rank"), "keyword")


def resolve_keyword_owners(rules: DataFrame, priority: list[str] = OWNERSHIP_PRIORITY) -> DataFrame:
    """Each keyword stays only in its category earliest in ``priority``."""
    ranked = rules.select(
        "main_cat", "keyword", "kw_rank", _label_rank(F.col("main_cat"), priority).alias("_p")
    )
    owner = ranked.groupBy("keyword").agg(
        F.min_by(F.struct("main_cat", "kw_rank"), F.struct("_p", "kw_rank")).alias("_o")
    )
    flat = owner.select(F.col("_o.main_cat").alias("main_cat"), "keyword", F.col("_o.kw_rank").alias("_k"))
    w = Window.partitionBy("main_cat").orderBy("_k", "keyword")
    return flat.select("main_cat", F.row_number().over(w).cast("int").alias("kw_rank"), "keyword")


def backfill_uncovered(rules: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add to 其他, as written, every valid merchant name no keyword covers
    (coverage judged before adding), unless 其他 already has it."""
    # The rule set feeds several eager steps (size check, maximum rank,
    # numbering); materialize it once.
    rules = materialize(rules.select("main_cat", "kw_rank", "keyword"), "rules")
    names = merchants.select(F.col("original_name").alias("name")).distinct()
    # Names and keywords both grow with the merchants, so they meet by substring, never all with all.
    cover = first_match(names, "name", rules, "keyword", ["kw_rank"], ["main_cat"], broadcast_max=0)
    uncovered = cover.where(F.col("main_cat").isNull()).select("name")
    valid = valid_keywords(uncovered, "name", merchants)
    already = rules.where(F.col("main_cat") == OTHER_LABEL).select(F.col("keyword").alias("name"))
    added = valid.join(already, "name", "left_anti")
    top = current_max(rules.where(F.col("main_cat") == OTHER_LABEL), "kw_rank")
    extra = number_rows(added, ["name"], "kw_rank", top).select(
        F.lit(OTHER_LABEL).alias("main_cat"),
        F.col("kw_rank").cast("int").alias("kw_rank"),
        F.col("name").alias("keyword"),
    )
    return rules.select("main_cat", "kw_rank", "keyword").unionByName(extra)


def finish_rules(rules: DataFrame) -> DataFrame:
    """Rule rows with match-order category ranks and the default sub-category and flag."""
    return rules.select(
        _label_rank(F.col("main_cat"), LABELS).alias("cat_rank"),
        "main_cat",
        F.lit(DEFAULT_SUB_CAT).alias("sub_cat"),
        F.lit(DEFAULT_IS_ESSENTIAL).cast("tinyint").alias("is_essential"),
        "kw_rank",
        "keyword",
    )


def build_rules(
    replies: DataFrame,
    merchants: DataFrame,
    pins: DataFrame,
    patterns: DataFrame | None = None,
    parsed: DataFrame | None = None,
) -> DataFrame:
    """The whole rebuild: review replies → candidates → validated → pinned →
    pattern moves → single owner → backfill, as rule rows; empty when no
    review reply parses.  ``parsed`` may pass replies already parsed."""
    parsed = parsed if parsed is not None else parse_rule_replies(replies)
    candidates = materialize(normalize_candidates(parsed), "candidates")
    validated = validate_keywords(candidates, merchants)
    pinned = pin_keywords(validated, pins)
    moved = apply_pattern_overrides(pinned, patterns)
    owned = resolve_keyword_owners(moved)
    filled = backfill_uncovered(owned, merchants)
    # No parsable review reply means no new rule set (the old one stays in
    # force): keep the rows only if such a reply exists.
    any_ok = (
        parsed.where((F.col("stage") == "review") & F.col("ok")).select(F.lit(1).alias("_g")).limit(1)
    )
    return finish_rules(filled).withColumn("_g", F.lit(1)).join(any_ok, "_g", "left_semi").drop("_g")
