"""Jobs over a folder of bill tables (``<root>/<table>.parquet``).

Each job takes ``(spark, root)`` and returns a lazy DataFrame computed from
the tables in ``root``; jobs that persist results write them under a fresh
folder of the shared folder named by ``spark.checkpoint.dir`` and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import classify as C
from ledgerspark.operators import cleaning as P
from ledgerspark.operators import learned as L
from ledgerspark.operators import loading as W
from ledgerspark.operators import merchants as N
from ledgerspark.operators import overrides as O
from ledgerspark.operators import quality as Q
from ledgerspark.operators import refunds as G
from ledgerspark.operators import repairs as X
from ledgerspark.operators import reports as R
from ledgerspark.operators import rule_model as M
from ledgerspark.operators import rules as K
from ledgerspark.plans import ingest as T
from ledgerspark.session import fresh_dir, materialize
from ledgerspark.sources import bill_files as B
from ledgerspark.sources import rule_file as RF
from ledgerspark.sources import workbooks as V
from ledgerspark.sources.star import Star, StarStore
from ledgerspark.tables import read_categories, read_facts, read_merchants, read_table

REPORT_MONTH = "2026-03"


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bill_records")


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyword_rules")


def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies")


# Cleaning -----------------------------------------------------------------


def mask_order_ids(spark: SparkSession, root: str) -> DataFrame:
    return P.mask_order_ids(_records(spark, root))


def drop_blank_records(spark: SparkSession, root: str) -> DataFrame:
    return P.drop_blank_records(_records(spark, root))


def parse_bill_amounts(spark: SparkSession, root: str) -> DataFrame:
    return P.parse_bill_amounts(_records(spark, root))


def encode_directions(spark: SparkSession, root: str) -> DataFrame:
    return P.encode_directions(_records(spark, root))


def carry_directions(spark: SparkSession, root: str) -> DataFrame:
    return P.carry_directions(_records(spark, root))


def clean_bill_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid records as typed rows; the rejected ones are written, masked, to a
    quarantine folder from the same staged check."""
    checked = materialize(P.checked_records(_records(spark, root)), "checked")
    P.rejected_from_checked(checked).write.mode("overwrite").parquet(fresh_dir(spark, "quarantine"))
    return P.clean_from_checked(checked)


def rejected_bill_records(spark: SparkSession, root: str) -> DataFrame:
    return P.rejected_bill_records(_records(spark, root))


# Classification -------------------------------------------------------------


def classify_merchants_by_rules(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_by_rules(_records(spark, root), _rules(spark, root))


def unmatched_merchant_names(spark: SparkSession, root: str) -> DataFrame:
    return C.unmatched_names(_records(spark, root), _rules(spark, root))


def sanitize_model_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.sanitize_model_labels(_replies(spark, root)).select("counterparty", "reply", "label")


def classify_by_model(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_by_model(_records(spark, root), _rules(spark, root), _replies(spark, root))


def classify_merchants(spark: SparkSession, root: str) -> DataFrame:
    return C.classify_merchants(_records(spark, root), _rules(spark, root), _replies(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    return C.rule_coverage(_records(spark, root), _rules(spark, root))


def keyword_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return C.keyword_conflicts(_rules(spark, root))


def learn_merchant_categories(spark: SparkSession, root: str) -> DataFrame:
    """Every counterparty with its category by the rules and the one learned from other names."""
    found = classify_merchants_by_rules(spark, root)
    return L.learn_categories(found.select("counterparty", F.col("main_cat").alias("rule_cat")))


# Reports --------------------------------------------------------------------


def expense_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.expense_by_category(read_facts(spark, root), read_categories(spark, root))


def income_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.income_by_category(read_facts(spark, root), read_categories(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.category_summary(read_facts(spark, root), read_categories(spark, root))


def monthly_category_summary(spark: SparkSession, root: str, month: str = REPORT_MONTH) -> DataFrame:
    return R.category_summary(read_facts(spark, root), read_categories(spark, root), month=month)


def monthly_expense_by_category(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_expense_by_category(read_facts(spark, root), read_categories(spark, root))


def daily_expense(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_expense(read_facts(spark, root))


def late_night_expense(spark: SparkSession, root: str) -> DataFrame:
    return R.late_night_expense(read_facts(spark, root))


def period_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.period_summary(read_facts(spark, root))


def monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_balance(read_facts(spark, root))


def uncategorized_spending(spark: SparkSession, root: str) -> DataFrame:
    return R.uncategorized_spending(
        read_facts(spark, root), read_categories(spark, root), read_merchants(spark, root)
    )


def top_merchants_by_expense(spark: SparkSession, root: str) -> DataFrame:
    return R.top_merchants_by_expense(read_facts(spark, root), read_merchants(spark, root))


def essential_spending(spark: SparkSession, root: str) -> DataFrame:
    return R.essential_spending(read_facts(spark, root), read_categories(spark, root))


def spending_report(spark: SparkSession, root: str) -> DataFrame:
    """The report row, written as JSON and read back."""
    report = R.report_dataset(read_facts(spark, root), read_categories(spark, root))
    out = fresh_dir(spark, "report")
    report.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(report.schema).json(out)


# Star-schema loading ----------------------------------------------------------



def _initial_star(spark: SparkSession, root: str) -> Star:
    return Star(read_categories(spark, root), read_merchants(spark, root), read_facts(spark, root))


def _batch(spark: SparkSession, root: str) -> W.BatchLoad:
    return T.load_batch(_records(spark, root), _initial_star(spark, root), _rules(spark, root), _replies(spark, root))


def _prepared(spark: SparkSession, root: str) -> W.PreparedBatch:
    """The half of the load that reads no facts."""
    tables = read_categories(spark, root), read_merchants(spark, root)
    return T.prepare_batch(_records(spark, root), *tables, _rules(spark, root), _replies(spark, root))


def upsert_categories(spark: SparkSession, root: str) -> DataFrame:
    return _prepared(spark, root).categories


def upsert_merchants(spark: SparkSession, root: str) -> DataFrame:
    """The merchant table with the batch's new merchants, written and read back."""
    clean = P.clean_bill_records(_records(spark, root))
    return materialize(W.upsert_merchants(read_merchants(spark, root), clean), "merchants")


def resolve_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    return _prepared(spark, root).keyed.select(
        "source_file", "record_no", "trans_hash", "peer_id", "category_id"
    ).distinct()


def insert_new_facts(spark: SparkSession, root: str) -> DataFrame:
    """Stored facts plus the batch's new ones, written to a store seeded from the
    stored tables (only the months holding new facts are rewritten) and read back."""
    initial = _initial_star(spark, root)
    batch = T.load_batch(_records(spark, root), initial, _rules(spark, root), _replies(spark, root))
    store = StarStore(spark, fresh_dir(spark, "inserted"))
    base = store.write(initial, changed_months=None, version=0)
    months = [r[0] for r in batch.new_months().collect()]
    store.write(Star(batch.categories, batch.merchants, batch.inserted), changed_months=months, base=base)
    return store.read().facts


def assign_merchant_categories(spark: SparkSession, root: str) -> DataFrame:
    batch = _prepared(spark, root)
    return W.assign_merchant_categories(batch.merchants, batch.names)


def assign_fact_categories(spark: SparkSession, root: str) -> DataFrame:
    return _batch(spark, root).facts_assigned


def bill_load_stats(spark: SparkSession, root: str) -> DataFrame:
    return _batch(spark, root).stats


def _ingested(spark: SparkSession, root: str, **options: bool) -> DataFrame:
    """Load all bill records into a new store seeded from the stored tables;
    return the fact table read back from the committed version."""
    out = fresh_dir(spark, "star")
    store = StarStore(spark, out)
    T.ingest(
        _records(spark, root),
        store,
        _rules(spark, root),
        _replies(spark, root),
        initial=_initial_star(spark, root),
        rejects_path=f"{out}/_rejects",
        stats_path=f"{out}/_load_stats",
        **options,
    )
    return store.read().facts


def ingest_bills(spark: SparkSession, root: str) -> DataFrame:
    return _ingested(spark, root)


def ingest_bills_with_details(spark: SparkSession, root: str) -> DataFrame:
    """The load that lets unknown directions inherit the one before, and keeps product and note texts."""
    return _ingested(spark, root, carry=True, details=True)


# Overrides, reclassification and quality -----------------------------------------



def _write_star(spark: SparkSession, label: str, star: Star) -> Star:
    """Write ``star`` as the first version of a fresh store and read it back."""
    store = StarStore(spark, fresh_dir(spark, label))
    store.write(star, changed_months=None, version=1)
    return store.read()


def override_merchant_categories(spark: SparkSession, root: str) -> DataFrame:
    merchants, facts = O.override_merchant_categories(
        read_merchants(spark, root), read_facts(spark, root), read_table(spark, root, "merchant_overrides")
    )
    written = _write_star(spark, "override-merchants", Star(read_categories(spark, root), merchants, facts))
    return O.category_rows(written.merchants, written.facts)


def override_fact_categories(spark: SparkSession, root: str) -> DataFrame:
    facts = O.override_fact_categories(
        read_facts(spark, root), read_categories(spark, root), read_table(spark, root, "fact_overrides")
    )
    return facts.select("trans_id", "category_id")


def corrected_category_summary(spark: SparkSession, root: str) -> DataFrame:
    categories = read_categories(spark, root)
    merchants, facts = O.override_merchant_categories(
        read_merchants(spark, root), read_facts(spark, root), read_table(spark, root, "merchant_overrides")
    )
    written = _write_star(spark, "corrected", Star(categories, merchants, facts))
    return R.category_summary(written.facts, written.categories)


def reclassify_history(spark: SparkSession, root: str) -> DataFrame:
    categories, merchants, facts = O.reclassify_history(
        read_merchants(spark, root),
        read_facts(spark, root),
        read_categories(spark, root),
        _rules(spark, root),
        _replies(spark, root),
    )
    written = _write_star(spark, "reclassified", Star(categories, merchants, facts))
    return O.category_rows(written.merchants, written.facts)


def category_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return Q.category_mismatches(read_facts(spark, root), read_merchants(spark, root))


def duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_orders(P.clean_bill_records(_records(spark, root)), read_facts(spark, root))


def merchant_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return Q.merchant_name_variants(read_merchants(spark, root))


def merge_merchant_variants(spark: SparkSession, root: str) -> DataFrame:
    """One row per merchant after merging its spellings, from the written tables."""
    merged, facts = N.merge_variants(read_merchants(spark, root), read_facts(spark, root))
    merged = materialize(merged, "merged-merchants")
    written = _write_star(spark, "merged", Star(read_categories(spark, root), merged, facts))
    counted = N.facts_of(written.merchants, written.facts).join(merged.select("peer_id", "merged"), "peer_id")
    return counted.select("peer_id", "original_name", "refined_name", "category_id", "merged", "facts")


def match_refunds(spark: SparkSession, root: str) -> DataFrame:
    return G.match_refunds(read_facts(spark, root))


def update_changed_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with amounts and states of later exports, written and read back."""
    records = P.clean_bill_records(_records(spark, root))
    return materialize(X.update_changed_facts(read_facts(spark, root), records), "updated-facts")


def repair_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """The repaired fact table from the written store; beside it lie the removed
    facts and every cleared id with its old value."""
    star = _initial_star(spark, root)
    repaired = X.repair_star(star.categories, star.merchants, star.facts)
    out = fresh_dir(spark, "repaired")
    repaired.removed.write.parquet(f"{out}/removed_facts")
    repaired.cleared.write.parquet(f"{out}/cleared_ids")
    store = StarStore(spark, f"{out}/star")
    store.write(Star(star.categories, repaired.merchants, repaired.facts), changed_months=None, version=1)
    return store.read().facts


def distinct_merchant_names(spark: SparkSession, root: str) -> DataFrame:
    return Q.distinct_merchant_names(read_merchants(spark, root))


def star_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return Q.star_constraint_violations(
        read_categories(spark, root), read_merchants(spark, root), read_facts(spark, root)
    )


# Rule building -------------------------------------------------------------------



def _rule_replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_replies")


def _pins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "keyword_pins")


def parse_rule_replies(spark: SparkSession, root: str) -> DataFrame:
    return K.parse_rule_replies(_rule_replies(spark, root))


def normalize_rule_candidates(spark: SparkSession, root: str) -> DataFrame:
    return K.normalize_candidates(K.parse_rule_replies(_rule_replies(spark, root)))


def validate_rule_keywords(spark: SparkSession, root: str) -> DataFrame:
    return K.validate_keywords(normalize_rule_candidates(spark, root), read_merchants(spark, root))


def pin_keywords(spark: SparkSession, root: str) -> DataFrame:
    return K.pin_keywords(validate_rule_keywords(spark, root), _pins(spark, root))


def apply_pattern_overrides(spark: SparkSession, root: str) -> DataFrame:
    return K.apply_pattern_overrides(pin_keywords(spark, root))


def resolve_keyword_owners(spark: SparkSession, root: str) -> DataFrame:
    return K.resolve_keyword_owners(apply_pattern_overrides(spark, root))


def backfill_uncovered_merchants(spark: SparkSession, root: str) -> DataFrame:
    return K.backfill_uncovered(resolve_keyword_owners(spark, root), read_merchants(spark, root))


def dropped_keyword_audit(spark: SparkSession, root: str) -> DataFrame:
    return K.dropped_keyword_audit(K.parse_rule_replies(_rule_replies(spark, root)), read_merchants(spark, root))


def rule_replies_propose_vs_review(spark: SparkSession, root: str) -> DataFrame:
    return K.review_changes(materialize(K.parse_rule_replies(_rule_replies(spark, root)), "parsed-replies"))


def rule_proposal_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The requests that ask the model for rules over all merchant names."""
    return M.proposal_prompts(read_merchants(spark, root), column="original_name")


def rule_review_prompts(spark: SparkSession, root: str) -> DataFrame:
    """The requests that ask the model to correct its recorded proposals."""
    return M.review_prompts(_rule_replies(spark, root))


def rule_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """What the rebuilt rules would change; where no review parses the old rules stay in force."""
    old = _rules(spark, root)
    merchants = read_merchants(spark, root)
    replies = _rule_replies(spark, root)
    parsed = materialize(K.parse_rule_replies(replies), "parsed-replies")
    new = materialize(K.build_rules(replies, merchants, _pins(spark, root), parsed=parsed), "new-rules")
    return N.rule_change_impact(old, old if new.isEmpty() else new, merchants, read_facts(spark, root))


def build_keyword_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the rules; write the rule file and the audit only when a review reply parses."""
    replies = _rule_replies(spark, root)
    merchants = read_merchants(spark, root)
    parsed = materialize(K.parse_rule_replies(replies), "parsed-replies")
    rules = K.build_rules(replies, merchants, _pins(spark, root), parsed=parsed)
    if parsed.where((F.col("stage") == "review") & F.col("ok")).limit(1).count() == 0:
        return rules.limit(0)
    # The rule set feeds the file and the result: compute it once.
    rules = materialize(rules, "built-rules")
    out = fresh_dir(spark, "rules")
    RF.write_rule_file(RF.rules_to_json(rules), f"{out}/rules.json")
    K.dropped_keyword_audit(parsed, merchants).write.mode("overwrite").parquet(f"{out}/dropped_keywords")
    return rules


def export_rules_json(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "rules")
    RF.write_rule_file(RF.rules_to_json(_rules(spark, root)), f"{out}/rules.json")
    return spark.read.text(f"{out}/rules.json", wholetext=True).select(
        F.col("value").alias("rules_json")
    )


def read_rule_file(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "rules")
    RF.write_rule_file(RF.rules_to_json(_rules(spark, root)), f"{out}/rules.json")
    return RF.read_rule_file(spark, f"{out}/rules.json")


# Bill files ----------------------------------------------------------------------



def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bill_exports")


def parse_bill_exports(spark: SparkSession, root: str) -> DataFrame:
    return B.split_records(_exports(spark, root))


def convert_bill_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Write one CSV file per workbook, the preamble included, and the names of
    unreadable workbooks beside them; return the records behind the preambles."""
    unpacked = materialize(V.unpack_workbooks(read_table(spark, root, "bill_workbooks")), "workbook-parts")
    out = fresh_dir(spark, "converted-bills")
    unpacked.where("parts IS NULL").select("file_name").write.parquet(f"{out}/unreadable")
    records = materialize(V.sheet_records(unpacked), "sheet-records")
    B.write_lines(B.record_lines(records), f"{out}/csv")
    return V.bill_rows(records)


def latest_bill_export(spark: SparkSession, root: str) -> DataFrame:
    return B.latest_export(_exports(spark, root)).select("file_name", "exported_at")


def mask_bill_exports(spark: SparkSession, root: str) -> DataFrame:
    """Mask every export and write one CSV per file (preamble unchanged);
    return the masked records, staged once so file and result agree."""
    files = _exports(spark, root)
    out = fresh_dir(spark, "masked-bills")
    B.write_lines(B.masked_file_lines(files), out, colocated=True)
    return P.mask_order_ids(B.split_records(files))


def ingest_latest_export(spark: SparkSession, root: str) -> DataFrame:
    """Load the latest export into a store seeded from the stored tables, then
    write and return the spending report over the loaded tables."""
    files = _exports(spark, root)
    latest = files.join(B.latest_export(files).select("file_name"), "file_name", "left_semi")
    out = fresh_dir(spark, "launcher")
    store = StarStore(spark, f"{out}/star")
    T.ingest(
        B.split_records(latest),
        store,
        _rules(spark, root),
        _replies(spark, root),
        initial=_initial_star(spark, root),
        rejects_path=f"{out}/rejects",
        stats_path=f"{out}/load_stats",
    )
    star = store.read()
    report = R.report_dataset(star.facts, star.categories)
    report.coalesce(1).write.mode("overwrite").json(f"{out}/report")
    return spark.read.schema(report.schema).json(f"{out}/report")


def rebuild_rules_with_model(spark: SparkSession, root: str, model, guidance: str, batch_size: int = 200) -> DataFrame:
    """Ask ``model`` for proposals and reviews over the merchant names, then
    rebuild the rule set from the replies (pins from ``keyword_pins``)."""
    merchants = read_merchants(spark, root)
    replies = M.ask_for_rules(merchants, model, guidance, batch_size)
    return K.build_rules(replies, merchants, _pins(spark, root))
