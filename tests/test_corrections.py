"""Refunds, changed facts, repaired tables and learned categories against plain versions and hand-written rows.

All names and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from ledgerspark.operators.learned import learn_categories
from ledgerspark.operators.quality import star_constraint_violations
from ledgerspark.operators.refunds import match_refunds
from ledgerspark.operators.repairs import repair_star, update_changed_facts
from ledgerspark.plans import jobs
from ledgerspark.schemas import CATEGORY_SCHEMA, FACT_SCHEMA, MERCHANT_SCHEMA
from tests.conftest import data_dir

START = dt.datetime(2026, 1, 1)


def fact(trans_id, hour=0, kind="商户消费", amount="1.00", direction=1, peer_id=1, category_id=None, key=None, status="ok"):
    time = START + dt.timedelta(hours=hour)
    return (trans_id, time, kind, Decimal(amount), direction, "p", status, key or f"{trans_id:032x}", peer_id, category_id, None, None)


def plain_refunds(rows):
    """One stack of open purchases for each merchant and amount."""
    open_purchases, found = defaultdict(list), {}
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        refund, stack = "退款" in (row[2] or ""), open_purchases[row[8], row[3]]
        if row[4] == 1 and not refund and row[8] is not None:
            stack.append(row[0])
        elif row[4] == 0 and refund:
            found[row[0]] = stack.pop() if stack else None
    return found


def test_refunds_pair_like_brackets(spark):
    chance = random.Random(5)
    kinds = [("商户消费", 1), ("商户消费", 1), (None, 1), ("退款", 0), ("美食-退款", 0), ("退款", 1), ("红包", 0)]
    rows = []
    for trans_id in chance.sample(range(1000), 400):
        kind, direction = chance.choice(kinds)
        rows.append(fact(trans_id, chance.randrange(120), kind, chance.choice(["1.00", "2.50"]), direction, chance.choice([1, 1, 1, 2, None])))
    got = match_refunds(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert {r.refund_id: r.purchase_id for r in got} == plain_refunds(rows)
    times = {r[0]: r[1] for r in rows}
    assert all(r.purchase_time == times.get(r.purchase_id) and r.refund_time == times[r.refund_id] for r in got)
    assert match_refunds(spark.createDataFrame([], FACT_SCHEMA)).count() == 0


def test_last_export_sets_amount_and_status(spark):
    facts = spark.createDataFrame([fact(1, key="a"), fact(2, key="a", amount="3.00"), fact(3, key="b"), fact(4, key="c")], FACT_SCHEMA)
    records = [("a", "5.00", "old", "b.csv", 1), ("a", "2.00", None, "b.csv", 10), ("a", "9.00", "x", "B.csv", 99), ("c", "1.00", "ok", "a", 1), ("z", "7.00", "x", "a", 2)]
    records = spark.createDataFrame(
        [(h, Decimal(a), s, f, n) for h, a, s, f, n in records * 2],
        "trans_hash string, amount decimal(10,2), status string, source_file string, record_no bigint",
    )
    once = update_changed_facts(facts, records)
    got = {r.trans_id: (r.amount, r.status) for r in once.collect()}
    same = (Decimal("1.00"), "ok")
    assert got == {1: (Decimal("2.00"), None), 2: (Decimal("2.00"), None), 3: same, 4: same}
    assert sorted(map(str, update_changed_facts(once, records).collect())) == sorted(map(str, once.collect()))


def test_repair_keeps_the_rules_and_a_record(spark):
    categories = spark.createDataFrame([(1, "餐饮", "综合", 1, None)], CATEGORY_SCHEMA)
    merchants = spark.createDataFrame([(1, "a", None, 1), (2, "b", None, 8), (3, "c", None, None)], MERCHANT_SCHEMA)
    rows = [fact(5, key="k", peer_id=9, category_id=1), fact(3, key="k", category_id=7), fact(4, key="K"), fact(6, peer_id=9, category_id=9), fact(7, peer_id=None)]
    fixed = repair_star(categories, merchants, spark.createDataFrame(rows, FACT_SCHEMA))
    assert {r.trans_id: (r.peer_id, r.category_id) for r in fixed.facts.collect()} == {3: (1, None), 4: (1, None), 6: (None, None), 7: (None, None)}
    assert {r.peer_id: r.category_id for r in fixed.merchants.collect()} == {1: 1, 2: None, 3: None}
    assert [(r.trans_id, r.peer_id) for r in fixed.removed.collect()] == [(5, 9)]
    assert {tuple(r) for r in fixed.cleared.collect()} == {
        ("dim_merchants", 2, "category_id", 8),
        ("fact_transactions", 3, "category_id", 7),
        ("fact_transactions", 6, "peer_id", 9),
        ("fact_transactions", 6, "category_id", 9),
    }
    counts = star_constraint_violations(categories, fixed.merchants, fixed.facts).collect()
    assert all(r.violations == 0 for r in counts if r.rule.split(":")[0] in ("pk", "unique", "fk"))
    again = repair_star(categories, fixed.merchants, fixed.facts)
    assert again.removed.count() == again.cleared.count() == 0


def test_categories_are_learned_from_other_names_only(spark):
    schema = "counterparty string, rule_cat string"

    def learned(*rows):
        return {r.counterparty: r.learned_cat for r in learn_categories(spark.createDataFrame(rows, schema)).collect()}

    # Spellings of one name never teach each other.
    assert learned(("Qux", "餐饮"), ("ＱÚX ", "餐饮"), ("zz", None)) == {"Qux": None, "ＱÚX ": None, "zz": "餐饮"}
    assert learned(("a", None), ("", None)) == {"a": None, "": None}
    assert learned() == {}


def test_learned_categories_agree_with_the_rules(spark):
    rows = jobs.learn_merchant_categories(spark, data_dir("sf0.01")).collect()
    settled = [r for r in rows if r.rule_cat is not None]
    assert len(settled) >= 300 and len({r.counterparty for r in rows}) == len(rows)
    assert sum(r.learned_cat == r.rule_cat for r in settled) >= 0.95 * len(settled)
    assert {r.learned_cat for r in rows} <= {r.rule_cat for r in settled}
