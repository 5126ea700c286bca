"""Merging merchants, rule changes, prompts and review differences on small hand-written tables.

All names, replies and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerspark.operators import merchants as N
from ledgerspark.operators import overrides as O
from ledgerspark.operators import rule_model as M
from ledgerspark.operators import rules as K
from ledgerspark.operators.cleaning import checked_records
from ledgerspark.schemas import BILL_FIELDS, FACT_SCHEMA, LABELS, MERCHANT_SCHEMA

RULES = "cat_rank int, main_cat string, sub_cat string, is_essential tinyint, kw_rank int, keyword string"


def fact(trans_id: int, peer_id: int | None, amount: str = "1.00", direction: int = 1, month: int = 1, key: str | None = None) -> tuple:
    time = dt.datetime(2026, month, 2)
    return (trans_id, time, "t", Decimal(amount), direction, "p", "s", key or f"{trans_id:032x}", peer_id, None, None, None)


@pytest.fixture(scope="module")
def merchants(spark):
    rows = [(5, "CAFÉ", "Cafe", 3), (2, "café", None, None), (7, "Cafe", "x", 1), (3, "café ", None, 9), (4, "Bank", None, None)]
    return spark.createDataFrame(rows, MERCHANT_SCHEMA)


def test_spellings_merge_into_the_lowest_id(spark, merchants):
    facts = spark.createDataFrame([fact(1, 7), fact(2, 2), fact(3, 5), fact(4, 3), fact(5, None), fact(6, 99)], FACT_SCHEMA)
    merged, moved = N.merge_variants(merchants, facts)
    counted = {tuple(r) for r in N.facts_of(merged, moved).select("peer_id", "original_name", "refined_name", "category_id", "merged", "facts").collect()}
    assert counted == {(2, "café", "Cafe", 3, 3, 3), (3, "café ", None, 9, 1, 1), (4, "Bank", None, None, 1, 0)}
    assert {r.trans_id: r.peer_id for r in moved.collect()} == {1: 2, 2: 2, 3: 2, 4: 3, 5: None, 6: 99}
    again, same = N.merge_variants(merged, moved)
    assert {tuple(r) for r in again.drop("merged").collect()} == {tuple(r) for r in merged.drop("merged").collect()}
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, moved.collect()))


def test_rule_changes_count_merchants_and_spending(spark, merchants):
    old = spark.createDataFrame([(1, "餐饮", "综合", 1, 1, "caf"), (9, "还款", "综合", 1, 1, "Bank")], RULES)
    new = spark.createDataFrame([(2, "交通", "综合", 1, 1, "café"), (9, "还款", "综合", 1, 1, "Bank")], RULES)
    facts = spark.createDataFrame([fact(1, 2, "2.50"), fact(2, 3, "4.00", 0), fact(3, 4, "1.00"), fact(4, 5), fact(5, None)], FACT_SCHEMA)
    got = {tuple(r) for r in N.rule_change_impact(old, new, merchants, facts).collect()}
    assert got == {("餐饮", "交通", 2, 2, Decimal("2.50")), ("还款", "还款", 1, 1, Decimal("1.00")), (None, None, 2, 1, Decimal("1.00"))}


def test_prompts_hold_each_name_once_whatever_the_order(spark):
    names = [f"店{k}" for k in range(45)]
    frames = [spark.createDataFrame([(n,) for n in order], "name string") for order in (names + names[:9], names[::-1])]
    first, second = (sorted(map(tuple, M.proposal_prompts(f, 20).collect())) for f in frames)
    assert first == second
    assert [len(n) for _, n, _ in first] == [20, 20, 5]
    assert sorted(n for _, batch, _ in first for n in batch) == sorted(names)
    for _, batch, prompt in first:
        assert prompt.endswith("\n" + "\n".join(batch))
        assert all(label in prompt for label in LABELS)


def reply(**categories: object) -> str:
    return json.dumps({k: {"keywords": v} for k, v in categories.items()}, ensure_ascii=False)


def test_reviews_are_compared_with_their_proposals(spark):
    rows = [
        (1, 1, "propose", reply(餐饮=["a ", "b", 3], 外星=["z"])),
        (2, 1, "review", "```json\n" + reply(餐饮=["a"], 交通=["b"]) + "\n```"),
        (3, 2, "propose", reply(餐饮=["a"])),
        (4, 2, "review", reply(餐饮=["a"]) + "]"),
        (5, 3, "other", reply(餐饮=["a"])),
    ]
    parsed = K.parse_rule_replies(spark.createDataFrame(rows, M.REPLY_SCHEMA))
    assert {r.reply_id for r in parsed.where("ok").collect()} == {1, 2, 3, 5}
    got = {tuple(r) for r in K.review_changes(parsed).collect()}
    assert got == {(1, "餐饮", "b", "removed"), (1, "交通", "b", "added"), (2, None, None, "not_compared")}


def test_review_prompts_hold_the_whole_proposal(spark):
    rows = [(1, 1, "propose", '```\n{"cut": \n```'), (2, 1, "review", "{}")]
    (got,) = M.review_prompts(spark.createDataFrame(rows, M.REPLY_SCHEMA)).collect()
    assert (got.reply_id, got.proposal) == (1, '{"cut": \n')
    assert got.proposal in got.prompt


def test_a_fix_without_a_category_clears_it(spark, merchants):
    fixes = spark.createDataFrame([(1, "cafe", 7, 4), (2, "CAFE", 7, None)], "fix_no long, original_name string, peer_id long, category_id long")
    facts = spark.createDataFrame([fact(1, 7)], FACT_SCHEMA).selectExpr("* except (category_id)", "8L as category_id")
    fixed, moved = O.override_merchant_categories(merchants, facts, fixes)
    assert {r.peer_id: r.category_id for r in fixed.collect()} == {2: None, 5: None, 7: None, 3: 9, 4: None}
    assert moved.first().category_id is None


def bill(no: int, order: str, time: str = "2026-03-01 10:00:00", direction: str = "支出", note: str = "/", file: str = "b.csv") -> tuple:
    return (file, no, time, "t", "Shop", "/", direction, "1.00", "p", "s", order, "/", note)


def test_directions_are_carried_only_between_filled_records(spark):
    schema = "source_file string, record_no long, " + ", ".join(f"{f} string" for f in BILL_FIELDS)
    rows = [bill(19, "1", direction="/"), bill(20, "2", direction="收入"), bill(21, "", time="", direction="支出"), bill(22, "3", direction="?")]
    found = checked_records(spark.createDataFrame(rows, schema), carry=True).orderBy("record_no").collect()
    assert [(r.reason, r._direction) for r in found] == [("bad_direction", None), (None, 0), ("blank", 0), (None, 0)]
