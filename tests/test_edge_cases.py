"""Small hand-built inputs for the documented edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import classify as C
from ledgerspark.operators import cleaning as P
from ledgerspark.operators import overrides as O
from ledgerspark.operators import reports as R
from ledgerspark.schemas import BILL_RECORD_SCHEMA, CATEGORY_SCHEMA, FACT_SCHEMA, MERCHANT_SCHEMA

# All names, order ids and amounts below are made up for the tests.


def bill(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {
            "source_file": "a.csv", "record_no": 19 + i, "trade_time": "2026-04-11 12:00:00",
            "trade_type": "商户消费", "counterparty": "测试商户", "product": "测试商品",
            "direction_text": "支出", "amount_text": "10.00", "payment_method": "零钱",
            "status": "支付成功", "order_id": f"{i:028d}", "merchant_order_id": "/", "note": "/",
        }
        base.update(r)
        full.append(tuple(base[f.name] for f in BILL_RECORD_SCHEMA.fields))
    return spark.createDataFrame(full, BILL_RECORD_SCHEMA)


def test_hash_values(spark):
    df = bill(spark, [{"order_id": "4200000000000000000000000001"}, {"order_id": ""}, {"order_id": None}])
    got = [r.order_id for r in P.mask_order_ids(df).orderBy("record_no").collect()]
    assert got == [
        "030bd52332a6a456e1719f548e5252cf",
        "e3b0c44298fc1c149afbf4c8996fb924",
        "e3b0c44298fc1c149afbf4c8996fb924",
    ]


def test_quoted_comma_amount_is_parsed_and_status_untouched(spark):
    df = bill(spark, [{"amount_text": "1,234.50", "status": "支付成功"}])
    row = P.clean_bill_records(df).collect()[0]
    assert row.amount == Decimal("1234.50") and row.status == "支付成功"
    assert len(row.trans_hash) == 32


def test_amounts(spark):
    texts = ["1,234.50", "1.005", "¥10.00", "100000000", "", None, " 7.5 ", "1e3", "+5", "-2.345"]
    df = bill(spark, [{"amount_text": t} for t in texts])
    got = [r.amount for r in P.parse_bill_amounts(df).orderBy("record_no").collect()]
    assert got == [
        Decimal("1234.50"), Decimal("1.01"), None, None, None, None, Decimal("7.50"), None, None, Decimal("-2.35"),
    ]


def test_directions_reject_and_carry(spark):
    df = bill(spark, [{"direction_text": t} for t in ["/", "支出", "/", "收入", "/", " 支出"]])
    enc = [r.direction for r in P.encode_directions(df).orderBy("record_no").collect()]
    assert enc == [None, 1, None, 0, None, None]
    car = [r.direction for r in P.carry_directions(df).orderBy("record_no").collect()]
    assert car == [None, 1, 1, 0, 0, 0]


def test_carry_is_per_file_and_by_record_order(spark):
    rows = [
        {"source_file": "b.csv", "record_no": 25, "direction_text": "/"},
        {"source_file": "b.csv", "record_no": 21, "direction_text": "收入"},
        {"source_file": "a.csv", "record_no": 30, "direction_text": "/"},
    ]
    got = {(r.source_file, r.record_no): r.direction for r in P.carry_directions(bill(spark, rows)).collect()}
    assert got == {("b.csv", 25): 0, ("b.csv", 21): 0, ("a.csv", 30): None}


def test_reject_reasons_in_order(spark):
    rows = [
        {"note": None},
        {"trade_time": "2026/04/11 12:00:00"},
        {"trade_time": "2026-13-01 12:00:00"},
        {"trade_time": "2026"},
        {"amount_text": "¥1"},
        {"direction_text": "/"},
        {"order_id": ""},
        {"trade_time": ""},
        {"trade_time": "   "},
    ]
    got = [(r.record_no, r.reason) for r in P.rejected_bill_records(bill(spark, rows)).orderBy("record_no").collect()]
    assert got == [
        (19, "short"), (20, "bad_time"), (21, "bad_time"), (22, "bad_time"), (23, "bad_amount"),
        (24, "bad_direction"), (25, "empty_order_id"), (27, "bad_time"),
    ]


def test_rules_first_category_case_sensitive(spark):
    rules = spark.createDataFrame(
        [(1, "购物", "综合", 0, 1, "widget"), (2, "娱乐", "综合", 0, 1, "red"), (3, "教育", "综合", 1, 1, "食堂"),
         (5, "教育", "综合", 1, 2, "学苑"), (1, "餐饮", "综合", 1, 2, "食堂")],
        "cat_rank int, main_cat string, sub_cat string, is_essential tinyint, kw_rank int, keyword string",
    )
    df = bill(spark, [{"counterparty": n} for n in ["red widget", "Red rod", "青枫学苑第一食堂"]])
    got = {r.counterparty: r.main_cat for r in C.classify_by_rules(df, rules).collect()}
    assert got == {"red widget": "购物", "Red rod": None, "青枫学苑第一食堂": "餐饮"}


def test_literal_special_characters_and_empty_keyword(spark):
    rules = spark.createDataFrame(
        [(1, "购物", "综合", 0, 1, "_shop"), (2, "娱乐", "综合", 0, 1, "*优选"), (3, "教育", "综合", 0, 1, "(学苑店)"),
         (9, "其他", "综合", 0, 1, "")],
        "cat_rank int, main_cat string, sub_cat string, is_essential tinyint, kw_rank int, keyword string",
    )
    names = ["my_shop", "myXshop", "*优选超市", "星河便利店(学苑店)", "无"]
    got = {r.counterparty: r.main_cat for r in C.classify_by_rules(bill(spark, [{"counterparty": n} for n in names]), rules).collect()}
    assert got == {"my_shop": "购物", "myXshop": "其他", "*优选超市": "娱乐", "星河便利店(学苑店)": "教育", "无": "其他"}


def test_sanitize_labels(spark):
    replies = ['"餐饮"', "交通。因为…", "分类：餐饮", "美食", None, "  教育  \n", '" 餐饮"', "Food", "", "　住宿\t", "购物,无法"]
    df = spark.createDataFrame([(str(i), r) for i, r in enumerate(replies)], "counterparty string, reply string")
    got = [r.label for r in C.sanitize_model_labels(df).orderBy(F.col("counterparty").cast("int")).collect()]
    assert got == ["餐饮", "交通", "其他", "其他", None, "教育", "其他", "其他", "其他", "住宿", "购物"]


def test_model_is_asked_once_per_distinct_unmatched_name(spark):
    calls = spark.sparkContext.accumulator(0)

    def model(prompt: str) -> str:
        calls.add(1)
        if "坏" in prompt:
            raise RuntimeError("made-up failure")
        return "交通"

    rules = spark.createDataFrame([(1, "餐饮", "综合", 1, 1, "面馆")], "cat_rank int, main_cat string, sub_cat string, is_essential tinyint, kw_rank int, keyword string")
    names = ["晨光面馆", "远方", "远方", "远方", "坏商户"]
    got = C.classify_merchants(bill(spark, [{"counterparty": n} for n in names]), rules, model)
    result = {r.counterparty: (r.main_cat, r.source) for r in got.collect()}
    assert result == {"晨光面馆": ("餐饮", "rule"), "远方": ("交通", "model"), "坏商户": (None, None)}
    got.collect()
    assert calls.value == 2


def _star(spark):
    cats = spark.createDataFrame(
        [(1, "餐饮", "综合", 1, None), (2, "交通", "综合", 1, None), (3, "娱乐", "综合", 0, None), (4, "教育", "综合", 1, None)],
        CATEGORY_SCHEMA,
    )
    mers = spark.createDataFrame([(i, f"商户{i}", None, None) for i in range(1, 5)], MERCHANT_SCHEMA)
    rows = [
        (1, dt.datetime(2026, 4, 11, 12, 25, 28), Decimal("10.00"), 1, 4),
        (2, dt.datetime(2026, 4, 11, 12, 17, 49), Decimal("1.45"), 2, 2),
        (3, dt.datetime(2026, 4, 10, 20, 7, 9), Decimal("1.45"), 3, 3),
        (4, dt.datetime(2026, 4, 10, 17, 24, 4), Decimal("14.80"), 4, 4),
    ]
    facts = spark.createDataFrame(
        [(i, t, "商户消费", a, 1, "零钱", "支付成功", f"h{i}", p, c, None, None) for i, t, a, p, c in rows], FACT_SCHEMA
    )
    return cats, mers, facts


def test_seed_reports(spark):
    cats, mers, facts = _star(spark)
    summary = {r.main_cat: (r.total_amount, r.transaction_count) for r in R.category_summary(facts, cats).collect()}
    assert summary == {"教育": (Decimal("24.80"), 2), "交通": (Decimal("1.45"), 1), "娱乐": (Decimal("1.45"), 1)}
    overrides = spark.createDataFrame([(1, "商户3", 3, 2)], "fix_no bigint, original_name string, peer_id bigint, category_id bigint")
    _, fixed = O.override_merchant_categories(mers, facts, overrides)
    summary = {r.main_cat: (r.total_amount, r.transaction_count) for r in R.category_summary(fixed, cats).collect()}
    assert summary == {"教育": (Decimal("24.80"), 2), "交通": (Decimal("2.90"), 2)}
    days = [(str(r.trade_date), r.total) for r in R.daily_expense(facts).collect()]
    assert days == [("2026-04-10", Decimal("16.25")), ("2026-04-11", Decimal("11.45"))]
    assert R.late_night_expense(facts).count() == 0
    assert R.income_by_category(facts, cats).count() == 0
    p = R.period_summary(facts).collect()[0]
    assert (str(p.start_date), str(p.end_date), p.total_income, p.total_expense, p.balance) == (
        "2026-04-10", "2026-04-11", Decimal("0.00"), Decimal("27.70"), Decimal("-27.70"),
    )
    rep = R.report_dataset(facts, cats).collect()[0]
    assert (rep.total_income, rep.total_expense, rep.balance) == ("0.00", "27.70", "-27.70")
    assert rep.expense_categories == ["教育", "交通", "娱乐"] or rep.expense_categories == ["教育", "娱乐", "交通"]
    assert rep.expense_categories[0] == "教育" and rep.income_categories == [] and rep.night_hours == []


def test_night_hours_and_uncategorized(spark):
    cats, mers, facts = _star(spark)
    times = ["21:59:59", "22:00:00", "03:59:59", "04:00:00"]
    night = spark.createDataFrame(
        [(10 + i, dt.datetime.strptime(f"2026-04-09 {t}", "%Y-%m-%d %H:%M:%S"), "x", Decimal("1.00"), 1, "零钱", "s", f"n{i}", None, None, None, None)
         for i, t in enumerate(times)],
        FACT_SCHEMA,
    )
    hours = [r.trade_hour for r in R.late_night_expense(night).collect()]
    assert hours == [3, 22]
    total = R.period_summary(facts.unionByName(night)).collect()[0].total_expense
    cat_total = sum(r.total for r in R.expense_by_category(facts.unionByName(night), cats).collect())
    unc = sum(r.total for r in R.uncategorized_spending(facts.unionByName(night), cats, mers).collect())
    assert cat_total + unc == total


def test_unknown_override_name_clears_category(spark):
    cats, _, facts = _star(spark)
    fixes = spark.createDataFrame([(1, 1, "交通"), (2, 1, "不存在"), (3, 2, "娱乐"), (4, 99, "餐饮")], "fix_no bigint, trans_id bigint, main_cat string")
    got = {r.trans_id: r.category_id for r in O.override_fact_categories(facts, cats, fixes).collect()}
    assert got == {1: None, 2: 3, 3: 3, 4: 4}
