"""Reclassification, manual fixes, spelling variants and the report row."""

from __future__ import annotations

import pytest

from ledgerspark.operators import overrides as O
from ledgerspark.operators import quality as Q
from ledgerspark.operators import reports as R
from ledgerspark.plans import jobs
from tests import bruteforce as BF
from tests.conftest import data_dir


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reclassify_matches_model(spark, folder):
    root = data_dir(folder)
    mers, facts, cats = jobs.read_merchants(spark, root), jobs.read_facts(spark, root), jobs.read_categories(spark, root)
    rules, replies = jobs._rules(spark, root), jobs._replies(spark, root)
    new_cats, new_mers, new_facts = O.reclassify_history(mers, facts, cats, rules, replies)
    want_cats, want_m, want_f = BF.reclassify(_dicts(mers), _dicts(facts), _dicts(cats), _dicts(rules), _dicts(replies))
    assert sorted((r.category_id, r.main_cat) for r in new_cats.collect()) == sorted(
        (c["category_id"], c["main_cat"]) for c in want_cats
    )
    assert {r.peer_id: r.category_id for r in new_mers.collect()} == want_m
    assert {r.trans_id: r.category_id for r in new_facts.collect()} == want_f
    rows = jobs.reclassify_history(spark, root).collect()
    assert {(r.kind, r.id): r.category_id for r in rows} == {
        **{("merchant", k): v for k, v in want_m.items()},
        **{("fact", k): v for k, v in want_f.items()},
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merchant_overrides_match_model(spark, folder):
    root = data_dir(folder)
    mers, facts = jobs.read_merchants(spark, root), jobs.read_facts(spark, root)
    fixes = jobs.read_table(spark, root, "merchant_overrides")
    want_m, want_f = BF.override_merchants(_dicts(mers), _dicts(facts), _dicts(fixes))
    rows = jobs.override_merchant_categories(spark, root).collect()
    assert {r.id: r.category_id for r in rows if r.kind == "merchant"} == want_m
    assert {r.id: r.category_id for r in rows if r.kind == "fact"} == want_f


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_name_variants_match_model(spark, folder):
    mers = jobs.read_merchants(spark, data_dir(folder))
    got = {(r.canonical, tuple(r.peer_ids), tuple(r.names)) for r in Q.merchant_name_variants(mers).collect()}
    assert got == BF.variants(_dicts(mers))


def test_report_row_equals_its_parts(spark):
    root = data_dir("odd")
    facts, cats = jobs.read_facts(spark, root), jobs.read_categories(spark, root)
    rep = jobs.spending_report(spark, root).collect()[0]
    exp = R.expense_by_category(facts, cats).collect()
    inc = R.income_by_category(facts, cats).collect()
    days = R.daily_expense(facts).collect()
    night = R.late_night_expense(facts).collect()
    period = R.period_summary(facts).collect()[0]
    assert rep.expense_categories == [r.main_cat for r in exp] and rep.expense_totals == [r.total for r in exp]
    assert rep.income_categories == [r.main_cat for r in inc] and rep.income_totals == [r.total for r in inc]
    assert rep.days == [r.trade_date for r in days] and rep.day_totals == [r.total for r in days]
    assert rep.night_hours == [r.trade_hour for r in night] and rep.night_totals == [r.total for r in night]
    assert rep.start_date == str(period.start_date) and rep.end_date == str(period.end_date)
    assert (rep.total_income, rep.total_expense, rep.balance) == (
        f"{period.total_income:.2f}", f"{period.total_expense:.2f}", f"{period.balance:.2f}",
    )
    assert sum(rep.day_totals) == period.total_expense
