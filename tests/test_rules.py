"""Rule building against a plain-Python model, plus the worked example."""

from __future__ import annotations

import pytest

from ledgerspark.operators import rules as K
from ledgerspark.plans import jobs
from tests import bruteforce as BF
from tests.conftest import data_dir


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_build_rules_matches_model(spark, folder):
    root = data_dir(folder)
    replies = jobs._rule_replies(spark, root)
    merchants = jobs.read_merchants(spark, root)
    pins = jobs._pins(spark, root)
    got = K.build_rules(replies, merchants, pins).collect()
    want = BF.build(_dicts(replies), _dicts(merchants), _dicts(pins))
    assert {(r.main_cat, r.keyword) for r in got} == want
    assert len(got) == len({r.keyword for r in got})
    for r in got:
        assert r.cat_rank == BF.LABELS.index(r.main_cat) + 1
        assert (r.sub_cat, r.is_essential) == ("综合", 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dropped_audit_matches_model(spark, folder):
    root = data_dir(folder)
    audit = jobs.dropped_keyword_audit(spark, root).orderBy("seq").collect()
    want = BF.dropped(_dicts(jobs._rule_replies(spark, root)), _dicts(jobs.read_merchants(spark, root)))
    assert [(r.main_cat, r.keyword) for r in audit] == want[:20]
    assert all(r.total == len(want) for r in audit)
    assert [r.seq for r in audit] == list(range(1, len(audit) + 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_rule_replies_matches_python_json(spark, folder):
    root = data_dir(folder)
    for r in jobs.parse_rule_replies(spark, root).collect():
        pairs = BF.parse_object(r.body)
        assert r.ok == (pairs is not None)
        assert r.categories == ([k for k, _ in pairs] if pairs is not None else None)


def test_worked_example(spark):
    # Merchant names and model replies below are made up for the test.
    names = ["晨光面馆", "星河超市", "会员理发屋", "青松书店", "远山银行", "晨光面馆二店", "ab", "/", "云端咖啡"]
    merchants = spark.createDataFrame(
        [(i + 1, n, None, None) for i, n in enumerate(names)],
        "peer_id bigint, original_name string, refined_name string, category_id bigint",
    )
    reply = (
        '```json\n{"餐饮": {"keywords": ["晨光面馆", "星河超市"]},'
        ' "购物": {"keywords": ["晨光面馆", "ab", "/"]},'
        ' "娱乐": {"keywords": ["会员理发屋"]},'
        ' "教育": {"keywords": ["青松"]},'
        ' "饮品": {"keywords": ["云端咖啡"]}}\n```'
    )
    replies = spark.createDataFrame(
        [(1, 1, "propose", "{}"), (2, 1, "review", reply)],
        "reply_id bigint, batch_id bigint, stage string, reply string",
    )
    pins = spark.createDataFrame([], "pin_rank int, keyword string, target_cat string")
    got = {(r.main_cat, r.keyword) for r in K.build_rules(replies, merchants, pins).collect()}
    assert ("购物", "晨光面馆") in got and ("餐饮", "晨光面馆") not in got
    assert ("购物", "星河超市") in got
    assert ("其他", "会员理发屋") in got
    assert ("其他", "青松书店") in got
    assert ("其他", "远山银行") in got
    assert ("其他", "云端咖啡") in got
    assert not any(k in ("晨光面馆二店", "ab", "/", "青松") for _, k in got)
    audit = {(r.main_cat, r.keyword) for r in K.dropped_keyword_audit(K.parse_rule_replies(replies), merchants).collect()}
    assert audit == {("购物", "ab"), ("购物", "/"), ("教育", "青松")}


def test_no_parsable_review_gives_no_rules(spark):
    root = data_dir("sf0.001")
    bad = spark.createDataFrame(
        [(1, 1, "review", "以下是分类结果：{")], "reply_id bigint, batch_id bigint, stage string, reply string"
    )
    merchants = jobs.read_merchants(spark, root)
    rules = K.build_rules(bad, merchants, jobs._pins(spark, root))
    assert K.normalize_candidates(K.parse_rule_replies(bad)).count() == 0
    assert rules.count() == 0


def test_rule_file_round_trip(spark):
    root = data_dir("odd")
    rules = jobs._rules(spark, root)
    back = jobs.read_rule_file(spark, root).collect()
    want = sorted(
        (r.cat_rank, r.kw_rank, r.main_cat, r.keyword)
        for r in rules.collect()
        if r.main_cat in BF.LABELS
    )
    got_pairs = [(r.main_cat, r.keyword) for r in sorted(back, key=lambda r: (r.cat_rank, r.kw_rank))]
    assert got_pairs == [(m, k) for _, _, m, k in want]
    text = jobs.export_rules_json(spark, root).collect()[0].rules_json
    import json

    assert list(json.loads(text)) == BF.LABELS
    assert "\\u" not in text
