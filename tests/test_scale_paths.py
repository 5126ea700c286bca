"""The skew- and size-safe forms of operators give the same rows as the simple forms."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerspark.operators.cleaning import checked_records
from ledgerspark.operators.keys import number_positions, number_rows
from ledgerspark.operators.matching import first_match
from ledgerspark.operators.ordering import carry_forward, carry_within_blocks
from ledgerspark.plans import jobs
from tests.conftest import data_dir


def test_blockwise_carry_equals_window(spark):
    rnd = random.Random(7)
    rows = []
    for f in ["a", "b", "c"]:
        for pos in rnd.sample(range(1, 400), 150):
            rows.append((f, pos, rnd.choice([None, None, 0, 1])))
    df = spark.createDataFrame(rows, "k string, pos long, v int")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = sorted(map(tuple, df.withColumn("out", F.last("v", ignorenulls=True).over(w)).collect()))
    for block in [1, 7, 50, 1000]:
        got = sorted(map(tuple, carry_forward(df, "k", "pos", "v", "out", block_size=block).collect()))
        assert got == want


def test_range_numbering_equals_window(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(100000), 3000)
    df = spark.createDataFrame([(f"f{k % 13}", k) for k in keys], "file string, rec long")
    small = number_rows(df, ["file", "rec"], "id", 100)
    large = number_rows(df, ["file", "rec"], "id", 100, small_rows=10, ranges=9)
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    ids = sorted(r.id for r in large.collect())
    assert ids == list(range(101, 101 + len(keys)))


def test_substring_matching_equals_broadcast_matching(spark):
    root = data_dir("odd")
    names = jobs._records(spark, root).select("counterparty")
    rules = jobs._rules(spark, root).unionByName(
        spark.createDataFrame([(11, "其他", "综合", 0, 1, "")], jobs._rules(spark, root).schema)
    )
    order, payload = ["cat_rank", "kw_rank"], ["main_cat", "sub_cat"]
    a = first_match(names, "counterparty", rules, "keyword", order, payload)
    b = first_match(names, "counterparty", rules, "keyword", order, payload, broadcast_max=0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rules_no_empty = jobs._rules(spark, root)
    c = first_match(names, "counterparty", rules_no_empty, "keyword", order, payload)
    d = first_match(names, "counterparty", rules_no_empty, "keyword", order, payload, broadcast_max=0)
    assert sorted(map(tuple, c.collect())) == sorted(map(tuple, d.collect()))


def test_records_are_dealt_by_block_before_copies_are_removed(spark):
    plan = checked_records(jobs._records(spark, data_dir("sf0.001")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression [source_file")


def test_positions_are_numbered_across_blocks(spark):
    rows = [("b", 5), ("a", 250_000), ("a", 19), ("a", 100_000), ("b", 99_999), ("a", 99_999)]
    df = spark.createDataFrame(rows, "source_file string, record_no long")
    assert {tuple(r)[:2]: r.id for r in number_positions(df, "id", 7).collect()} == {key: 8 + i for i, key in enumerate(sorted(rows))}


def test_carried_directions_need_one_exchange_of_the_records(spark):
    dealt = jobs._records(spark, data_dir("sf0.001")).selectExpr("source_file", "record_no", "floor(record_no / 100000) AS _block", "1 AS v")
    plan = carry_within_blocks(dealt.repartition("source_file", "_block"), "source_file", "record_no", "v")
    assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_few_positions_are_numbered_like_many(spark):
    rows = [("b", 250_000), ("a", 7), ("b", 3), ("a", 100_001), ("c", 1)]
    df = spark.createDataFrame(rows, "source_file string, record_no long")
    many, few = ({tuple(r) for r in number_positions(df, "id", 7, few=flag).collect()} for flag in (False, True))
    assert few == many
