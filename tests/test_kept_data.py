"""Odd input that must neither be lost nor leak; all of it is made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerspark.functions.parsing import trade_time_from_text
from ledgerspark.operators.rules import parse_rule_replies

ORDER_ID = "1234567890123456789012345678"


def test_a_trade_time_has_nothing_behind_it(spark):
    times = ["2026-04-11 12:00:00", "2026-04-11 12:00:00\n", "2026-04-11 12:00:00\r", "2026-04-11 12:00:00 "]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select(trade_time_from_text("t").alias("t")).collect()
    assert [r["t"] is not None for r in rows] == [True, False, False, False]


def test_a_rule_reply_is_one_object(spark):
    replies = ['{"a":1}', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":1} as asked', '{"a":', "[1]", "", '{"a":[1,{"b":2}]}']
    frame = spark.createDataFrame([(i, 0, "review", r) for i, r in enumerate(replies)], "reply_id long, batch_id long, stage string, reply string")
    assert [r["ok"] for r in parse_rule_replies(frame).orderBy("reply_id").collect()] == [True] + [False] * 7 + [True]
