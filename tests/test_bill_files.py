"""Whole bill files: splitting against Python's csv module, and writing back."""

from __future__ import annotations

import csv
import io

from ledgerspark.operators import cleaning as P
from ledgerspark.plans import jobs
from tests.conftest import data_dir

# The file text below is made up for the test.
PREAMBLE = "".join(f"说明{i}\r\n" for i in range(17)) + "交易时间,交易类型,交易对方,商品,收/支,金额(元),支付方式,当前状态,交易单号,商户单号,备注\r\n"
BODY = PREAMBLE + (
    '2026-04-11 12:00:00,商户消费,"甲,乙商店","多行\r\n商品 ""加急""",支出,"1,234.50",零钱,支付成功,0000000000000000000000000001,/,/\r\n'
    "\r\n"
    "2026-04-11 13:00:00,转账,丙,/,收入\n"
    '2026-04-11 13:30:00,商户消费,戊"号,/,支出,2.00,零钱,支付成功,0000000000000000000000000003,/,/\n'
    "2026-04-11 14:00:00,商户消费,丁,,支出,3.00,零钱,支付成功,0000000000000000000000000002,/,,extra\n"
)


def python_csv(name, body):
    out = []
    for i, r in enumerate(csv.reader(io.StringIO(body, newline="")), start=1):
        if i > 18:
            out.append((name, i, *((r + [None] * 11)[:11] if r else [None] * 11)))
    return out


def test_parse_exports_matches_python_csv(spark):
    for folder in ["sf0.001", "odd"]:
        root = data_dir(folder)
        got = sorted(map(tuple, jobs.parse_bill_exports(spark, root).collect()), key=str)
        want = []
        for r in jobs._exports(spark, root).collect():
            want += python_csv(r.file_name, r.body)
        assert got == sorted(want, key=str)


def test_mask_exports_round_trip_on_tables(spark):
    root = data_dir("odd")
    masked = sorted(map(tuple, P.mask_order_ids(jobs.parse_bill_exports(spark, root)).collect()), key=str)
    assert sorted(map(tuple, jobs.mask_bill_exports(spark, root).collect()), key=str) == masked
    clear = {r.order_id for r in jobs.parse_bill_exports(spark, root).collect() if r.order_id}
    assert not clear & {r.order_id for r in jobs.mask_bill_exports(spark, root).collect()}
