"""Masking, blank removal, typing and validation of raw bill records.

Every operator here is a narrow projection or filter except the removal of
records read twice, which is one aggregation per block of a file's records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import (
    amount_from_text,
    direction_from_text,
    order_hash,
    trade_time_from_text,
)
from ledgerspark.operators.ordering import (
    BLOCK_SIZE,
    block_of,
    carried_values,
    carry_forward,
    carry_into_blocks,
    carry_within_blocks,
)
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.schemas import BILL_FIELDS
from ledgerspark.session import materialize

RECORD_KEY = ["source_file", "record_no"]

# Cleaning checks in the order they are reported.
REJECT_REASONS = ["short", "bad_time", "bad_amount", "bad_direction", "empty_order_id"]


def mask_order_ids(records: DataFrame, column: str = "order_id") -> DataFrame:
    """Replace the clear order id by its hash; every other column is untouched."""
    return records.withColumn(column, order_hash(column))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (source_file, record_no).

    Rows with equal keys are whole copies, so a plain ``distinct()`` keeps one
    row per key; it plans as a hash aggregation keyed by all columns (with a
    map-side combine), where a key-only dedupe would need a sort-based
    aggregation to carry the other string columns.
    """
    return records.distinct()


def is_blank(records_trade_time: Column) -> Column:
    return records_trade_time.isNull() | (records_trade_time == F.lit(""))


def drop_blank_records(records: DataFrame) -> DataFrame:
    """Remove records whose trade time is NULL or ''; a time of spaces stays."""
    return records.where(~is_blank(F.col("trade_time")))


def parse_bill_amounts(records: DataFrame) -> DataFrame:
    """Amount text of each distinct record as decimal(10,2), NULL if unparsable."""
    narrow = distinct_records(records.select(*RECORD_KEY, "amount_text"))
    return narrow.withColumn("amount", amount_from_text("amount_text"))


def encode_directions(records: DataFrame) -> DataFrame:
    """Direction of each distinct non-blank record: 1 expense, 0 income, else NULL."""
    narrow = records.select(*RECORD_KEY, "trade_time", "direction_text")
    return distinct_records(drop_blank_records(narrow)).select(
        *RECORD_KEY, "direction_text", direction_from_text("direction_text").alias("direction")
    )


def carry_directions(records: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Lenient direction: an unknown text inherits the nearest earlier known one of its file.

    A running last-known value per file in record order, computed block-wise
    so one very large file does not land in a single task.
    """
    encoded = encode_directions(records)
    carried = carry_forward(
        encoded, "source_file", "record_no", "direction", "_carried", block_size=block_size
    )
    return carried.select(
        *RECORD_KEY, "direction_text", F.col("_carried").cast("tinyint").alias("direction")
    )


def checked_records(records: DataFrame, dedupe: bool = True, carry: bool = False) -> DataFrame:
    """Every distinct record with its typed values and ``reason``: 'blank' for
    blank records, the first failing check for rejected ones, NULL when valid.
    Staging this once lets the clean rows, the quarantine and the per-file
    counts share one pass over the batch.

    With ``dedupe`` records read twice are kept once; a stream leaves that to
    its stateful step instead, since an unbounded dedupe would keep every key.
    With ``carry`` an unknown direction text inherits the direction of the
    nearest earlier known one of its file, and rejects a record only where
    there is none.
    """
    short = F.lit(False)
    for f in BILL_FIELDS:
        short = short | F.col(f).isNull()
    # Typed values are narrower than their texts, and long notes and products stay in the scan.
    time, amount = trade_time_from_text("trade_time"), amount_from_text("amount_text")
    typed = records.select(
        *RECORD_KEY,
        "trade_type",
        "counterparty",
        "payment_method",
        "status",
        time.alias("_time"),
        amount.alias("_amount"),
        direction_from_text("direction_text").alias("_direction"),
        F.when(is_blank(F.col("trade_time")), F.lit("blank"))
        .when(short, F.lit("short"))
        .when(time.isNull(), F.lit("bad_time"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .alias("_early"),
        F.when(F.col("order_id") == "", F.lit("empty_order_id")).alias("_late"),
        # As bytes the hash takes half the room in a shuffle.
        F.unhex(order_hash("order_id", null_as_empty=False)).alias("_masked"),
    )
    if dedupe:
        # Dealt by file and block first: a task keeps the records of its blocks, not those of its whole
        # input, neighbours compress well, and carried directions need no other order.
        dealt = typed.withColumn("_block", block_of("record_no")).repartition("source_file", "_block")
        typed = distinct_records(dealt)
    if carry:
        # Blank records take no part; what is carried from block to block is read from the staged rows.
        known = typed.withColumn("_known", F.when(F.coalesce("_early", F.lit("")) != "blank", F.col("_direction")))
        local = materialize(carry_within_blocks(known, "source_file", "record_no", "_known"), "typed")
        carried = broadcast_if_small(materialize(carried_values(local, "source_file", "record_no"), "carried"))
        typed = carry_into_blocks(local, carried, "source_file", "_carried").withColumn("_direction", F.col("_carried").cast("tinyint"))
    reason = F.coalesce("_early", F.when(F.col("_direction").isNull(), F.lit("bad_direction")), "_late")
    values = ["trade_type", "counterparty", "payment_method", "status", "_time", "_amount", "_direction"]
    return typed.select(*RECORD_KEY, *values, reason.alias("reason"), F.lower(F.hex("_masked")).alias("_masked"))


def clean_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        *RECORD_KEY,
        F.col("_time").alias("trade_time"),
        "trade_type",
        "counterparty",
        F.col("_amount").alias("amount"),
        F.col("_direction").alias("direction"),
        "payment_method",
        "status",
        F.col("_masked").alias("trans_hash"),
    )


def rejected_from_checked(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull() & (F.col("reason") != "blank")).select(
        *RECORD_KEY, "reason", F.col("_masked").alias("order_hash")
    )


def clean_bill_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed transaction rows of the records that pass every check.

    The order id leaves this operator only as ``trans_hash``.
    """
    return clean_from_checked(checked_records(records, dedupe))


def rejected_bill_records(records: DataFrame) -> DataFrame:
    """Non-blank records that fail cleaning, with the reason and the masked order id."""
    return rejected_from_checked(checked_records(records))



# Equivalent SQL (DuckDB) over a ``bill_records`` view, stating what the
# operators above return; the tests compare both.

_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_AMOUNT = (
    "CASE WHEN regexp_matches(replace(amount_text, ',', ''), "
    f"'^{_WS}*-?[0-9]+(\\.[0-9]+)?{_WS}*$') THEN TRY_CAST(regexp_replace(replace(amount_text, ',', ''), "
    f"'^{_WS}+|{_WS}+$', '', 'g') AS DECIMAL(10,2)) END"
)
_TIME = (
    "CASE WHEN regexp_matches(trade_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    "THEN try_strptime(trade_time, '%Y-%m-%d %H:%M:%S') END"
)
_DIRECTION = "CAST(CASE WHEN direction_text = '支出' THEN 1 WHEN direction_text = '收入' THEN 0 END AS TINYINT)"
_HASH = "substr(sha256(coalesce(order_id, '')), 1, 32)"
_DISTINCT = "SELECT DISTINCT * FROM bill_records"
_NON_BLANK = f"SELECT * FROM ({_DISTINCT}) WHERE trade_time IS NOT NULL AND trade_time <> ''"
_SHORT = " OR ".join(
    f"{f} IS NULL"
    for f in [
        "trade_time", "trade_type", "counterparty", "product", "direction_text", "amount_text",
        "payment_method", "status", "order_id", "merchant_order_id", "note",
    ]
)
_CHECKED = f"""
SELECT *, CASE WHEN {_SHORT} THEN 'short'
               WHEN t IS NULL THEN 'bad_time'
               WHEN a IS NULL THEN 'bad_amount'
               WHEN d IS NULL THEN 'bad_direction'
               WHEN order_id = '' THEN 'empty_order_id' END AS reason
FROM (SELECT *, {_TIME} AS t, {_AMOUNT} AS a, {_DIRECTION} AS d FROM ({_NON_BLANK}))
"""

MASK_ORDER_IDS_SQL = f"""
SELECT source_file, record_no, trade_time, trade_type, counterparty, product, direction_text,
       amount_text, payment_method, status, {_HASH} AS order_id, merchant_order_id, note
FROM bill_records
"""

DROP_BLANK_RECORDS_SQL = "SELECT * FROM bill_records WHERE trade_time IS NOT NULL AND trade_time <> ''"

PARSE_BILL_AMOUNTS_SQL = f"SELECT source_file, record_no, amount_text, {_AMOUNT} AS amount FROM ({_DISTINCT})"

ENCODE_DIRECTIONS_SQL = f"SELECT source_file, record_no, direction_text, {_DIRECTION} AS direction FROM ({_NON_BLANK})"

CARRY_DIRECTIONS_SQL = f"""
SELECT source_file, record_no, direction_text,
       CAST(last_value({_DIRECTION} IGNORE NULLS) OVER (
           PARTITION BY source_file ORDER BY record_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS TINYINT) AS direction
FROM ({_NON_BLANK})
"""

CLEAN_BILL_RECORDS_SQL = f"""
SELECT source_file, record_no, t AS trade_time, trade_type, counterparty, a AS amount, d AS direction,
       payment_method, status, {_HASH} AS trans_hash
FROM ({_CHECKED}) WHERE reason IS NULL
"""

REJECTED_BILL_RECORDS_SQL = f"""
SELECT source_file, record_no, reason,
       CASE WHEN order_id IS NOT NULL THEN substr(sha256(order_id), 1, 32) END AS order_hash
FROM ({_CHECKED}) WHERE reason IS NOT NULL
"""
