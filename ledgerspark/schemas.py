"""Column names, Spark schemas and the fixed vocabularies of bill data."""

from __future__ import annotations

from pyspark.sql import types as T

# Records 1-17 of an export are notes and record 18 is the header line.
PREAMBLE_RECORDS = 18

# The eleven positional text fields of a bill export, in file order.
BILL_FIELDS = [
    "trade_time",
    "trade_type",
    "counterparty",
    "product",
    "direction_text",
    "amount_text",
    "payment_method",
    "status",
    "order_id",
    "merchant_order_id",
    "note",
]

BILL_RECORD_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("record_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in BILL_FIELDS]
)

# The ten category labels in match order (the order rule categories are tried).
LABELS = ["餐饮", "交通", "购物", "娱乐", "教育", "转账", "住宿", "理财", "还款", "其他"]

# Ownership priority: when a keyword sits in several categories it stays in
# the first of these (a different order from the match order).
OWNERSHIP_PRIORITY = ["转账", "还款", "理财", "住宿", "购物", "交通", "餐饮", "娱乐", "教育", "其他"]

# Label given to anything outside the ten labels.
OTHER_LABEL = "其他"

# Sub-category and essential flag given to rebuilt rules.
DEFAULT_SUB_CAT = "综合"
DEFAULT_IS_ESSENTIAL = 1

# Direction texts of the export: expense is 1, income is 0.
EXPENSE_TEXT = "支出"
INCOME_TEXT = "收入"

# Business pattern groups, in precedence order: a keyword containing any
# substring of a group moves to that group's category (hairdressers first).
PATTERN_GROUPS = [
    ("其他", ["造型", "发艺", "理发", "美发", "美发店"]),
    ("转账", ["发给", "红包", "转账", "妈妈", "爸爸", "家人", "朋友", "同学"]),
    ("还款", ["银行", "信用卡", "还款"]),
    ("理财", ["理财", "基金", "零钱通", "理财通"]),
    ("购物", ["超市", "便利店", "生鲜"]),
    ("住宿", ["宾馆", "酒店", "民宿", "旅馆"]),
    ("娱乐", ["游戏", "软件", "订阅", "会员"]),
]

# Keyword candidates that are pure placeholders.
NOISE_KEYWORDS = ["/", "-", "_", ".", "..."]

# Column length limits of the star schema (characters).
LENGTH_LIMITS = {
    "dim_categories": {"main_cat": 32, "sub_cat": 32},
    "dim_merchants": {"original_name": 128, "refined_name": 64},
    "fact_transactions": {
        "trade_type": 32,
        "payment_method": 32,
        "status": 16,
        "trans_hash": 32,
        "product_desc": 256,
        "raw_note": 256,
    },
}

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("sub_cat", T.StringType()),
        T.StructField("is_essential", T.ByteType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MERCHANT_SCHEMA = T.StructType(
    [
        T.StructField("peer_id", T.LongType()),
        T.StructField("original_name", T.StringType()),
        T.StructField("refined_name", T.StringType()),
        T.StructField("category_id", T.LongType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trans_id", T.LongType()),
        T.StructField("trade_time", T.TimestampNTZType()),
        T.StructField("trade_type", T.StringType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("direction", T.ByteType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("trans_hash", T.StringType()),
        T.StructField("peer_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("product_desc", T.StringType()),
        T.StructField("raw_note", T.StringType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
MERCHANT_COLUMNS = [f.name for f in MERCHANT_SCHEMA.fields]
CATEGORY_COLUMNS = [f.name for f in CATEGORY_SCHEMA.fields]

RULE_SCHEMA = T.StructType(
    [
        T.StructField("cat_rank", T.IntegerType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("sub_cat", T.StringType()),
        T.StructField("is_essential", T.ByteType()),
        T.StructField("kw_rank", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
    ]
)
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]
