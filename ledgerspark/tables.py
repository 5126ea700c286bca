"""Reading the bill tables from a folder of Parquet files (one per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import CATEGORY_COLUMNS, FACT_SCHEMA, MERCHANT_COLUMNS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``root/name.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with its declared types (zone-less trade time)."""
    df = read_table(spark, root, "fact_transactions")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def read_merchants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_merchants").select(*MERCHANT_COLUMNS)


def read_categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dim_categories").select(*CATEGORY_COLUMNS)
