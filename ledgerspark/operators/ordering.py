"""Order-dependent operators built to survive a hot partition key.

A plain ``Window.partitionBy(key).orderBy(pos)`` puts a whole key in one
task.  When one file (or one key) may hold a large share of all rows, the
operators below split each key into fixed-size position blocks, work per
block, and carry state across blocks through a much smaller per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Positions per block: a block is the unit of work of one window task.
BLOCK_SIZE = 100_000


def carry_forward(
    df: DataFrame,
    key: str,
    position: str,
    value: str,
    out: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """``out`` = ``value`` of the nearest row at or before each row, within ``key``,
    skipping NULLs (a running ``last(ignorenulls=True)``), NULL when there is none.

    Rows are grouped into blocks of ``block_size`` consecutive positions.  The
    in-block running value is a window per (key, block); the value carried
    into a block is the last non-NULL value of all earlier blocks, computed on
    the per-block summary (one row per block).
    """
    local = carry_within_blocks(df, key, position, value, block_size)
    return carry_into_blocks(local, carried_values(local, key, position), key, out)


def block_of(position: str, block_size: int = BLOCK_SIZE) -> Column:
    """The number of the block that holds ``position``."""
    return F.floor(F.col(position) / F.lit(block_size))


def carry_within_blocks(df: DataFrame, key: str, position: str, value: str, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Adds ``_block`` and ``_local``, the last non-NULL ``value`` so far in the row's block.

    Rows that come with their ``_block``, and dealt by it, stay where they are.
    """
    in_block = Window.partitionBy(key, "_block").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocked = df if "_block" in df.columns else df.withColumn("_block", block_of(position, block_size))
    return blocked.withColumn("_local", F.last(value, ignorenulls=True).over(in_block))


def carried_values(local: DataFrame, key: str, position: str) -> DataFrame:
    """``(key, _block, _carry_in)`` of the blocks that a value is carried into: none for keys of one block."""
    summary = local.groupBy(key, "_block").agg(F.max_by("_local", position).alias("_block_last"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = F.last("_block_last", ignorenulls=True).over(earlier)
    return summary.select(key, "_block", carry_in.alias("_carry_in")).where(F.col("_carry_in").isNotNull())


def carry_into_blocks(local: DataFrame, carried: DataFrame, key: str, out: str) -> DataFrame:
    """``out`` = the value of the row's own block so far, else the one carried into the block."""
    whole = local.join(carried, [key, "_block"], "left")
    return whole.withColumn(out, F.coalesce("_local", "_carry_in")).drop("_block", "_local", "_carry_in")
