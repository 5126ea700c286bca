"""Surrogate keys: consecutive ids in a given order after the current maximum.

Up to ``SMALL_ROWS`` new rows are numbered with one ordered window.  Larger
sets are range-partitioned on the order columns, each row tagged with its
range and the tagged frame written once to the shared folder (so ranges are
fixed); each range's rows are numbered by a window over that range only, and
the offset of a range is the row count of all earlier ranges, taken from a
table with one row per range.  No single task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.ordering import block_of
from ledgerspark.operators.sizing import broadcast_if_small, is_small
from ledgerspark.session import materialize

SMALL_ROWS = 1_000_000


def current_max(df: DataFrame, column: str) -> int:
    """Largest value of ``column``, 0 for an empty frame."""
    row = df.agg(F.max(column).alias("m")).collect()[0]
    return int(row["m"] or 0)


def number_rows(
    df: DataFrame,
    order: list[Column | str],
    id_col: str,
    start: int,
    small_rows: int = SMALL_ROWS,
    ranges: int | None = None,
) -> DataFrame:
    """``df`` with ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be unique per row so the numbering is deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if is_small(df, small_rows):
        w = Window.orderBy(*order_cols)
        return df.withColumn(id_col, (F.row_number().over(w) + F.lit(start)).cast("bigint"))
    n = ranges or max(df.sparkSession.sparkContext.defaultParallelism * 4, 2)
    tagged = materialize(
        df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()), "numbering"
    )
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by ``n``, safe to broadcast.
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_cols)
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(within) + F.lit(start)).cast("bigint"))
        .drop("_range", "_offset")
    )


def number_positions(df: DataFrame, id_col: str, start: int, few: bool = False) -> DataFrame:
    """``df`` numbered after ``start`` in the order of ``(source_file, record_no)``, which is unique.

    Rows are numbered within their file's blocks, so they move once; only the
    counts, one row for each block, are brought into one order.  ``df`` is
    read twice, so a costly one should be staged.  Rows known to be ``few``,
    like those of one file, are put into one order at once.  Rows that come with
    ``_row``, their number within their block, stay where they are.
    """
    if few:
        row = F.row_number().over(Window.orderBy("source_file", "record_no"))
        return df.withColumn(id_col, (row + F.lit(start)).cast("bigint"))
    blocked = df.withColumn("_block", block_of("record_no"))
    before = Window.orderBy("source_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocked.groupBy("source_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("source_file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if "_row" in df.columns:
        offsets = broadcast_if_small(offsets)
    else:
        within = F.row_number().over(Window.partitionBy("source_file", "_block").orderBy("record_no"))
        blocked = blocked.withColumn("_row", within)
    numbered = blocked.join(offsets, ["source_file", "_block"])
    return numbered.withColumn(id_col, (F.col("_offset") + F.col("_row") + F.lit(start)).cast("bigint")).drop("_block", "_row", "_offset")
