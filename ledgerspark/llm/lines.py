"""Removal of repeated lines by windows of three.

Every run of three consecutive lines is hashed.  Where a window occurs more
than once in the corpus, its first occurrence (by document id, then position)
stays and the lines that later occurrences cover go; overlapping windows cover
longer passages.  A shorter text is one window as a whole.  A line's first occurrence is never removed, so every distinct line
stays somewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerspark.tables import read_table

WINDOW = 3
# The columns that tell texts apart: ids may be missing or shared, so 128 bits of hash stand beside them.
TEXT = ["id", "text1", "text2"]


def _windows(text: Column) -> Column:
    """The 128-bit hashes of all windows that are not blank throughout."""

    def all_windows(lines: Column) -> Column:
        def one(k: Column) -> Column:
            part = F.slice(lines, k + 1, WINDOW)
            blank = F.trim(F.array_join(part, "")) == ""
            return F.when(~blank, F.struct(k.alias("at"), F.xxhash64(part).alias("h1"), F.xxhash64(F.size(part), part).alias("h2")))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - WINDOW, F.lit(0))), one)

    # The outer transform binds the lines, so that a text is split once and not for every window.
    lines = F.filter(F.array(F.split(text, "\n", -1)), lambda found: found.isNotNull())
    return F.array_compact(F.flatten(F.transform(lines, all_windows)))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, sizes, removed = [], [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            lines = text.as_py().split("\n") if text.is_valid else []
            gone = np.zeros(len(lines), bool)
            if starts.is_valid:
                for k in range(min(WINDOW, len(lines))):
                    gone[starts.values.to_numpy() + k] = True
            texts.append("\n".join(line for line, g in zip(lines, gone) if not g) if text.is_valid else None)
            sizes.append(len(lines))
            removed.append(int(gone.sum()))
        columns = [batch.column(0), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_lines", "n_removed"])


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without later copies of line windows in ``text_col``, and with ``n_lines`` and ``n_removed``.

    Lines end at ``\\n``; ``n_lines`` counts them before the cut.  A null text
    has no lines and stays null; a text of fewer than three lines is one window,
    so later copies of it become empty; a window of blank lines doesn't count.  Rows without an id are ordered
    first; rows equal in id and text count as one document and get the same
    result.  Further columns stay as they are, but for ones named like the counts, which are replaced.
    """
    others = [c for c in docs.columns if c.lower() not in (text_col.lower(), "n_lines", "n_removed")]
    row = F.struct(*others).alias("row")
    hashes = F.xxhash64(text_col).alias("text1"), F.xxhash64(F.lit(1), text_col).alias("text2")
    source = docs.select(row, F.col(id_col).cast("long").alias("id"), *hashes, F.col(text_col).alias("text"))
    windows = source.select(*TEXT, F.explode(_windows(F.col("text"))).alias("w")).select(*TEXT, "w.*")
    place = F.struct(*TEXT, "at")
    repeated = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = windows.join(repeated, ["h1", "h2"]).where(place > F.col("first"))
    starts = later.groupBy(*TEXT).agg(F.collect_set("at").alias("starts"))
    same = reduce(and_, (F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in TEXT))
    joined = source.alias("d").join(starts.alias("s"), same, "left").select("d.row", "d.text", "s.starts")
    kinds = [joined.schema["row"], *(StructField(n, k) for n, k in (("text", StringType()), ("n_lines", LongType()), ("n_removed", LongType())))]
    found = joined.mapInArrow(_without, StructType(kinds))
    columns = [F.col("text").alias(c) if c.lower() == text_col.lower() else F.col("row").getField(c).alias(c) for c in docs.columns if c in others or c.lower() == text_col.lower()]
    return found.select(*columns, "n_lines", "n_removed")


def deduplicated_lines(spark, sf_dir: str) -> DataFrame:
    """All documents without later copies of three-line windows."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs)
