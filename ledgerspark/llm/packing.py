"""Texts compressed for a shuffle: they move fewer bytes, and tasks unpack one at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerspark.llm.textarrays import string_buffers

# Texts that are packed at a time.
ROWS = 500


def pack(text: bytes) -> bytes:
    """A compressed text with its length before it."""
    return len(text).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(text, asbytes=True)


def unpack(packed: bytes) -> bytes:
    """The UTF-8 bytes of a packed text."""
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)


def packed_texts(docs: DataFrame, text_col: str, *columns: Column) -> DataFrame:
    """``columns`` of ``docs`` and ``packed``, its compressed text; null becomes an empty text."""

    def pack_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS):
                part = batch.slice(k, ROWS)
                raw, offsets = string_buffers(part.column(part.num_columns - 1))
                raw, ends = memoryview(raw), offsets.tolist()
                packed = pa.array([pack(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], packed], [*part.schema.names[:-1], "packed"])

    source = docs.select(*columns, F.col(text_col).alias("packed"))
    return source.mapInArrow(pack_all, StructType([*source.schema.fields[:-1], StructField("packed", BinaryType())]))
