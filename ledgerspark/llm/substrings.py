"""Removal of long byte strings that occur more than once in a corpus.

The corpus order that a suffix array gives is built from two smaller parts, as
in prefix-free parsing.  A rolling hash over every text triggers phrase ends:
a place triggers when its hash is the smallest of the ``REACH`` places that
follow some position.  Positions with the same trigger form a phrase, and
equal strings have their trigger at the same place.

* The parse: every phrase is sorted by what follows its trigger, then by its
  whole context.  Phrases whose context occurs again are repeated as a whole.
* The dictionary: where one continuation has several distinct contexts, the
  strings that start in those distinct phrases are compared once, however many
  places hold them, to find the exact position where a repeat begins or ends.

Order is only needed up to the length of the strings looked for, so hashes of
that much text stand for ranks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.packing import packed_texts, unpack
from ledgerspark.llm.textarrays import blocks, mix, prefix_hashes, range_hashes
from ledgerspark.session import materialize
from ledgerspark.tables import read_table

# Bytes under the rolling hash, and positions among which the smallest hash triggers.
ROLLING = 16
REACH = 128

# Phrases with one continuation that are compared within a task; the strings of larger groups are counted by Spark.
GROUP = 256

# The columns that tell texts apart: ids may be missing or shared, so 128 bits of hash stand beside them.
TEXT = ["id", "text1", "text2"]


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a block: text index, start, number of positions, trigger, and both hashes.

    A phrase only holds positions where a string of ``length`` bytes fits into its text.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    sums = prefix_hashes(data)
    places = np.arange(len(data) - ROLLING + 1)
    smallest = (range_hashes(sums, places, places + ROLLING) >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64)
    step = 1
    while step * 2 <= REACH:
        smallest = np.minimum(smallest[:-step], smallest[step:])
        step *= 2
    trigger = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fits = np.zeros(len(data) + 1, np.int32)
    whole = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(fits, offsets[:-1][whole], 1)
    np.add.at(fits, offsets[1:][whole] - length + 1, -1)
    position = np.flatnonzero(np.cumsum(fits[: len(trigger)]) > 0)
    if not len(position):
        return phrases(data[:0], offsets, length)
    at = trigger[position]
    new = np.ones(len(position), bool)
    new[1:] = (at[1:] != at[:-1]) | (position[1:] != position[:-1] + 1)
    new[np.searchsorted(position, offsets[:-1][whole])] = True
    first = np.flatnonzero(new)
    start, count, at = position[first], np.diff(np.append(first, len(position))), at[first]
    owner = np.searchsorted(offsets, start, side="right") - 1
    follows = range_hashes(sums, at, at + length - REACH + 1)
    context = range_hashes(sums, start, start + count + length - 1) ^ mix((at - start).astype(np.uint64))
    return owner, start - offsets[owner], count, at - start, follows, context


def _parse(length: int):
    """Phrases as both hashes and a place, which is the first position times ``REACH`` plus the further positions."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, _, data, offsets in blocks(batch.column(len(TEXT))):
                owner, start, count, _, follows, context = phrases(data, offsets, length)
                columns = [pa.array(follows.view(np.int64)), pa.array(context.view(np.int64)), pa.array(start * REACH + count - 1)]
                of = pa.array(owner + lo)
                yield pa.RecordBatch.from_arrays([*columns, *(c.take(of) for c in batch.columns[: len(TEXT)])], ["follows", "context", "place", *TEXT])

    return parse


def _excerpts(length: int):
    """The bytes of the asked phrases, as far as a string that starts in one of them reaches."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                text, asked = unpack(batch.column(len(TEXT))[k].as_py()), batch.column(len(TEXT) + 1)[k].values
                pieces = [text[p // REACH : p // REACH + p % REACH + length] for p in asked.field("place").to_pylist()]
                own = (c.take(pa.array([k] * len(pieces))) for c in batch.columns[: len(TEXT)])
                columns = [*(asked.field(c) for c in ("follows", "place", "covered", "large")), *own, pa.array(pieces, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["follows", "place", "covered", "large", *TEXT, "piece"])

    return cut


def _hashes(place: np.ndarray, pieces: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """The row, the position in its text and the hash of every string of ``length`` bytes in the pieces."""
    parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for lo, hi, data, offsets in blocks(pieces):
        count = place[lo:hi] % REACH + 1
        row = np.repeat(np.arange(lo, hi), count)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        at = offsets[row - lo] + inner
        parts.append((row, place[row] // REACH + inner, range_hashes(prefix_hashes(data), at, at + length)))
    return tuple(np.concatenate(p) for p in zip(*parts))


def _strings(length: int):
    """All strings of the pieces, for a count over the corpus."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, strings = _hashes(batch.column("place").to_numpy(), batch.column("piece"), length)
            follows, *own = (batch.column(c).take(pa.array(row)) for c in ("follows", *TEXT))
            yield pa.RecordBatch.from_arrays([follows, pa.array(strings.view(np.int64)), pa.array(start), *own], ["follows", "string", "start", *TEXT])

    return hashed


def _borders(length: int):
    """Finds repeated strings among the distinct contexts that share a continuation; rows come sorted by it."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        row, start, strings = _hashes(rows.column("place").to_numpy(), rows.column("piece"), length)
        strings ^= mix(rows.column("follows").to_numpy().view(np.uint64))[row]
        order = np.argsort(strings)
        equal = strings[order][1:] == strings[order][:-1]
        again = np.zeros(len(order), bool)
        again[order[1:][equal]] = True
        again[order[:-1][equal]] = True
        again &= ~rows.column("covered").to_numpy()[row]
        row, start = row[again], start[again]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(row)) - 1 if len(first) else first
        own = (rows.column(c).combine_chunks().take(pa.array(row[first])) for c in TEXT)
        return pa.RecordBatch.from_arrays([*own, pa.array(start[first]), pa.array(start[last] + length)], [*TEXT, "start", "stop"])

    def borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows = pa.Table.from_batches(held)
            keys = rows.column("follows").to_numpy()
            done = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if done:
                yield compare(rows.slice(0, done).combine_chunks())
                held = rows.slice(done).combine_chunks().to_batches()
        if held:
            yield compare(pa.Table.from_batches(held).combine_chunks())

    return borders


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for packed, found in zip(batch.column(1), batch.column(2)):
            text, own, rest, end = unpack(packed.as_py()), [], [], 0
            if found.is_valid:
                values = found.values
                start, stop = values.field("start").to_numpy(), values.field("stop").to_numpy()
                order = np.argsort(start, kind="stable")
                start, stop = start[order], np.maximum.accumulate(stop[order])
                new = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
                for a, b in zip(start[new].tolist(), stop[np.append(new[1:], len(stop)) - 1].tolist()):
                    own.append({"start": a, "stop": b})
                    rest.append(text[end:a])
                    end = b
            kept.append(b"".join((*rest, text[end:])))
            spans.append(own)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["id", "kept", "spans"])


def _same_text(texts: DataFrame, other: DataFrame) -> Column:
    return reduce(and_, (texts[c].eqNullSafe(other[c]) for c in TEXT))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``(id_col, kept, spans)`` for every row of ``docs``.

    ``spans`` are the byte ranges of the UTF-8 text covered by a string of
    ``length`` bytes that also starts anywhere else in the corpus, in the same
    text included; ranges that overlap or touch are one.  ``kept`` holds the other bytes, which
    may break a character in two.  Every occurrence goes, the first too.
    Matches never cross texts.  A null text counts as empty; repeated rows are
    copies of each other; rows without an id are handled like any other.
    Further columns are not read.
    """
    hashes = F.xxhash64(text_col).alias("text1"), F.xxhash64(F.lit(1), text_col).alias("text2")
    source = docs.select(F.col(id_col).cast("long").alias("id"), *hashes, F.col(text_col).alias("text"))
    keys = ", ".join(f"{c} long" for c in TEXT)
    found = source.mapInArrow(_parse(length), f"follows long, context long, place long, {keys}")

    # What occurs again is counted, then joined to its places. The counts are written first: then both sides of a
    # join are dealt out for it alone, and Spark can split a key that many places share over several tasks.
    again = found.groupBy("follows").agg(F.count("*").alias("n"), (F.min("context") < F.max("context")).alias("several"))
    again = again.where("n > 1").select("follows", "several", (F.col("n") > GROUP).alias("large"))
    shared = materialize(found.join(materialize(again, "continuations"), "follows"), "shared")
    phrase = F.xxhash64("place", *TEXT)
    whole = shared.groupBy("follows", "context").agg(F.count("*").alias("n"), F.min(phrase).alias("chosen")).where("n > 1").drop("n")
    shared = shared.join(materialize(whole, "contexts"), ["follows", "context"], "left").withColumn("covered", F.col("chosen").isNotNull())
    shared = materialize(shared.withColumn("ask", F.col("several") & (~F.col("covered") | (F.col("chosen") == phrase))), "phrases")

    packed = packed_texts(source, "text", *map(F.col, TEXT))
    asked = shared.where("ask").groupBy(*TEXT).agg(F.collect_set(F.struct("follows", "place", "covered", "large")).alias("asked"))
    pieces = packed.join(asked, _same_text(packed, asked)).select(*(packed[c] for c in TEXT), "packed", "asked")
    pieces = materialize(pieces.mapInArrow(_excerpts(length), f"follows long, place long, covered boolean, large boolean, {keys}, piece binary"), "pieces")
    small = pieces.where("NOT large").repartition("follows").sortWithinPartitions("follows")
    borders = small.mapInArrow(_borders(length), f"{keys}, start long, stop long")
    large, kind = pieces.where("large"), f"follows long, string long, start long, {keys}"
    again = large.mapInArrow(_strings(length), kind).groupBy("follows", "string").count().where("count > 1").drop("count")
    counted = large.where("NOT covered").mapInArrow(_strings(length), kind).join(materialize(again, "strings"), ["follows", "string"])
    borders = borders.unionByName(counted.select(*TEXT, "start", (F.col("start") + length).alias("stop")))

    start = F.shiftright("place", REACH.bit_length() - 1)
    whole = shared.where("covered").select(*TEXT, start.alias("start"), (start + F.col("place") % REACH + length).alias("stop"))
    spans = whole.unionByName(borders).groupBy(*TEXT).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = packed.join(spans, _same_text(packed, spans), "left").select(packed["id"], "packed", "spans")
    schema = "id long, kept binary, spans array<struct<start: long, stop: long>>"
    return joined.mapInArrow(_remove, schema).withColumnRenamed("id", id_col)


def repeated_bytes(spark, sf_dir: str) -> DataFrame:
    """How many bytes of each document are repeated elsewhere, and a digest of the rest."""
    found = without_repeats(read_table(spark, sf_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
