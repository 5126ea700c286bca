"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

An exact similarity join.  Every distinct shingle set is one node.  Its
shingles are ordered rare first, by frequency classes counted over the whole
corpus, and only the first ones (the prefix) can start a link: two sets that
are similar enough share a shingle there.  Sets that share a prefix shingle
are compared after filters on their lengths, on the positions of the shared
shingle and on a lower bound of their differences; every surviving pair is
verified once, on the whole texts.

Large groups of near copies would give all pairs of their members.  So a first
pass only compares each set with the smallest one under each shared shingle;
the second pass compares sets that the first left in different components.
That loses no link that matters for the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected_components
from ledgerspark.llm.packing import pack, packed_texts, unpack
from ledgerspark.llm.textarrays import SHINGLE_BITS, SMALL_BLOCK, blocks, mix, shingle_sets
from ledgerspark.session import materialize
from ledgerspark.tables import read_table

# Shingles are counted in this many hashed cells, a byte of each for every task that ranks shingles.
CELL_BITS = 24
# The counts move in pieces of this many cells.
PIECE = 1 << 14
_CELL_SHIFT = np.uint64(SHINGLE_BITS - CELL_BITS)
_PARITIES = ["p0", "p1", "p2", "p3"]
# Words of 64 parity bits that tell how much two sets differ before their texts are compared.
_MARKS = 16


def _cells(ids: np.ndarray) -> np.ndarray:
    return (ids >> _CELL_SHIFT).astype(np.int64)


def _classes(codes: np.ndarray) -> np.ndarray:
    """Classes from 0 (rare) to 63 for counts ``c`` given as ``8 * log2(c + 1)``, relative to the mean count."""
    sizes = 2 ** (np.arange(256) / 8)
    mean = np.bincount(codes, minlength=256) @ sizes / len(codes)
    return np.clip(8 + 3 * np.log2(sizes / mean), 0, 63).astype(np.uint8)[codes]


def rarity_classes(docs: DataFrame, text_col: str) -> np.ndarray:
    """A class from 0 (rare) to 63 for every cell, from the document counts of all shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << CELL_BITS, np.uint32)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0), SMALL_BLOCK):
                np.add.at(seen, _cells(shingle_sets(data, offsets)[0]), np.uint32(1))
        for k, piece in enumerate(seen.reshape(-1, PIECE)):
            if piece.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([pack(piece.tobytes())], pa.binary())], ["piece", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums.setdefault(k, np.zeros(PIECE))
                sums[k] += np.frombuffer(unpack(counts.as_py()), np.uint32)
        codes = [np.rint(8 * np.log2(total + 1)).clip(0, 255).astype(np.uint8).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(codes, pa.binary())], ["piece", "codes"])

    counted = docs.select(text_col).mapInArrow(count, "piece int, counts binary").repartition("piece").mapInArrow(add, "piece int, codes binary")
    codes = np.zeros(((1 << CELL_BITS) // PIECE, PIECE), np.uint8)
    for row in counted.collect():  # one byte a cell
        codes[row["piece"]] = np.frombuffer(row["codes"], np.uint8)
    return _classes(codes.ravel())


def shingle_profiles(docs: DataFrame, id_col: str, text_col: str, threshold: int, rarity: np.ndarray) -> DataFrame:
    """One row per document: set size, a 128-bit key of the set, difference parities, rare-first prefix."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.uint64(SHINGLE_BITS)
        for batch in batches:
            for lo, hi, data, offsets in blocks(batch.column(1), SMALL_BLOCK):
                ids, bounds = shingle_sets(data, offsets)
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                at = bounds[:-1][full]
                columns = []
                for values in (mix(ids), mix(ids ^ np.uint64(0x5851F42D4C957F2D))):
                    out = np.zeros(hi - lo, np.uint64)
                    if len(full):
                        out[full] = np.add.reduceat(values, at)
                    columns.append(pa.array(out.view(np.int64)))
                marks = np.zeros((hi - lo) * _MARKS, np.uint64)
                word = np.repeat(np.arange(hi - lo) * _MARKS, sizes) + ((ids >> np.uint64(6)) % np.uint64(_MARKS)).astype(np.int64)
                np.bitwise_xor.at(marks, word, np.uint64(1) << (ids & np.uint64(63)))
                parities = np.bitwise_xor.reduce(marks.reshape(hi - lo, -1, len(_PARITIES)), axis=1)
                columns += [pa.array(parities[:, k].view(np.int64)) for k in range(len(_PARITIES))]
                columns.append(pa.ListArray.from_arrays(pa.array(np.arange(hi - lo + 1, dtype=np.int32) * _MARKS), pa.array(marks.view(np.int64))))
                ranked = (rarity[_cells(ids)].astype(np.uint64) << top) | ids
                keep = np.where(sizes > 0, sizes - -(-sizes * threshold // 100) + 1, 0)
                prefixes = [np.zeros(0, np.uint64)]
                for k in full:
                    own = ranked[bounds[k] : bounds[k + 1]]
                    own.sort()
                    prefixes.append(own[: keep[k]])
                starts = np.concatenate(([0], np.cumsum(keep))).astype(np.int32)
                prefix = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(prefixes).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sizes.astype(np.int64)), *columns, prefix],
                    ["id", "n", "k1", "k2", *_PARITIES, "marks", "prefix"],
                )

    schema = "id long, n long, k1 long, k2 long, p0 long, p1 long, p2 long, p3 long, marks array<long>, prefix array<long>"
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(profile, schema)


def _needed(threshold: int) -> Column:
    """Shingles that two sets of sizes ``x.n`` and ``y.n`` must share."""
    return F.ceil((F.col("x.n") + F.col("y.n")) * threshold / (100 + threshold) - F.lit(1e-9))


def _may_link(threshold: int) -> Column:
    """Length and positional filter for two sets that meet at one prefix shingle."""
    left = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    return (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * threshold) & (left >= _needed(threshold))


def _differ_little(threshold: int) -> Column:
    """Suffix filter: parities over 256 parts of the sets bound from below how many shingles differ."""
    least = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in _PARITIES), F.lit(0))
    return F.col("x.n") + F.col("y.n") - least >= 2 * _needed(threshold)


def _close(pairs: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """The ``pairs(a, b)`` left by the suffix filter over all parity bits of the two sets."""
    marks = nodes.select("id", F.struct("n", "marks").alias("set"))
    left, right = marks.withColumnsRenamed({"id": "a", "set": "x"}), marks.withColumnsRenamed({"id": "b", "set": "y"})
    bits = F.zip_with("x.marks", "y.marks", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    least = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return pairs.join(left, "a").join(right, "b").where(F.col("x.n") + F.col("y.n") - least >= 2 * _needed(threshold)).select("a", "b")


def verified(pairs: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Those of the distinct, stored ``pairs(a, b)`` whose whole ``texts(node, packed)`` are similar enough.

    The texts that take part are set aside first, so that the others move once.
    """

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for k in range(batch.num_rows):
                (x, y) = (
                    shingle_sets(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0]
                    for t in (unpack(batch.column(c)[k].as_py()) for c in (2, 3))
                )
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep[k] = 100 * both >= threshold * (len(x) + len(y) - both)
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep)) for c in (0, 1)], ["a", "b"])

    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = materialize(texts.join(nodes, "node", "left_semi"), "pair-texts")
    left = texts.select(F.col("node").alias("a"), F.col("packed").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("packed").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 80) -> DataFrame:
    """``(id_col, n_shingles, component_id)`` for every row of ``docs``.

    Words are runs of characters other than ASCII white space, A-Z lower-cased;
    a set holds the distinct five-word shingles of the whole text, or the whole
    sequence of a shorter one.  Documents link when their sets' Jaccard
    similarity is at least ``threshold`` per cent, and ``component_id`` is the
    smallest id reachable over links.  A text that is null, empty or blank has
    ``n_shingles`` 0 and links with nothing.  Rows with the same id count as
    one document; a row without an id takes the component of an equal set, or
    null.  Further columns of ``docs`` are not read.
    """
    rarity = rarity_classes(docs, text_col)
    profiles = materialize(shingle_profiles(docs, id_col, text_col, threshold, rarity), "shingles")
    sets = profiles.where("n > 0 AND id IS NOT NULL").groupBy("k1", "k2").agg(F.min("id").alias("node"))
    sets = materialize(sets, "shingle-sets")
    nodes = profiles.join(sets.select(F.col("node").alias("id"), "k1", "k2"), ["id", "k1", "k2"], "left_semi")

    entries = nodes.select(F.posexplode("prefix").alias("pos", "h"), F.col("id").alias("node"), F.col("n").cast("int").alias("n"))
    entries = entries.select("h", "node", "n", "pos")
    often = entries.groupBy("h").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi").select("h")
    shared = materialize(entries.join(often, "h"), "shared-shingles")

    first = shared.groupBy("h").agg(F.min(F.struct("node", "n", "pos")).alias("y")).select("h", "y.*")
    pairs = shared.alias("x").join(first.alias("y"), "h").where((F.col("x.node") > F.col("y.node")) & _may_link(threshold))
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    wanted = shared.select("node").distinct()
    texts = packed_texts(docs, text_col, F.col(id_col).cast("long").alias("node"))
    tried = materialize(_close(pairs, nodes, threshold), "pairs")
    links = materialize(verified(tried, texts, threshold), "links")
    groups = connected_components(links)

    marks = nodes.join(wanted, nodes["id"] == wanted["node"], "left_semi").select(F.col("id").alias("node"), *_PARITIES)
    marks = marks.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = shared.join(marks, "node")
    counts = placed.groupBy("h", "component").agg(F.count(F.lit(1)).alias("c"))
    largest = counts.groupBy("h").agg(F.max(F.struct("c", "component")).alias("top"), F.count(F.lit(1)).alias("parts"))
    largest = largest.where("parts > 1").select("h", F.col("top.component").alias("main"))
    apart = materialize(placed.join(largest, "h"), "apart")
    # Of two sets in different components at least one is outside the largest.
    outside = apart.where("component <> main")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.node") > F.col("y.node"))
    pairs = outside.alias("x").join(
        apart.alias("y"),
        (F.col("x.h") == F.col("y.h")) & (F.col("x.component") != F.col("y.component")) & once & _may_link(threshold) & _differ_little(threshold),
    )
    pairs = pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b")).distinct()
    # Pairs that the first pass found too different are not compared again.
    pairs = materialize(_close(pairs.join(tried, ["a", "b"], "left_anti"), nodes, threshold), "pairs")
    more = materialize(verified(pairs, texts, threshold), "links")
    groups = connected_components(links.unionByName(more))

    labels = sets.join(groups, "node", "left").select("k1", "k2", F.coalesce("component", "node").alias("component"))
    found = profiles.select("id", "n", "k1", "k2").join(labels, ["k1", "k2"], "left")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component"))
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays.

    Rows without an id or without words stay; rows that share an id stay or go together.
    """
    found = similar_documents(docs, id_col, text_col, threshold)
    copies = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_copy"))
    return docs.join(copies, docs[id_col] == copies["_copy"], "left_anti")


def similar_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
