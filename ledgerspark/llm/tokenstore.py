"""Token ids of a corpus in files that give any token without decoding a block.

Ids are stored as directly addressable codes.  Each id is cut into chunks of
``CHUNK_BITS``; level 0 holds the lowest chunk of every id, level 1 the next
chunk of those ids that have one, and so on.  A bitmap per level says which ids
go on, and a rank directory counts the set bits before every block of the
bitmap.  So the chunk on the next level is found by one rank query.

A file set is a Parquet folder, which Spark writes and reads on any storage; a
row is one segment: a run of whole documents with their ids as one code.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.idcache import take, worker_cache
from ledgerspark.llm.packing import packed_texts, unpack
from ledgerspark.llm.textarrays import blocks, prefix_hashes, range_hashes, word_ranges
from ledgerspark.session import fresh_dir
from ledgerspark.tables import read_table

CHUNK_BITS = 8
# Bits of a bitmap between two entries of its rank directory.
RANK_BITS = 512
# A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 19
WORDS_AT_ONCE = 200

_LETTER, _MARK = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[[ord(c) for c in ".,;:!?"]] = True


class AddressableIds:
    """Ids as chunk levels, continuation bitmaps and rank directories."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> AddressableIds:
        levels, rest = [], np.asarray(ids, np.uint32)
        while len(rest) or not levels:
            more = rest >> CHUNK_BITS
            goes_on = more > 0
            counts = np.add.reduceat(goes_on, np.arange(0, len(rest), RANK_BITS), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
            ranks = np.concatenate((np.zeros(1, np.uint32), np.cumsum(counts, dtype=np.uint32)))
            levels.append((rest.astype(np.uint8), np.packbits(goes_on, bitorder="little"), ranks))
            rest = more[goes_on]
        return cls(levels)

    def to_bytes(self) -> bytes:
        """Level count, the number of chunks of each level, then chunks, bitmap and directory by level."""
        head = np.array([len(self.levels), *(len(chunks) for chunks, _, _ in self.levels)], "<u4")
        return b"".join([head.tobytes(), *(part.tobytes() for level in self.levels for part in level)])

    @classmethod
    def from_bytes(cls, data: bytes) -> AddressableIds:
        n_levels = int(np.frombuffer(data, "<u4", 1)[0])
        at, levels = 4 + 4 * n_levels, []
        for size in np.frombuffer(data, "<u4", n_levels, 4).tolist():
            level = []
            for kind, count in (("u1", size), ("u1", -(-size // 8)), ("<u4", -(-size // RANK_BITS) + 1)):
                level.append(np.frombuffer(data, kind, count, at))
                at += level[-1].nbytes
            levels.append(tuple(level))
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, position: int) -> int:
        """Ids before ``position`` of a level that go on to the next."""
        _, bitmap, ranks = self.levels[level]
        block = position // RANK_BITS
        bits = np.unpackbits(bitmap[block * RANK_BITS // 8 : -(-position // 8)], bitorder="little")
        return int(ranks[block]) + int(bits[: position - block * RANK_BITS].sum())

    def __getitem__(self, position: int) -> int:
        return int(self.range(position, position + 1)[0])

    def range(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to ``stop``, reading only their own chunks."""
        start, stop = max(start, 0), min(stop, len(self))
        ids = self.levels[0][0][start:stop].astype(np.uint32)
        owners = np.arange(len(ids))
        for level in range(len(self.levels) - 1):
            if not len(owners):
                break
            bits = np.unpackbits(self.levels[level][1][start // 8 : -(-stop // 8)], bitorder="little")
            owners = owners[bits[start % 8 : start % 8 + stop - start].astype(bool)]
            start = self._rank(level, start)
            stop = start + len(owners)
            ids[owners] |= self.levels[level + 1][0][start:stop].astype(np.uint32) << np.uint32(CHUNK_BITS * (level + 1))
        return ids


@lru_cache(maxsize=1)
def _worker_tokenizer(definition: str):
    """The tokenizer that the tasks of one Python worker share."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class WordTokenizer:
    """Encodes texts with a tokenizer that never joins characters over white space.

    Each distinct word goes through the tokenizer once in a worker process, not once in every task.
    """

    def __init__(self, definition: str):
        self.definition, self.tokenizer = definition, None
        self.vocabulary = hashlib.sha256(definition.encode()).hexdigest()

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition):
        self.__init__(definition)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word; many go through the tokenizer as one text, with a special token between them."""
        mark_id, mark = next(((i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special), (None, None))
        found: list[bytes] = []
        for k in range(0, len(words), WORDS_AT_ONCE):
            part = words[k : k + WORDS_AT_ONCE]
            if mark is None or any("<" in word for word in part):  # a word could hold the mark itself
                every = self.tokenizer.encode_batch(part, add_special_tokens=False)
                found += [np.array(x.ids, np.int32).tobytes() for x in every]
                continue
            ids = np.array(self.tokenizer.encode(mark.join(part), add_special_tokens=False).ids, np.int32)
            raw, ends = ids.tobytes(), (4 * np.flatnonzero(ids == mark_id)).tolist()
            found += [raw[s:e] for s, e in zip([0, *(e + 4 for e in ends)], [*ends, len(raw)], strict=True)]
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and the offsets of each text's ids."""
        self.tokenizer = self.tokenizer or _worker_tokenizer(self.definition)
        starts, ends = word_ranges(data, offsets)
        # The tokenizer also cuts between a letter and a mark behind it, so "word." needs no entry of its own.
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _MARK[data[1:]]) + 1 if len(data) else starts
        cuts = np.setdiff1d(cuts, offsets, assume_unique=True)
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
        keys = range_hashes(prefix_hashes(data), starts, ends)
        distinct, one, place = np.unique(keys, return_index=True, return_inverse=True)
        raw = data.tobytes()

        def encode_new(which: np.ndarray) -> list[bytes]:
            ranges = zip(starts[one[which]].tolist(), ends[one[which]].tolist())
            return self._encode_words([raw[s:e].decode("utf-8", "replace") for s, e in ranges])

        values, value_at = worker_cache(self.vocabulary).ids(distinct, encode_new)
        ids, at = take(values, value_at, place)
        return ids, at[np.searchsorted(starts, offsets)]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, adds ``end_id`` and writes the ids in ascending order of ``id_col``.

    A null text counts as empty, so it gives the end id alone.  Rows without an
    id come first; rows that share an id follow each other.  Further columns
    are not written.
    """
    tokenizer = WordTokenizer(definition)

    def segment(ids: list, counts: list, parts: list, before: int) -> pa.RecordBatch:
        codes = AddressableIds.encode(np.concatenate(parts)).to_bytes()
        columns = [[TaskContext.get().partitionId()], [before], [sum(counts)], [ids], [counts], [codes]]
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "before", "n", "ids", "counts", "codes"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, parts, before = [], [], [], 0
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                texts = pa.array([unpack(x.as_py()) for x in part.column(1)], pa.binary())
                names = part.column(0).to_pylist()
                for lo, hi, data, offsets in blocks(texts):
                    found, at = tokenizer.encode(data, offsets)
                    # The end id goes behind each text's ids.
                    parts.append(np.insert(found, at[1:], end_id))
                    ids += names[lo:hi]
                    counts += (np.diff(at) + 1).tolist()
                    if sum(map(len, parts)) >= SEGMENT_IDS:
                        yield segment(ids, counts, parts, before)
                        before += sum(counts)
                        ids, counts, parts = [], [], []
        if ids:
            yield segment(ids, counts, parts, before)

    source = packed_texts(docs, text_col, F.col(id_col).cast("long").alias("id"))
    ordered = source.repartitionByRange("id").sortWithinPartitions("id", "packed")
    schema = "part int, before long, n long, ids array<long>, counts array<long>, codes binary"
    ordered.mapInArrow(write, schema).write.option("compression", "none").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a file set, ``first`` being the position of their first id in the whole corpus."""
    segments = spark.read.parquet(path)
    sizes = segments.groupBy("part").agg(F.sum("n").alias("size"))
    # One row for each written part.
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    return segments.join(F.broadcast(offsets), "part").withColumn("first", F.col("offset") + F.col("before")).drop("offset")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, ids)``: each document's ids and the number of ids of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, counts, codes in zip(*(batch.column(k) for k in range(4))):
                stored, at = AddressableIds.from_bytes(codes.as_py()), np.concatenate(([0], np.cumsum(counts.values.to_numpy())))
                for k in range(0, len(ids), 1000):
                    part = at[k : k + 1001]
                    found = pa.array(stored.range(int(part[0]), int(part[-1])).astype(np.int32))
                    lists = pa.ListArray.from_arrays(pa.array((part - part[0]).astype(np.int32)), found)
                    yield pa.RecordBatch.from_arrays([ids.values.slice(k, len(part) - 1), pa.array(first.as_py() + part[:-1]), lists], ["id", "start", "ids"])

    segments = read_segments(spark, path).select("first", "ids", "counts", "codes")
    return segments.mapInArrow(read, "id long, start long, ids array<int>")


def tokens_at(spark: SparkSession, path: str, positions: DataFrame, column: str = "position") -> DataFrame:
    """``(position, token)`` for positions counted over the whole corpus; those outside it are left out."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, codes, asked in zip(*(batch.column(k) for k in range(3))):
                stored = AddressableIds.from_bytes(codes.as_py())
                found += [(p, stored[p - first.as_py()]) for p in asked.as_py()]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in ((0, pa.int64()), (1, pa.int32()))], ["position", "token"])

    segments = read_segments(spark, path)
    # Segments hold a bounded number of ids, or one document, so few cells of that size meet each.
    cell = lambda c: F.floor(c / SEGMENT_IDS)
    cells = segments.select("first", "n", F.explode(F.sequence(cell(F.col("first")), cell(F.col("first") + F.col("n") - 1))).alias("cell"))
    asked = positions.select(F.col(column).cast("long").alias("p")).where("p >= 0").withColumn("cell", cell(F.col("p")))
    asked = asked.join(cells, "cell").where("p >= first AND p < first + n").groupBy("first").agg(F.collect_list("p").alias("asked"))
    return segments.join(asked, "first").select("first", "codes", "asked").mapInArrow(look_up, "position long, token int")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in batch.column(2)]
        sizes = pa.compute.list_value_length(batch.column(2)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_tokens(spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Writes all documents as token files and gives the place, number and checksum of each one's ids read back."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = fresh_dir(spark, "tokens")
    write_token_files(read_table(spark, sf_dir, "documents"), path, definition, end_id)
    return read_documents(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
