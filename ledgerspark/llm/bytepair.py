"""Byte-level byte-pair encoding and decoding of whole texts.

Texts are split into pre-tokens, and each is looked up in two tiers.  A
minimal perfect hash over the vocabulary resolves every pre-token that is
itself a token.  The others are merged byte by byte: a heap gives the pair
with the lowest rank, and linked positions give its new neighbours.
"""

from __future__ import annotations

import base64
import hashlib
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.idcache import flat, take, worker_cache
from ledgerspark.llm.textarrays import blocks, mix, prefix_hashes, range_hashes
from ledgerspark.tables import read_table

SPACE, LETTER, NUMBER, OTHER = range(4)


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PerfectHash:
    """A minimal perfect hash of 64-bit keys: ``n`` keys fill exactly ``n`` slots.

    Keys that share a bucket get a seed that sends them to free slots; a bucket
    with a single key stores its slot.
    """

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.seeds, self.slots, self.keys = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.uint64)
        bucket = (keys % np.uint64(n)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=n)
        ends = np.cumsum(sizes)
        free = np.ones(n, bool)
        for b in np.argsort(-sizes, kind="stable"):
            members = order[ends[b] - sizes[b] : ends[b]]
            if len(members) < 2:
                break
            seed = 1
            while True:
                slots = self._spread(keys[members], np.full(1, seed, np.uint64), n)
                if free[slots].all() and len(set(slots.tolist())) == len(slots):
                    break
                seed += 1
            free[slots], self.seeds[b], self.slots[slots] = False, seed, members
        single = np.flatnonzero(sizes == 1)
        slots = np.flatnonzero(free)
        self.seeds[single], self.slots[slots] = -slots - 1, order[ends[single] - 1]
        self.keys = keys[self.slots]

    @staticmethod
    def _spread(keys: np.ndarray, seed: np.ndarray, n: int) -> np.ndarray:
        return (mix(keys ^ (seed * np.uint64(0x9E3779B97F4A7C15))) % np.uint64(n)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 for one that is not in the set."""
        n = len(self.keys)
        seed = self.seeds[(keys % np.uint64(n)).astype(np.int64)]
        slot = np.where(seed < 0, -seed - 1, self._spread(keys, seed.astype(np.uint64), n))
        return np.where(self.keys[slot] == keys, self.slots[slot], -1)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """White space, letter, number or other, for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    white = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds[white] = SPACE
    return kinds


def pretoken_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where pre-tokens start in a block of UTF-8 texts.

    A pre-token is a run of letters, of numbers or of other characters with the
    space before it; white space that nothing takes; or an English contraction
    (``'s 't 're 've 'm 'll 'd``) right after another pre-token.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    kind = character_classes()[codes]
    n = len(codes)
    first = np.zeros(n + 1, bool)
    first[np.searchsorted(at, offsets)] = True  # texts' first characters, and the end
    start = first[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    word = kind != SPACE
    # The last white space before a word leaves its run, and a plain space joins the word.
    last_space = np.zeros(n, bool)
    last_space[:-1] = ~word[:-1] & word[1:] & ~first[1:n]
    joined = np.zeros(n, bool)
    joined[1:] = last_space[:-1] & (codes[:-1] == 32)
    start = (start | last_space) & ~joined
    quote = np.flatnonzero((codes == 39) & start)
    quote = quote[quote + 1 < n]
    quote = quote[~first[quote + 1]]
    after = codes[quote + 1]
    second = np.zeros(len(quote), np.uint32)
    inside = quote + 2 < n
    inside[inside] &= ~first[quote[inside] + 2]
    second[inside] = codes[quote[inside] + 2]
    one = np.isin(after, [ord(c) for c in "stmd"])
    two = (((after == ord("r")) | (after == ord("v"))) & (second == ord("e"))) | ((after == ord("l")) & (second == ord("l")))
    for found, length in ((quote[one], 2), (quote[two], 3)):
        start[found + 1] = False
        end = found + length
        end = end[end < n]
        # What is left of a run of letters starts anew; a joined space keeps its start.
        start[end[~joined[end]]] = True
    return at[start]


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one pre-token: the adjacent pair with the lowest rank merges first, the leftmost of equals."""
    n, get = len(piece), ranks.get
    shift = n.bit_length()
    mask = (1 << shift) - 1
    after, before = list(range(1, n + 2)), list(range(-1, n))
    rank = [get(piece[i : i + 2], -1) for i in range(n)]
    rank[-1] = -1
    heap = [r << shift | i for i, r in enumerate(rank) if r >= 0]
    heapify(heap)
    while heap:
        lowest = heappop(heap)
        i = lowest & mask
        if rank[i] != lowest >> shift:
            continue
        gone = after[i]
        end = after[i] = after[gone]
        rank[gone] = -1
        if end < n:
            before[end] = i
            r = rank[i] = get(piece[i : after[end]], -1)
            if r >= 0:
                heappush(heap, r << shift | i)
        else:
            rank[i] = -1
        left = before[i]
        if left >= 0:
            r = rank[left] = get(piece[left:end], -1)
            if r >= 0:
                heappush(heap, r << shift | left)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class Encoder:
    """Encodes blocks of texts; a worker's tasks share the ids of pre-tokens outside the vocabulary."""

    def __init__(self, tokens: list[bytes]):
        data, offsets = flat(tokens)
        self.tokens, self.hash = tokens, PerfectHash(range_hashes(prefix_hashes(data), offsets[:-1], offsets[1:]))
        self.ranks: dict[bytes, int] = {}
        self.vocabulary = hashlib.sha256(data.tobytes() + offsets.tobytes()).hexdigest()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, and where each text's ids start."""
        starts = pretoken_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = range_hashes(prefix_hashes(data), starts, ends)
        ids = self.hash.find(keys)
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, np.searchsorted(starts, offsets)
        distinct, one, place = np.unique(keys[missing], return_index=True, return_inverse=True)
        self.ranks = self.ranks or {token: rank for rank, token in enumerate(self.tokens)}
        raw = data.tobytes()

        def merge(which: np.ndarray) -> list[bytes]:
            pieces = missing[one[which]]
            ranges = zip(starts[pieces].tolist(), ends[pieces].tolist())
            return [np.array(merge_bytes(raw[s:e], self.ranks), np.int32).tobytes() for s, e in ranges]

        merged, merged_at = worker_cache(self.vocabulary).ids(distinct, merge)
        # One table of id ranges: each token of the vocabulary, then the merged pre-tokens.
        size = len(self.tokens)
        ids[missing] = size + place
        table = np.concatenate((np.arange(size, dtype=np.int32), merged))
        found, at = take(table, np.concatenate((np.arange(size), size + merged_at)), ids)
        return found, at[np.searchsorted(starts, offsets)]


Batches = Iterator[pa.RecordBatch]


def _encode(tokens: list[bytes]) -> Callable[[Batches], Batches]:
    """Turns batches of ids and texts into ids and token ids."""
    encoder = Encoder(tokens)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for lo, hi, data, offsets in blocks(batch.column(1)):
                ids, bounds = encoder.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), lists], ["id", "ids"])

    return encode


def _decode(tokens: list[bytes]) -> Callable[[Batches], Batches]:
    """Adds the bytes that the token ids stand for."""
    data, offsets = flat(tokens)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            texts = [take(data, offsets, x.values.to_numpy())[0].tobytes() if x.is_valid and len(x) else b"" for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["id", "ids", "text"])

    return decode


def encoded(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)`` for every row: the token ids of the whole text; none for a null or empty text.

    Strings that name special tokens are ordinary text.  Repeated rows and rows
    without an id are encoded like any other; further columns are not read.
    """
    source = docs.select(F.col(id_col).cast("long"), text_col)
    return source.mapInArrow(_encode(tokens), "id long, ids array<int>").withColumnRenamed("id", id_col)


def decoded(frame: DataFrame, tokens: list[bytes], id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``(id_col, ids_col, text)`` with the bytes that each row's ids stand for; null ids give no bytes."""
    source = frame.select(F.col(id_col).cast("long"), ids_col)
    return source.mapInArrow(_decode(tokens), "id long, ids array<int>, text binary").withColumnsRenamed({"id": id_col, "ids": ids_col})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        listed = [hashlib.sha256(" ".join(map(str, x.values.to_numpy().tolist())).encode()).hexdigest() for x in batch.column(1)]
        texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in batch.column(2)]
        sizes = pa.compute.list_value_length(batch.column(1)).cast(pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(listed), pa.array(texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encode_round_trip(spark, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokens = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, decode = _encode(tokens), _decode(tokens)
    # One Python worker does all three steps; a step of its own would need another one.
    source = read_table(spark, sf_dir, "documents").select(F.col("doc_id").cast("long"), "text")
    return source.mapInArrow(lambda batches: _digests(decode(encode(batches))), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
