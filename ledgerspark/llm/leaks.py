"""Documents that contain benchmark texts, found by greedy string tiling.

A document and a benchmark text are compared when they share a seed of a few
consecutive words.  Tiling then marks their longest common passages, longest
first and without overlap.  A running Karp-Rabin search finds the longest
length at which both still share an unmarked word run, by hashes of all such
runs.  The marked share of the benchmark text decides, so a text that is
quoted in another order is still caught.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.textarrays import SHINGLE_WORDS, SMALL_BLOCK, blocks, gram_hashes, mix, powers, range_hashes, word_hashes
from ledgerspark.tables import read_table

# Benchmark text that goes to every task at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16 << 20
# Rows that are filtered at a time.
ROWS = 1000


def tiled_words(text: np.ndarray, pattern: np.ndarray, least: int) -> int:
    """Words of ``pattern`` that common passages of at least ``least`` words with ``text`` cover.

    Both are arrays of word hashes.  Passages are marked greedily, longest
    first, of equally long ones the first in ``text``, then in ``pattern``.
    Every length costs a few passes over both, however often words repeat.
    """
    sides = text, pattern
    free = [np.ones(len(words), bool) for words in sides]
    sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words) * powers(len(words) + 1)[0][:-1]))) for words in sides]

    def runs(side: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``size`` words that hold no marked one."""
        marked = np.concatenate(([0], np.cumsum(~free[side])))
        starts = np.flatnonzero(marked[size:] == marked[:-size])
        return starts, range_hashes(sums[side], starts, starts + size)

    longest = min(len(text), len(pattern))
    while longest >= least:
        # A shared run of some length holds shared runs of every smaller one.
        size = least - 1
        while size < longest:
            middle = (size + longest + 1) // 2
            if np.isin(runs(1, middle)[1], runs(0, middle)[1]).any():
                size = middle
            else:
                longest = middle - 1
        if size < least:
            break
        places = defaultdict(deque)
        for start, key in zip(*(x.tolist() for x in runs(1, size))):
            places[key].append(start)
        starts, keys = runs(0, size)
        shared = np.isin(keys, np.fromiter(places, np.uint64, len(places)))
        for i, key in zip(starts[shared].tolist(), keys[shared].tolist()):
            if not free[0][i : i + size].all():
                continue
            while places[key]:
                j = places[key].popleft()
                if free[1][j : j + size].all():
                    free[0][i : i + size] = False
                    free[1][j : j + size] = False
                    break
        longest = size - 1
    return int((~free[1]).sum())


def _search(patterns: list[tuple[int, np.ndarray]], seed_words: int, threshold: float):
    seeds = defaultdict(list)  # by seed length: hashes and pattern numbers
    for number, (_, words) in enumerate(patterns):
        size = min(seed_words, len(words))
        keys = gram_hashes(words, size)
        seeds[size].append((keys, np.full(len(keys), number)))
    tables = {}
    for size, parts in seeds.items():
        keys, numbers = (np.concatenate(p) for p in zip(*parts))
        order = np.argsort(keys, kind="stable")
        tables[size] = keys[order], numbers[order]

    def search(texts: pa.Array) -> tuple[list[int], list[int], list[float]]:
        rows, items, shares = [], [], []
        for lo, _, data, offsets in blocks(texts, SMALL_BLOCK):
            words, owner = word_hashes(data, offsets)
            for size, (keys, numbers) in tables.items():
                grams = gram_hashes(words, size)
                place = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                at = np.flatnonzero((keys[place] == grams) & (owner[: len(grams)] == owner[size - 1 :]))
                for k in np.split(at, np.flatnonzero(np.diff(owner[at])) + 1) if len(at) else []:
                    # Only words under a seed can be tiled; a gap keeps passages apart.
                    under = np.unique(k[:, None] + np.arange(size))
                    gaps = np.flatnonzero(np.diff(under) > 1) + 1
                    near = np.insert(words[under], gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))
                    ends = np.searchsorted(keys, grams[k], side="right")
                    for number in np.unique(np.concatenate([numbers[p:e] for p, e in set(zip(place[k].tolist(), ends.tolist()))])).tolist():
                        item, pattern = patterns[number]
                        share = tiled_words(near, pattern, size) / len(pattern)
                        if share >= threshold:
                            rows.append(lo + int(owner[k[0]]))
                            items.append(item)
                            shares.append(share)
        return rows, items, shares

    return search


def _searches(benchmark: DataFrame, item_col: str, text_col: str, seed_words: int, threshold: float) -> Iterator[Callable]:
    """One search for each block of the benchmark, which are of a bounded size."""
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()  # about BENCHMARK_BYTES
        texts = [(r["item"], np.frombuffer(r["text"].encode(), np.uint8)) for r in rows]
        patterns = [(item, word_hashes(data, np.array([0, len(data)]))[0]) for item, data in texts]
        yield _search([p for p in patterns if len(p[1])], seed_words, threshold)


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    seed_words: int = SHINGLE_WORDS,
    threshold: float = 0.8,
) -> DataFrame:
    """``(id_col, item_col, coverage)`` for each document that covers ``threshold`` of a benchmark text or more.

    Words are split at white space and A-Z are lower-cased.  A benchmark text
    shorter than a seed has to occur whole.  Null, empty and blank texts match
    nothing.  Repeated rows of either table repeat their matches, with a null
    id where they have none.  The benchmark is read in blocks of a bounded size.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def matches(search: Callable) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, items, shares = search(batch.column(1))
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "item", "coverage"])

        return source.mapInArrow(run, "id long, item long, coverage double")

    found = reduce(DataFrame.unionByName, map(matches, _searches(benchmark, item_col, item_text_col, seed_words, threshold)))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def without_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    seed_words: int = SHINGLE_WORDS,
    threshold: float = 0.8,
) -> DataFrame:
    """The rows of ``docs`` that ``benchmark_leaks`` finds nothing in, whatever their ids."""
    text = [c.lower() for c in docs.columns].index(text_col.lower())

    def clean(search: Callable) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(0, batch.num_rows, ROWS):
                    part = batch.slice(k, ROWS)
                    keep = np.ones(part.num_rows, bool)
                    keep[search(part.column(text))[0]] = False
                    yield part.filter(pa.array(keep))

        return run

    for search in _searches(benchmark, item_col, item_text_col, seed_words, threshold):
        docs = docs.mapInArrow(clean(search), docs.schema)
    return docs


def leaked_documents(spark, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark texts, with the share of each text they cover."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
