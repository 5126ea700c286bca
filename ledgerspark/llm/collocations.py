"""Phrases whose words occur together far more often than apart.

Phrases are counted on a prefix-free parse instead of on the texts.  Where the
hash of ``OVERLAP`` consecutive words triggers, a chunk ends and the next one
starts; chunks overlap by those words.  The same passage therefore gives the
same chunks wherever it stands, and the distinct chunks with their frequencies
form a dictionary.  Phrases are counted inside the chunks of the dictionary,
times the chunk's frequency.  A phrase belongs to the chunk that owns its first
word, so phrases in an overlap count once.

Only frequent phrases matter, and every part of one is frequent too.  So longer
phrases are only counted where all their parts may be frequent, which a bit
map of the shorter ones tells; a wrong hit there costs work, not correctness.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.textarrays import blocks, gram_hashes, lower_prefix_hashes, mix, prefix_hashes, range_hashes, string_buffers, word_ranges
from ledgerspark.session import materialize
from ledgerspark.tables import read_table

LONGEST = 4
OVERLAP = LONGEST - 1
# One of so many word windows triggers.
TRIGGER = 16
LEAST = 30
TOP = 2000
# A phrase is part of a longer one if that has at least this share of its occurrences, in per cent.
PART_OF = 80
SCORE = 2_000_000
# Bits of the map of frequent phrases for each of them, and the most as a power of two (16 MB for every task).
BITS_EACH, MOST_BITS = 16, 27
COUNT_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PIECE_END, _BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN[:] = _PIECE_END
_BETWEEN[[0x20, 0x09]] = True


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte ranges one after the other, and the offsets of each."""
    sizes = ends - starts
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    return data[np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    values, bounds = _joined(data, starts, ends)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(values)).cast(pa.string())


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The chunks of a block of texts: index of the text, number of words owned, and the words joined by spaces."""
    starts, ends = word_ranges(data, offsets, _BETWEEN)
    n = len(starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.string())
    owner = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.cumsum(_PIECE_END[data])[starts]
    first = np.append(True, (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1]))
    piece = np.cumsum(first) - 1
    piece_end = np.append(np.flatnonzero(first)[1:], n)
    windows = gram_hashes(range_hashes(lower_prefix_hashes(data), starts, ends), OVERLAP)
    inside = piece[: len(windows)] == piece[n - len(windows) :]
    first[: len(windows)] |= inside & (windows % np.uint64(TRIGGER) == 0)
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], n)
    stop = np.minimum(end + OVERLAP, piece_end[piece[begin]])
    # Each word with the byte behind it, which becomes a space.
    words, at = _joined(np.append(_LOWER[data], np.uint8(32)), starts, ends + 1)
    words[at[1:] - 1] = 32
    return owner[begin], end - begin, _strings(words, at[begin], at[stop] - 1)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, _, data, offsets in blocks(batch.column(1)):
            owner, owned, texts = chunks(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + lo)), pa.array(owned.astype(np.int32)), texts], ["lang", "owned", "chunk"])


def chunk_dictionary(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, owned, chunk, n)``: the distinct chunks and how often each occurs."""
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    parsed = docs.select(lang.alias("lang"), F.col(text_col).alias("text")).mapInArrow(_parse, "lang string, owned int, chunk string")
    return parsed.groupBy("lang", "owned", "chunk").agg(F.count(F.lit(1)).alias("n"))


def _count(sizes: list[int], part: int, known: np.ndarray | None):
    """Counts the phrases of the given sizes whose parts of ``part`` words are all marked in the bit map ``known``."""

    def phrases(batch: pa.RecordBatch, lo: int, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray) -> Iterator[pa.RecordBatch]:
        owned, times = (batch.column(k).to_numpy() for k in (1, 3))
        starts, ends = word_ranges(data, offsets)
        chunk = np.searchsorted(offsets, starts, side="right") - 1
        position = np.arange(len(starts)) - np.searchsorted(starts, offsets)[chunk]
        mine = position < owned[lo + chunk]
        sums = prefix_hashes(data)
        if known is not None:
            marked = _marked(known, range_hashes(sums, starts[: len(starts) - part + 1], ends[part - 1 :]))
        for size in sizes:
            n = max(0, len(starts) - size + 1)
            fits = mine[:n] & (chunk[:n] == chunk[size - 1 : size - 1 + n])
            if known is not None:
                for k in range(size - part + 1):
                    fits &= marked[k : k + n]
            at = np.flatnonzero(fits)
            keys = range_hashes(sums, starts[at], ends[at + size - 1]) ^ langs[lo + chunk[at]]
            _, one, place = np.unique(keys, return_index=True, return_inverse=True)
            found = at[one]
            counts = np.zeros(len(one), np.int64)
            np.add.at(counts, place, times[lo + chunk[at]])
            columns = [batch.column(0).take(pa.array(lo + chunk[found])), pa.array(np.full(len(found), size, np.int32))]
            columns += [_strings(data, starts[found], ends[found + size - 1]), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, offsets = string_buffers(batch.column(0))
            langs = mix(range_hashes(prefix_hashes(names), offsets[:-1], offsets[1:]))
            for lo, _, data, offsets in blocks(batch.column(2), COUNT_BYTES):
                yield from phrases(batch, lo, data, offsets, langs)

    return count


def _marked(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys % np.uint64(64 * len(known))
    return (known[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def bit_map(phrases: DataFrame) -> np.ndarray:
    """A bit for the hash of every phrase, in words of 64; its size follows their number up to a bound."""
    bits = 1 << min(MOST_BITS, max(6, (BITS_EACH * phrases.count()).bit_length()))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                place = range_hashes(prefix_hashes(data), offsets[:-1], offsets[1:]) % np.uint64(bits)
                values = np.uint64(1) << (place & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((place >> np.uint64(6)).astype(np.int32)), pa.array(values.view(np.int64))], ["word", "value"])

    marks = phrases.select("phrase").mapInArrow(mark, "word int, value long").groupBy("word").agg(F.bit_or("value").alias("value")).toArrow()
    known = np.zeros(bits // 64, np.uint64)
    known[marks.column("word").to_numpy()] = marks.column("value").to_numpy().view(np.uint64)
    return known


def frequent_phrases(dictionary: DataFrame, least: int) -> DataFrame:
    """``(lang, size, phrase, f)`` for all phrases of up to ``LONGEST`` words that occur ``least`` times or more."""

    def frequent(sizes: list[int], shorter: DataFrame | None, part: int = 1) -> DataFrame:
        counter = _count(sizes, part, None if shorter is None else bit_map(shorter))
        counted = dictionary.select("lang", "owned", "chunk", "n").mapInArrow(counter, "lang string, size int, phrase string, f long")
        return materialize(counted.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least), "phrases")

    words = frequent([1], None)
    pairs = frequent([2], words)
    return words.unionByName(pairs).unionByName(frequent(list(range(3, LONGEST + 1)), pairs, 2))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z are lower-cased; texts are cut at ``. , ; : ! ?`` and line ends, and
    phrases never cross a cut.  Cutting a phrase in two gives a score: ``SCORE``
    times its ``a`` occurrences, divided by those of its parts, ``l + r``.  The
    lowest-scoring cut counts.  Phrases that mostly occur inside one longer
    phrase are left out.  Ties go to the more frequent phrase, then to the
    first in byte order.  ``n`` counts all words of the language.

    Rows without a language form the language ``und``; a null text counts as
    empty; repeated rows count as often as they occur.  Further columns are not
    read.
    """
    dictionary = materialize(chunk_dictionary(docs, lang_col, text_col), "chunks")
    totals = dictionary.groupBy("lang").agg(F.sum(F.col("owned") * F.col("n")).alias("n"))
    known = frequent_phrases(dictionary, least)
    parts = known.select("lang", "phrase", "f")
    longer = known.where("size > 1")

    cuts = longer.select("lang", "size", "phrase", F.col("f").alias("a"), F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr(f"CAST(a AS DECIMAL(20, 0)) * {SCORE}BD div (l + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    within = longer.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("whole"))
    alone = scored.join(within, ["lang", "phrase"], "left").where(F.coalesce(F.col("whole") * 100 < F.col("a") * PART_OF, F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    # One row for each language.
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The collocations of every language of all documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
