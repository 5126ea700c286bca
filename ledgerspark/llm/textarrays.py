"""Hashing the words and byte ranges of many texts at once with numpy.

The operators that look for repeated content run these helpers inside Arrow
batches.  A batch is cut into blocks of about ``BLOCK_BYTES`` so that the
temporary arrays stay small; one text longer than that forms its own block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
# For steps that set nothing up for each block: their temporary arrays then fit into a processor's cache.
SMALL_BLOCK = 1 << 18
SHINGLE_WORDS = 5
# Shingle ids keep this many bits, so that a rarity class fits above them.
SHINGLE_BITS = 58

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = np.random.default_rng(7).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_CODES = _BYTE_CODES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on all."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw, offsets


def blocks(texts: pa.Array, target: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of consecutive runs of texts of about ``target`` bytes.

    ``last`` is exclusive and ``offsets`` count from the start of the run.
    """
    if not len(texts):
        return
    raw, offsets = string_buffers(texts)
    lo = 0
    while lo < len(texts):
        hi = int(np.searchsorted(offsets, offsets[lo] + target, side="right")) - 1
        hi = min(max(hi, lo + 1), len(texts))
        yield lo, hi, raw[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def prefix_hashes(data: np.ndarray, codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """Running polynomial sums: any range's hash comes from two of them, see ``range_hashes``."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes[data] * powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def lower_prefix_hashes(data: np.ndarray) -> np.ndarray:
    """The same with A-Z taken as a-z."""
    return prefix_hashes(data, _LOWER_CODES)


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of every byte range; equal bytes give equal hashes wherever they stand."""
    inverse = powers(len(sums))[1]
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + lengths)


def word_ranges(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block start and end: runs of bytes not marked in ``between``.

    Unless given, that marks space and the control characters 9 to 13.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    word = ~between[data]
    inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    begins[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[inner - 1] = word[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a block, A-Z lower-cased, and the index of each word's text."""
    starts, ends = word_ranges(data, offsets)
    return range_hashes(lower_prefix_hashes(data), starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words, text borders not regarded."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    factor = 1
    for k in range(size):
        factor = (factor * int(_BASE) + 2 * k) % (1 << 64)
        out += words[k : k + n] * np.uint64(factor | 1)
    return mix(out)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text of a block: ids in ascending order, and their offsets.

    A text with fewer than ``size`` words has its whole sequence as its one
    shingle; a text without words has none.
    """
    words, owner = word_hashes(data, offsets)
    n_texts = len(offsets) - 1
    counts = np.bincount(owner, minlength=n_texts)
    first = np.concatenate(([0], np.cumsum(counts)))
    grams = gram_hashes(words, size)
    inside = owner[: len(grams)] == owner[size - 1 :] if len(grams) else np.zeros(0, bool)
    ids, of = grams[inside], owner[: len(grams)][inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([gram_hashes(words[first[k] : first[k + 1]], int(counts[k]))[0] ^ np.uint64(int(counts[k])) for k in short], np.uint64)
        ids, of = np.concatenate((ids, whole)), np.concatenate((of, short))
        order = np.argsort(of, kind="stable")
        ids, of = ids[order], of[order]
    ids = ids >> np.uint64(64 - SHINGLE_BITS)
    bounds = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=n_texts))))
    for k in range(n_texts):
        ids[bounds[k] : bounds[k + 1]].sort()
    fresh = np.ones(len(ids), bool)
    fresh[1:] = (ids[1:] != ids[:-1]) | (of[1:] != of[:-1])
    return ids[fresh], np.concatenate(([0], np.cumsum(np.bincount(of[fresh], minlength=n_texts))))
