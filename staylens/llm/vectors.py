"""Words, shingles and n-grams of whole Arrow batches of texts as numpy arrays.

A batch's texts lie back to back in one UTF-8 buffer, so words, hashes and n-grams of thousands of
texts come from a few array operations instead of a Python loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text forms a chunk of its own. Arrays made on the way take
#: some thirty times as much, and a Python worker keeps that memory.
CHUNK_BYTES = 1 << 18
#: Counted codes that are merged at a time, as merging takes several times their memory.
MERGED_TOGETHER = 1 << 16

_ODD = 0x9E3779B97F4A7C15
_BASE = 0x2545F4914F6CDD1D


class Chunk(NamedTuple):
    """Consecutive texts of a batch: rows [start, stop), their bytes and each text's offsets."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow string array in order, a null text as an empty one."""
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield Chunk(start, stop, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        start = stop


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every output bit depends on every input bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class _Powers:
    """Powers of the word hash's base and of its inverse, extended as longer chunks come."""

    forward = np.ones(1, np.uint64)
    inverse = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("forward", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.forward[:n], cls.inverse[:n]


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a chunk: byte spans, and for each text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(chunk: Chunk, cuts: np.ndarray | None = None) -> Words:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and return.

    ``cuts`` may mark bytes at which a new word begins in any case.
    """
    data, offsets = chunk.data, chunk.offsets
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(len(offsets), np.int64))
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)  # a text's end also ends its last word
    cut[offsets] = True
    if cuts is not None:
        cut[:-1] |= cuts
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def word_hashes(chunk: Chunk, spans: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``lower``, A-Z count as a-z."""
    if not len(spans.starts):
        return np.zeros(0, np.uint64)
    forward, inverse = _Powers.upto(len(chunk.data) + 1)
    data = _LOWER[chunk.data] if lower else chunk.data
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forward[:-1], out=sums[1:])
    return mixed((sums[spans.ends] - sums[spans.starts]) * inverse[spans.starts])


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive word hashes (the caller leaves out runs across texts).

    The places' factors are unrelated numbers: with evenly spaced ones, runs of the same few words in
    another order often had equal sums.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - n + 1, n, np.uint64)
    for i, factor in enumerate(mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)):
        total += hashes[i : len(hashes) - n + 1 + i] * factor
    return mixed(total)


def shingles_per_text(chunk: Chunk, n: int) -> Iterator[np.ndarray]:
    """Each text's word n-grams as hashes, in order; a shorter text's whole sequence is its only one."""
    spans = words(chunk)
    hashes = word_hashes(chunk, spans)
    runs = shingle_hashes(hashes, n)
    for a, b in zip(spans.first[:-1], spans.first[1:], strict=True):
        yield runs[a : b - n + 1] if b - a >= n else shingle_hashes(hashes[a:b], b - a) if b > a else runs[:0]


def letters(data: np.ndarray) -> np.ndarray:
    """Bytes with everything but ASCII letters and non-ASCII characters turned into spaces."""
    return _LETTERS[data]


_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def byte_grams(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """n-grams of bytes packed into integers, and which of them lie inside one text.

    The i-th n-gram starts at byte i. Also left out are n-grams with two spaces in a row.
    """
    size = len(data) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    codes = np.zeros(size, np.uint64)
    for i in range(n):
        codes <<= np.uint64(8)
        codes |= data[i : size + i]
    valid = np.ones(len(data) + 1, bool)
    for back in range(1, n):
        valid[np.maximum(offsets[1:] - back, 0)] = False
    space = data == 0x20
    double = space[:-1] & space[1:]
    for i in range(n - 1):
        valid[:size] &= ~double[i : size + i]
    return codes, valid[:size]


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values that start inside each text; values past the last start count as absent."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return np.diff(total[np.minimum(offsets, len(values))])


class GramCounts:
    """Counts of integer codes, merged as they come so that memory follows the distinct codes.

    With ``drop_single``, each merge also forgets codes seen once, which bounds memory where most are.
    """

    def __init__(self, merge_at: int = 1 << 20, drop_single: bool = False) -> None:
        self.drop_single = drop_single
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.held, self.merge_at = 0, merge_at

    def add(self, codes: np.ndarray) -> None:
        found, counts = np.unique(codes, return_counts=True)
        self.parts.append((found, counts.astype(np.int64)))
        self.held += len(found)
        if self.held > self.merge_at:
            found, counts = self.merged(2 if self.drop_single else 1)
            self.parts, self.held = [(found, counts)], len(found)
            self.merge_at = max(self.merge_at, 2 * self.held)

    def merged(self, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        codes, counts = zip((np.zeros(0, np.uint64), np.zeros(0, np.int64)), *self.ranges(least), strict=True)
        return np.concatenate(codes), np.concatenate(counts)

    def ranges(self, least: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The codes counted at least so often, in order, and their counts, for one range of codes after another.

        A range has about ``MERGED_TOGETHER`` of the codes held.
        """
        if not self.held:
            return
        largest = max((codes for codes, _ in self.parts), key=len)
        n = min(-(-self.held // MERGED_TOGETHER), len(largest))
        edges = largest[np.arange(1, n) * len(largest) // n]
        cuts = [[0, *np.searchsorted(codes, edges).tolist(), len(codes)] for codes, _ in self.parts]
        for i in range(n):
            codes = np.concatenate([c[cut[i] : cut[i + 1]] for (c, _), cut in zip(self.parts, cuts, strict=True)])
            counts = np.concatenate([k[cut[i] : cut[i + 1]] for (_, k), cut in zip(self.parts, cuts, strict=True)])
            found, where = np.unique(codes, return_inverse=True)
            counts = np.bincount(where, counts, len(found)).astype(np.int64)
            yield found[counts >= least], counts[counts >= least]
