"""Packing of tokenised documents into training sequences of a fixed length.

How pieces combine depends on their lengths alone, and there are at most as many lengths as a
sequence has tokens. So the plan is made from the count of each length: pieces above a third of a
sequence are matched first, at most two to a sequence, each with the longest partner that fits;
shorter pieces then go, longest first, to the smallest gap that holds them. The plan gives runs of
equal pieces their places; each piece looks its own up by its number among those of its length.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm.columns import few_texts_at_once, numbered, text_or_empty
from staylens.llm.vectors import Chunk, chunks, word_hashes, words

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: New words encoded in one call, whose results take far more memory than their ids.
ENCODED_TOGETHER = 1 << 12


#: Sets the tokenizer's own tokens apart from equal words in other case.
_OWN_TOKEN = np.uint64(0x9E3779B97F4A7C15)
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[c for c in range(33, 127) if not _ALNUM[c] and c != ord("'")]] = True


def _token_cuts(data: np.ndarray) -> np.ndarray:
    """Bytes between a letter or digit and a punctuation mark, where the tokenizer always splits.

    Apostrophes are no such place, as they can belong to a contraction; nor are characters beyond
    Latin-1 letters, which may be of either kind.
    """
    follows = np.concatenate((data[1:], [0]))
    accented = (data == 0xC3) & (follows != 0x97) & (follows != 0xB7)  # first byte of a Latin-1 letter
    begins = _ALNUM[data] | accented
    ends = _ALNUM[data] | np.concatenate(([False], accented[:-1]))
    mark = _MARK[data]
    cuts = np.zeros(len(data), bool)
    cuts[1:] = (ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:])
    return cuts


class WordTokens:
    """Token ids of texts, each distinct word encoded once.

    For tokenizers that ignore the case of A-Z, drop white space and never join letters or digits with
    punctuation marks or across white space. Tokens added to the vocabulary, such as ``<|endoftext|>``,
    are words of their own wherever a text has them in exact case.
    """

    def __init__(self, path: str, most_words: int = 1 << 19) -> None:
        self.tokenizer, self.most_words = Tokenizer.from_file(path), most_words
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in added)) if added else None
        self._forget()

    def _forget(self) -> None:
        self.known = np.full(1, 2**64 - 1, np.uint64)  # no word's hash lies beyond the last
        self.start, self.length = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        data = chunk.data.tobytes()
        new = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        few = (new[k : k + ENCODED_TOGETHER] for k in range(0, len(new), ENCODED_TOGETHER))
        encoded = [e.ids for words in few for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, encoded), np.int64, len(encoded))
        total = int(length.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.used], np.zeros(self.used + 2 * total, np.uint32)))
        self.ids[self.used : self.used + total] = np.fromiter(chain.from_iterable(encoded), np.uint32, total)
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.used += total

    def _added_tokens(self, chunk: Chunk) -> np.ndarray:
        """Start and end of each added token that lies inside one text."""
        data = chunk.data.tobytes()
        if self.added is None or not self.added.search(data):
            return np.zeros((0, 2), np.int64)
        texts = zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist(), strict=True)
        return np.array([m.span() for a, b in texts for m in self.added.finditer(data, a, b)], np.int64).reshape(-1, 2)

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a chunk's texts in order, and where each text's begin (one more at the end)."""
        cuts, added = _token_cuts(chunk.data), self._added_tokens(chunk)
        for start, end in added:
            cuts[start + 1 : end] = False
        cuts[added[added < len(cuts)]] = True
        spans = words(chunk, cuts)
        if not len(spans.starts):
            return np.zeros(0, np.uint32), np.zeros(len(spans.first), np.int64)
        hashes = word_hashes(chunk, spans)
        hashes[np.searchsorted(spans.starts, added[:, 0])] ^= _OWN_TOKEN
        if len(self.known) > self.most_words:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        unknown = np.flatnonzero(self.known[at] != hashes)
        if len(unknown):
            new, first = np.unique(hashes[unknown], return_index=True)
            first = unknown[first]
            self._learn(chunk, spans.starts[first], spans.ends[first], new)
            at = np.searchsorted(self.known, hashes)
        length = self.length[at]
        ends = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(self.start[at] - ends[:-1], length) + np.arange(ends[-1])]
        return ids, ends[spans.first]


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for ``documents(doc_id, text)``.

    A document is its text's ids followed by ``END_ID``; a null or empty text is that id alone. Only
    a document longer than ``capacity`` is cut, into pieces of that length and a rest. ``ids`` holds a
    piece's token ids as little-endian unsigned 32-bit numbers.
    """

    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = WordTokens(tokenizer_path)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column("text")):
                ids, first = tokens.encode(chunk)
                ids = np.insert(ids, first[1:], END_ID).astype("<u4")
                first = first + np.arange(len(first))
                pieces = -(-np.diff(first) // capacity)
                text = np.repeat(np.arange(len(pieces)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(np.diff(first)[text] - start, capacity)
                ends = np.concatenate(([0], np.cumsum(4 * length))).astype(np.int64)
                packed = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids[chunk.start : chunk.stop][text], pa.int64()),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        packed.cast(pa.binary()),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenised, "doc_id long, piece int, start long, length long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Places for pieces given how many there are of each length (1 to ``capacity``).

    Each entry (length, number, sequence, offset) says where a run of pieces starts: the piece with
    that number among those of its length lies at ``offset`` of ``sequence``, the next piece at the
    same offset of the next sequence, and so on until the length's next entry.
    """
    left = {n: count for n, count in counts.items() if count}
    used: dict[int, int] = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}
    open_gaps: list[int] = []
    sequences = 0

    def place(n: int, count: int, sequence: int, offset: int) -> None:
        places.append((n, used[n], sequence, offset))
        used[n] += count
        left[n] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        n = large[-1]
        if not left[n]:
            large.pop()
            continue
        fits = bisect_left(large, capacity - n + 1) - 1
        while fits >= 0 and not left[large[fits]]:
            large.pop(fits)
            fits -= 1
        partner = large[fits] if fits >= 0 else 0
        if partner == n and left[n] == 1:
            partner = next((m for m in reversed(large[:fits]) if left[m]), 0)
        count = left[n] if not partner else left[n] // 2 if partner == n else min(left[n], left[partner])
        place(n, count, sequences, 0)
        if partner:
            place(partner, count, sequences, n)
        leave(capacity - n - partner, sequences, count)
        sequences += count

    for n in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[n]:
            at = bisect_left(open_gaps, n)
            if at == len(open_gaps):
                opened = -(-left[n] // (capacity // n))
                leave(capacity, sequences, opened)
                sequences += opened
                continue
            gap = open_gaps[at]
            sequence, count = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            each = min(gap // n, left[n])  # pieces of one length fill a gap until none fits
            filled = min(count, left[n] // each)
            for i in range(each):
                place(n, filled, sequence, capacity - gap + i * n)
            leave(gap - each * n, sequence, filled)
            leave(gap, sequence + filled, count - filled)
    return places


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with ``sequence_id`` and ``offset``, its place in a sequence.

    Sequences are numbered from 0 and have no gaps before their end. Lengths are 1 to ``capacity``.
    """
    pieces = numbered(pieces, ["length"], ["doc_id", "piece"], "_number").checkpoint()
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 4)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        n, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        plan = shared.value
        at = np.searchsorted((plan[:, 0] << 48) + plan[:, 1], (n << 48) + number, "right") - 1
        sequence = plan[at, 2] + number - plan[at, 1]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(plan[at, 3])], ["sequence_id", "offset"])

    return pieces.withColumn("_place", place("length", "_number")).select("*", "_place.*").drop("_place", "_number")


@few_texts_at_once
def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The place of every piece of ``documents`` in a training sequence, with a checksum of its ids."""
    pieces = token_pieces(documents, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences, with the tokenizer from the folder ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
