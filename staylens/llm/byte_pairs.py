"""Byte-pair encoding of texts into token ids, and decoding of ids, with recursive queries.

A text is cut into pieces by the tokenizer's split pattern. Each different piece is encoded once per task,
in DuckDB: its bytes are rows of a word, a place and a token. A recursive query joins neighbouring tokens
with the table of merges and contracts each word's leftmost pair of the least rank, until no pair is left.
Decoding joins ids with the vocabulary and puts their bytes together again in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import text_or_empty
from staylens.llm.vectors import Chunk, chunks

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are cut into pieces that are encoded on their own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Bytes of pieces that one recursive query encodes, and of text that one query decodes.
QUERY_BYTES = 1 << 18
DECODED_BYTES = 1 << 22
#: A longer piece has all places of its least pair contracted in one step, as it may need very many.
LONG_PIECE = 63
#: Steps of a query on long pieces; another query goes on from there. This bounds what a query holds.
LONG_STEPS = 32
#: Different text segments whose ids a task remembers.
KNOWN_SEGMENTS = 1 << 20

# A pair's rank, place and first token's size are one number, whose least one names the pair to contract.
_MERGED_PIECES = """
WITH RECURSIVE state AS (
  SELECT 0 AS step, word, place, token FROM pieces
  UNION ALL (
  WITH pairs AS (
    SELECT *, lead(token) OVER everything AS follows, lead(word) OVER everything AS next_word
    FROM state WINDOW everything AS (ORDER BY word, place)),
  best AS (
    SELECT word, min(merged * 4096 + place * 64 + size) AS best
    FROM pairs JOIN merges ON token = first AND follows = second WHERE next_word = word GROUP BY word)
  SELECT step + 1, word, place, CASE WHEN place = (best >> 6) & 63 THEN best >> 12 ELSE token END
  FROM state JOIN best USING (word) WHERE place <> ((best >> 6) & 63) + (best & 63)))
SELECT word, place, token
FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step) ORDER BY word, place
"""

# Of pairs that overlap, as in a row of equal tokens, every second one is contracted, from the left.
_MERGED_LONG_PIECES = f"""
WITH RECURSIVE state AS (
  SELECT 0 AS step, word, place, token FROM pieces
  UNION ALL (
  WITH pairs AS (
    SELECT *, lead(token) OVER w AS follows, row_number() OVER w AS n FROM state WINDOW w AS (PARTITION BY word ORDER BY place)),
  ranked AS (
    SELECT pairs.*, merged, min(merged) OVER (PARTITION BY word) AS best
    FROM pairs LEFT JOIN merges ON token = first AND follows = second),
  streaks AS (
    SELECT *, n - coalesce(max(CASE WHEN merged IS DISTINCT FROM best THEN n END) OVER (PARTITION BY word ORDER BY n), 0) AS streak
    FROM ranked WHERE best IS NOT NULL),
  seen AS (SELECT *, coalesce(lag(streak % 2) OVER (PARTITION BY word ORDER BY n), 0) = 1 AS gone FROM streaks)
  SELECT step + 1, word, place, CASE WHEN streak % 2 = 1 THEN best ELSE token END
  FROM seen WHERE NOT gone AND step < {LONG_STEPS}))
SELECT word, place, token, max(step) OVER () AS steps
FROM state QUALIFY step = max(step) OVER (PARTITION BY word) ORDER BY word, place
"""

_DECODED = """
SELECT document, unhex(array_to_string(list(bytes ORDER BY place), '')) AS decoded
FROM tokens JOIN vocabulary USING (token) GROUP BY document ORDER BY document
"""


class Vocabulary(NamedTuple):
    """The ids of all tokens, those of single bytes, and a database with the tables of merges and tokens."""

    ranks: dict[bytes, int]
    single: np.ndarray
    database: duckdb.DuckDBPyConnection


@cache
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file with a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    database = duckdb.connect(config={"threads": 1})
    halves = ((t[:i], t[i:], rank) for t, rank in ranks.items() for i in range(1, len(t)))
    rows = [(ranks[a], ranks[b], rank, len(a)) for a, b, rank in halves if a in ranks and b in ranks]
    rows = np.array(rows, np.int32).reshape(-1, 4)
    merges = pa.table(dict(zip(["first", "second", "merged", "size"], rows.T, strict=True)))
    tokens = pa.table({"token": pa.array(list(ranks.values()), pa.int32()), "bytes": [t.hex() for t in ranks]})
    for name, table in (("merges", merges), ("vocabulary", tokens)):
        database.register("given", table)
        database.execute(f"CREATE TABLE {name} AS FROM given")
    single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
    return Vocabulary(ranks, single, database)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, pa.int32()))


def _merged(pieces: list[bytes], known: Vocabulary) -> pa.ListArray:
    """The token ids of each piece."""
    sizes = np.array([len(p) for p in pieces])
    tokens = known.single[np.frombuffer(b"".join(pieces), np.uint8)]
    words = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    places = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    long = sizes.max() > LONG_PIECE
    while True:
        known.database.register("pieces", pa.table({"word": words, "place": places.astype(np.int32), "token": tokens}))
        found = known.database.sql(_MERGED_LONG_PIECES if long else _MERGED_PIECES).to_arrow_table()
        words, places, tokens = (found[name].to_numpy() for name in ("word", "place", "token"))
        if not long or found["steps"][0].as_py() < LONG_STEPS:
            return _lists(tokens, np.bincount(words, minlength=len(sizes)))


def piece_ids(pieces: list[bytes], known: Vocabulary) -> pa.ListArray:
    """The token ids of each piece: its own if it is a token, else those of its merged bytes."""
    order, held, size, parts = [], [], 0, []
    for i in sorted(range(len(pieces)), key=lambda i: len(pieces[i])):
        if pieces[i] in known.ranks:
            continue
        longer = len(pieces[i]) > LONG_PIECE >= len(pieces[held[0]]) if held else False
        if held and (size + len(pieces[i]) > QUERY_BYTES or longer):
            parts.append(_merged([pieces[k] for k in held], known))
            held, size = [], 0
        held.append(i)
        order.append(i)
        size += len(pieces[i])
    if held:
        parts.append(_merged([pieces[k] for k in held], known))
    whole = [i for i, piece in enumerate(pieces) if piece in known.ranks]
    parts.append(_lists(np.array([known.ranks[pieces[i]] for i in whole], np.int32), np.ones(len(whole), np.int64)))
    return pa.concat_arrays(parts).take(pa.array(np.argsort(np.array(order + whole, np.int64))))


def _segments(chunk: Chunk) -> tuple[pa.Array, np.ndarray]:
    """The chunk cut at the starts of texts and before words behind a space, and each text's first segment.

    A piece never reaches across such a space. Most segments occur often, so few are split into pieces.
    """
    data = chunk.data
    word = (data > 0x20) & (data < 0x7F) | (data >= 0xC3) & (data < 0xE1)  # no white space starts with these bytes
    begins = np.zeros(len(data) + 1, bool)
    begins[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & word[1:]
    begins[chunk.offsets] = True
    starts = np.flatnonzero(begins[:-1])
    ends = np.append(starts, len(data)).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), np.searchsorted(starts, chunk.offsets)


class Encoder:
    """Encodes chunks of texts and remembers the ids of the segments it has seen."""

    def __init__(self, path: str) -> None:
        self.known = vocabulary(path)
        self.segments = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _learn(self, segments: pa.Array) -> None:
        numbers: dict[str, int] = {}
        pieces, sizes = [], []
        for segment in segments.to_pylist():
            found = PIECES.findall(segment.decode())
            pieces += [numbers.setdefault(piece, len(numbers)) for piece in found]
            sizes.append(len(found))
        ids = piece_ids([piece.encode() for piece in numbers], self.known).take(pa.array(pieces, pa.int64()))
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))
        each = np.diff(ends[np.concatenate(([0], np.cumsum(sizes)))])
        self.segments = pa.concat_arrays([self.segments, segments])
        self.ids = pa.concat_arrays([self.ids, _lists(ids.flatten().to_numpy(), each)])

    def encode(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunk's texts, and where each text's begin and end."""
        segments, first = _segments(chunk)
        if not len(segments):
            return np.zeros(0, np.int32), np.zeros(len(chunk.offsets), np.int64)
        coded = segments.dictionary_encode()
        if len(self.segments) > KNOWN_SEGMENTS:
            self.segments, self.ids = self.segments[:0], self.ids[:0]
        places = pc.index_in(coded.dictionary, value_set=self.segments).to_numpy(zero_copy_only=False)
        new = np.isnan(places) if places.dtype.kind == "f" else np.zeros(len(places), bool)
        if new.any():
            places[new] = len(self.segments) + np.arange(np.count_nonzero(new))
            self._learn(coded.dictionary.filter(pa.array(new)))
        found = self.ids.take(pa.array(places.astype(np.int64)[coded.indices.to_numpy()]))
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(found).to_numpy())))
        return found.flatten().to_numpy(), ends[first]


def decoded(ids: np.ndarray, ends: np.ndarray, known: Vocabulary) -> pa.Array:
    """The bytes that the ids between each two of ``ends`` stand for."""
    sizes = np.diff(ends)
    tokens = {"document": np.repeat(np.arange(len(sizes)), sizes), "place": np.arange(len(ids)), "token": ids}
    known.database.register("tokens", pa.table(tokens))
    found = known.database.sql(_DECODED).to_arrow_table()
    out = np.full(len(sizes), b"", object)
    out[found["document"].to_numpy()] = found["decoded"].to_pylist()
    return pa.array(out, pa.binary())


def encode_texts(documents: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents(doc_id, text)``; with ``decode``, also ``decoded``.

    ``ids`` holds the text's token ids as little-endian unsigned 32-bit integers, ``decoded`` the bytes that
    those ids stand for. ``path`` names the file of ranks, which every executor can read. Null and empty
    texts have no ids; repeated rows repeat; other columns are left aside; an empty table gives none.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        for batch in batches:
            for chunk in chunks(batch.column("text"), DECODED_BYTES):
                ids, ends = encoder.encode(chunk)
                raw = ids.astype("<u4").tobytes()
                each = pa.array([raw[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
                columns = {"doc_id": batch.column("doc_id")[chunk.start : chunk.stop], "ids": each}
                if decode:
                    columns["decoded"] = decoded(ids, ends, encoder.known)
                yield pa.RecordBatch.from_pydict(columns)

    columns = "doc_id long, ids binary" + ", decoded binary" * decode
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(encoded, columns)


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, decoded`` for every row of ``encoded(doc_id, ids)``, as :func:`encode_texts` gives them."""

    def all_decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("ids"), DECODED_BYTES):
                ids = np.frombuffer(chunk.data.tobytes(), "<u4").astype(np.int32)
                found = decoded(ids, chunk.offsets // 4, vocabulary(path))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[chunk.start : chunk.stop], found], ["doc_id", "decoded"])

    ids = F.coalesce("ids", F.lit(b"")).alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(all_decoded, "doc_id long, decoded binary")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"), path, decode=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
