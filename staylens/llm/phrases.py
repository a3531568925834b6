"""Collocations of each language: word sequences that occur together far more often than apart.

Phrases of one to four words are counted in two passes, without ever holding all of them:

1. Each task summarises its phrases per hash partition, and the summaries of a partition are merged as
   Misra-Gries summaries. A summary keeps a fixed number of counters, more than the partition's phrase
   occurrences divided by the least frequency. What it forgets is then rarer than that.
2. The survivors set bits in a filter of fixed size. Phrases that pass it are counted exactly by their
   text, and those below the least frequency are dropped.

Each frequent phrase is then cut in two, scored by how often its parts occur, and dropped if a longer
phrase nearly always surrounds it. Both need only phrases that are frequent themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.columns import text_or_empty
from staylens.llm.vectors import Chunk, Words, chunks, mixed, shingle_hashes, word_hashes, words

MOST_WORDS = 4
LEAST_COUNT = 30
MOST_PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"
#: A phrase is dropped when a longer one around it has at least this share of its occurrences, in hundredths.
COVERED_SHARE = 80
SCORE_UNIT = 2_000_000

#: Hash partitions: so many at least, and one more for each so many bytes of text.
LEAST_PARTS = 64
PART_BYTES = 1 << 26
#: Phrase occurrences that a task holds before it summarises them.
HELD = 1 << 21
FILTER_BITS = 27
#: Different phrases whose texts a task holds before it passes on their counts.
HELD_TEXTS = 1 << 20

_PIECES = np.arange(256, dtype=np.uint8)
_PIECES[list(b".,;:!?")] = 0x0A
_LOWER = _PIECES.copy()
_LOWER[65:91] += 32


class Phrases(NamedTuple):
    """All word sequences of one length in a chunk: their hashes and the index of their first word."""

    length: int
    hashes: np.ndarray
    first: np.ndarray


class Sentences(NamedTuple):
    """The words of a chunk, split into pieces at punctuation and line breaks, and their row of the batch."""

    chunk: Chunk
    spans: Words
    row: np.ndarray
    phrases: list[Phrases]


def _language_seeds(langs: pa.Array) -> np.ndarray:
    """A 64-bit value per row that stands for its language."""
    coded = langs.dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in coded.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _sentences(batch: pa.RecordBatch) -> Iterator[Sentences]:
    seeds = _language_seeds(batch.column("lang"))
    for chunk in chunks(batch.column("text")):
        chunk = chunk._replace(data=_PIECES[chunk.data])
        spans = words(chunk)
        breaks = np.zeros(len(chunk.data) + 1, bool)
        breaks[:-1] = (chunk.data >= 0x0A) & (chunk.data <= 0x0D)
        breaks[chunk.offsets] = True
        piece = np.cumsum(breaks, dtype=np.int32)[spans.starts]
        row = np.repeat(np.arange(chunk.start, chunk.stop), np.diff(spans.first))
        hashes, seed = word_hashes(chunk, spans), seeds[row]
        found = []
        for n in range(1, MOST_WORDS + 1):
            first = np.flatnonzero(piece[n - 1 :] == piece[: max(len(piece) - n + 1, 0)])
            found.append(Phrases(n, shingle_hashes(hashes, n)[first] ^ seed[first], first))
        yield Sentences(chunk, spans, row, found)


def _placed(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Each hash as its partition (upper half) and its code there (lower half)."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return (part << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def _packed(values: np.ndarray) -> bytes:
    """32-bit values, compressed with their first bytes together, then their second and so on."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _values(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, with the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    starts = np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1])))
    return codes[starts], np.add.reduceat(counts[order], starts)


class FrequentCodes:
    """A mergeable Misra-Gries summary of weighted codes with ``capacity`` counters.

    After any merges, a code's count is short by at most ``error``, which never exceeds the sum of all
    counts divided by ``capacity + 1``.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.error, self.pending = capacity, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((codes, counts))
        self.pending += len(codes)
        if self.pending > max(self.capacity, 1 << 16):
            self._merge()

    def _merge(self) -> None:
        codes, counts = _summed(*(np.concatenate(column) for column in zip(*self.parts, strict=True)))
        if len(codes) > self.capacity:
            least = len(codes) - self.capacity - 1
            taken = int(np.partition(counts, least)[least])
            self.error += taken
            kept = counts > taken
            codes, counts = codes[kept], counts[kept] - taken
        self.parts, self.pending = [(codes, counts)], 0

    def reaching(self, least: int) -> np.ndarray:
        """Codes that may have a count of ``least`` or more."""
        self._merge()
        codes, counts = self.parts[0]
        return codes[counts + self.error >= least]


def _spots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions of the filter for each place."""
    hashes, last = mixed(keys), np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & last).astype(np.int64), ((hashes >> np.uint64(32)) & last).astype(np.int64)


def frequent_filter(documents: DataFrame, masses: np.ndarray, least: int) -> np.ndarray:
    """A Bloom filter of all phrases of ``documents(lang, text)`` that may occur ``least`` times.

    ``masses`` has the phrase occurrences of each hash partition. The filter has 2**FILTER_BITS bits (16 MB),
    however many phrases there are.
    """
    parts = len(masses)

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            keys = np.concatenate(held)
            held.clear()
            keys.sort()
            edges = np.searchsorted(keys, np.arange(parts + 1, dtype=np.uint64) << np.uint64(32))
            made = []
            for part in np.flatnonzero(np.diff(edges)).tolist():
                codes, counts = np.unique(keys[edges[part] : edges[part + 1]].astype("<u4"), return_counts=True)
                counts = _packed(np.minimum(counts, 2**32 - 1))
                made.append((part, len(codes), _packed(np.diff(codes, prepend=np.uint32(0))), counts))
            names = ["part", "size", "steps", "counts"]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*made, strict=True)], names)

        held, n = [], 0
        for batch in batches:
            for found in _sentences(batch):
                for phrases in found.phrases:
                    held.append(_placed(phrases.hashes, parts))
                    n += len(phrases.hashes)
                if n >= HELD:
                    yield rows()
                    n = 0
        if n:
            yield rows()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, FrequentCodes] = {}
        for batch in batches:
            for part, size, steps, counts in (tuple(x.as_py() for x in row) for row in zip(*batch.columns, strict=True)):
                if part not in summaries:
                    summaries[part] = FrequentCodes(int(masses[part]) // least + 1)
                codes = np.cumsum(_values(steps, size), dtype=np.int64)
                summaries[part].add(codes, _values(counts, size).astype(np.int64))
        for part, summary in summaries.items():
            places = ((part << 32) | summary.reaching(least)).view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(_spots(places)))], ["spot"])

    summaries = documents.mapInArrow(summarised, "part long, size long, steps binary, counts binary")
    spots = summaries.repartition("part").mapInArrow(merged, "spot long").groupBy(F.shiftright("spot", 6).alias("word"))
    rows = spots.agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def _texts(found: Sentences, length: np.ndarray, first: np.ndarray) -> pa.Array:
    """Phrases as lower-case text, their words joined by single spaces."""
    data, spans = _LOWER[found.chunk.data], found.spans
    sizes = spans.ends - spans.starts + 1  # with the space behind each word
    at = np.concatenate(([0], np.cumsum(sizes)))
    joined = np.full(at[-1], 0x20, np.uint8)
    inside = np.ones(at[-1], bool)
    inside[at[1:] - 1] = False
    shift = np.repeat(spans.starts - at[:-1], sizes)
    joined[inside] = data[(np.arange(at[-1]) + shift)[inside]]
    begin, size = at[first], at[first + length] - 1 - at[first]
    ends = np.concatenate(([0], np.cumsum(size)))
    taken = joined[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
    whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(taken)])
    return whole.cast(pa.large_string()).cast(pa.string())


def _as_bytes(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table.combine_chunks())
    return out.getvalue().to_pybytes()


def _added(tables: list[pa.Table]) -> pa.Table:
    """Tables of counts as one, equal phrases added up."""
    found = pa.concat_tables(tables).group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
    return found.select(["lang", "phrase", "words", "n_sum"]).rename_columns(["lang", "phrase", "words", "n"])


def phrase_counts(documents: DataFrame, parts: int, bits: np.ndarray, least: int) -> DataFrame:
    """``lang, phrase, words, n``: all occurrences of the phrases that pass the filter ``bits`` and reach ``least``.

    Inside a task, phrases are told apart by 64-bit hashes; between tasks by their text. A task passes on
    its counts as one compressed table per hash partition, not as a row per phrase.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, np.uint64)
        texts: list[pa.RecordBatch] = []
        order: list[np.ndarray] = []
        counts: list[tuple[np.ndarray, np.ndarray]] = []

        def rows() -> pa.RecordBatch:
            codes, n = _summed(*(np.concatenate(column) for column in zip(*counts, strict=True)))
            of_text = np.concatenate(order)
            part = (_placed(of_text, parts) >> np.uint64(32)).astype(np.int64)
            by_part = np.argsort(part, kind="stable")
            table = pa.Table.from_batches(texts).append_column("n", pa.array(n[np.searchsorted(codes, of_text)]))
            table = table.take(pa.array(by_part))
            found, starts = np.unique(part[by_part], return_index=True)
            ends = np.append(starts[1:], len(part))
            held = [_as_bytes(table.slice(a, b - a)) for a, b in zip(starts, ends, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(held, pa.binary())], ["part", "counts"])

        for batch in batches:
            langs = batch.column("lang")
            for found in _sentences(batch):
                hashes = np.concatenate([p.hashes for p in found.phrases])
                length = np.repeat([p.length for p in found.phrases], [len(p.hashes) for p in found.phrases])
                first = np.concatenate([p.first for p in found.phrases])
                one, two = _spots(_placed(hashes, parts))
                hit = (shared.value[one >> 6] >> (one & 63).astype(np.uint64)) & np.uint64(1)
                hit &= (shared.value[two >> 6] >> (two & 63).astype(np.uint64)) & np.uint64(1)
                hit = np.flatnonzero(hit)
                codes, where, n = np.unique(hashes[hit], return_index=True, return_counts=True)
                if not len(codes):
                    continue
                counts.append((codes, n))
                at = np.searchsorted(known, codes)
                new = np.append(known, 0)[at] != codes if len(known) else np.ones(len(codes), bool)
                new |= at == len(known)
                if new.any():
                    spot = hit[where[new]]
                    lang = langs.take(pa.array(found.row[first[spot]]))
                    columns = [lang, _texts(found, length[spot], first[spot]), pa.array(length[spot], pa.int64())]
                    texts.append(pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words"]))
                    order.append(codes[new])
                    known = np.sort(np.concatenate((known, codes[new])))
                if len(known) >= HELD_TEXTS:
                    yield rows()
                    known, texts, order, counts = known[:0], [], [], []
                elif len(counts) >= 64:
                    counts = [_summed(*(np.concatenate(column) for column in zip(*counts, strict=True)))]
        if texts:
            yield rows()

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[pa.Table]] = {}
        for batch in batches:
            for part, counts in zip(*batch.columns, strict=True):
                own = held.setdefault(part.as_py(), [])
                own.append(pa.ipc.open_stream(counts.as_buffer()).read_all())
                if sum(len(table) for table in own[1:]) > len(own[0]):
                    own[:] = [_added(own)]
        for own in held.values():
            counts = _added(own)
            yield from counts.filter(pc.greater_equal(counts["n"], least)).combine_chunks().to_batches()

    counts = documents.mapInArrow(counted, "part long, counts binary").repartition("part")
    return counts.mapInArrow(added, "lang string, phrase string, words long, n long")


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts of phrases that occur at least ``least`` times in a language, and all words per language.

    The first table has ``lang, phrase, words, n`` for phrases of one to four words, the second ``lang, n``.
    """
    documents = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), text_or_empty().alias("text"))
    size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = LEAST_PARTS + size // PART_BYTES

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masses, languages = np.zeros(parts, np.int64), {}
        for batch in batches:
            per_row = np.zeros(len(batch), np.int64)
            for found in _sentences(batch):
                per_row[found.chunk.start : found.chunk.stop] = np.diff(found.spans.first)
                for phrases in found.phrases:
                    placed = (_placed(phrases.hashes, parts) >> np.uint64(32)).astype(np.int64)
                    masses += np.bincount(placed, minlength=parts)
            held = pa.table({"lang": batch.column("lang"), "n": per_row}).group_by("lang").aggregate([("n", "sum")])
            for lang, n in zip(held["lang"].to_pylist(), held["n_sum"].to_pylist(), strict=True):
                languages[lang] = languages.get(lang, 0) + n
        part = [*np.flatnonzero(masses).tolist(), *[None] * len(languages)]
        columns = [pa.array(part, pa.int64()), pa.array([*[None] * np.count_nonzero(masses), *languages], pa.string())]
        columns.append(pa.array([*masses[masses > 0].tolist(), *languages.values()], pa.int64()))
        yield pa.RecordBatch.from_arrays(columns, ["part", "lang", "n"])

    measures = documents.mapInArrow(measured, "part long, lang string, n long").groupBy("part", "lang").agg(F.sum("n").alias("n"))
    measures = measures.checkpoint()
    masses = np.zeros(parts, np.int64)
    found = measures.where("part is not null").toArrow()
    masses[found["part"].to_numpy()] = found["n"].to_numpy()
    bits = frequent_filter(documents, masses, least)
    return phrase_counts(documents, parts, bits, least), measures.where("lang is not null").select("lang", "n")


def _exact(n: str | Column) -> Column:
    """A count as a decimal, whose products with a constant cannot overflow."""
    return (F.col(n) if isinstance(n, str) else n).cast("decimal(20,0)")


def _part(start: Column | int, size: Column | int) -> Column:
    """Some of the phrase's words, joined again."""
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.array_join(F.slice(F.split("phrase", " "), as_column(start), as_column(size)), " ")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PER_LANGUAGE) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language of ``documents(lang, text)``.

    Columns: ``lang, rank, phrase, a, l, r, n, score``. ``a`` counts the phrase, ``l`` and ``r`` its two parts
    at the weakest cut, ``n`` the language's words. The score is 1,000,000 when the parts never occur
    without each other. Words are compared without regard to the case of A-Z and do not reach across
    punctuation or line breaks. A null language counts as ``und``; null and empty texts have no words; an
    empty table gives no phrases; repeated rows count each time; other columns are left aside.
    """
    counts, totals = frequent_phrases(documents, least)
    counts = counts.checkpoint()
    longer = counts.where("words > 2").select("lang", "phrase", "words", F.col("n").alias("around"))
    sizes = F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")
    inner = longer.select("*", sizes).select("*", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", _part(F.col("at").cast("int"), F.col("size").cast("int")).alias("phrase"), "around")
    own = counts.where("words > 1").select("lang", "phrase", "words", "n", F.lit(None).cast("long").alias("around"))
    empty = F.lit(None).cast("long")
    both = own.unionByName(inner.select("lang", "phrase", empty.alias("words"), empty.alias("n"), "around"))
    phrases = both.groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.max("n").alias("a"), F.max("around").alias("around"))
    covered = _exact("around") * 100 >= _exact("a") * COVERED_SHARE
    phrases = phrases.where(~F.coalesce(covered, F.lit(False)))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    left, right = _part(1, F.col("cut").cast("int")), _part(F.col("cut").cast("int") + 1, F.col("words").cast("int"))
    cuts = cuts.select("lang", "phrase", "a", "cut", left.alias("left"), right.alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    scored = cuts.withColumn("over", _exact("a") * SCORE_UNIT).withColumn("under", _exact("l") + _exact("r"))
    weakest = F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("weakest")
    scored = scored.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "weakest.*")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among all documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
