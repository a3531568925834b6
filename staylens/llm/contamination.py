"""Benchmark passages inside training documents, found by greedy string tiling.

A document and a benchmark item are compared only where they share a seed, a run of ``SEED_WORDS``
words. Seeds are joined by their hashes; a Bloom filter of fixed size drops documents without any
seed before the join. Each remaining pair is tiled: the longest match of unmarked words is marked
first, then the next, down to tiles of ``LEAST_TILE`` words, wherever they lie in the document. An
item covered to at least ``LEAST_COVERAGE`` is in the document, even with its sentences reordered.

Matches are found by running Karp-Rabin: hashes of all word runs of one length are compared, starting
with long runs and halving the length, and matches are verified and extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import text_or_empty
from staylens.llm.vectors import chunks, mixed, shingle_hashes, shingles_per_text, word_hashes, words

SEED_WORDS = 5
LEAST_TILE = 3
#: Below a whole item, because reordered sentences of fewer than LEAST_TILE words are in no tile.
LEAST_COVERAGE = 0.6
FILTER_BITS = 24
#: Pairs of equal places looked at together; very repetitive texts have many.
MOST_MATCHES = 1 << 20


def _spots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions of the filter for each seed."""
    hashes, last = mixed(seeds), np.uint64((1 << FILTER_BITS) - 1)
    return (hashes & last).astype(np.int64), ((hashes >> np.uint64(32)) & last).astype(np.int64)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("item_id").to_numpy(zero_copy_only=False)
        for chunk in chunks(batch.column("text")):
            found = [np.unique(s) for s in shingles_per_text(chunk, SEED_WORDS)]
            each = np.repeat(ids[chunk.start : chunk.stop], [len(s) for s in found])
            seeds = np.concatenate(found)
            one, two = _spots(seeds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(each, pa.int64()), pa.array(seeds.view(np.int64)), pa.array(one), pa.array(two)],
                ["item_id", "seed", "one", "two"],
            )


def tile(document: np.ndarray, item: np.ndarray, least: int = LEAST_TILE) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (start in document, start in item, length), longest first.

    Both are arrays of word hashes. Among equally long matches, the first in the document goes first.
    """
    free_item, free_document = np.ones(len(item), bool), np.ones(len(document), bool)
    tiles: list[tuple[int, int, int]] = []
    least = min(least, len(item))
    length = max(len(item), 1)
    while least and length >= least:
        found = []
        here, there = shingle_hashes(item, length), shingle_hashes(document, length)
        for starts, places in _matches(there, here, _all_free(free_document, length), _all_free(free_item, length)):
            # Left out are parts of matches that start earlier.
            inner = (starts > 0) & (places > 0)
            inner[inner] = document[starts[inner] - 1] == item[places[inner] - 1]
            inner[inner] = free_document[starts[inner] - 1] & free_item[places[inner] - 1]
            for d, i in zip(starts[~inner].tolist(), places[~inner].tolist(), strict=True):
                most = min(len(item) - i, len(document) - d)
                same = (item[i : i + most] == document[d : d + most]) & free_item[i : i + most] & free_document[d : d + most]
                n = most if same.all() else int(np.argmin(same))
                if n >= length:
                    found.append((-n, d, i))
        again = False
        for n, d, i in sorted(found):
            if free_item[i : i - n].all() and free_document[d : d - n].all():
                free_item[i : i - n] = free_document[d : d - n] = False
                tiles.append((d, i, -n))
            else:
                again = True  # its unmarked rest may still be as long
        if not again:
            length = max(length // 2, least) if length > least else 0
    return tiles


def _matches(there: np.ndarray, here: np.ndarray, free_there: np.ndarray, free_here: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places with equal hashes in a document and an item, for so many places of the document at a time."""
    free = np.flatnonzero(free_here)
    order = free[np.argsort(here[free], kind="stable")]
    known = here[order]
    hits = np.flatnonzero(free_there)
    first, last = np.searchsorted(known, there[hits]), np.searchsorted(known, there[hits], "right")
    some = last > first
    hits, first, n = hits[some], first[some], (last - first)[some]
    step = max(MOST_MATCHES // max(len(here), 1), 1)
    for k in range(0, len(hits), step):
        each = n[k : k + step]
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        yield np.repeat(hits[k : k + step], each), order[np.repeat(first[k : k + step], each) + within]


def _all_free(free: np.ndarray, length: int) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(free)))
    return total[length:] - total[:-length] == length


def _hashes(text: str) -> np.ndarray:
    (chunk,) = chunks(pa.array([text], pa.string()))
    return word_hashes(chunk, words(chunk))


def contaminated(documents: DataFrame, benchmark: DataFrame, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles`` for each item of ``benchmark(item_id, text)`` found in a document.

    ``coverage`` is the share of the item's words under tiles, ``tiles`` their number. An item of fewer
    than ``SEED_WORDS`` words must be a document of its own: inside others, so few words are no proof. Null and empty texts match
    nothing; repeated items are each reported; other columns are left aside.
    """
    spark: SparkSession = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), text_or_empty().alias("text"))
    documents = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    seeds = items.mapInArrow(_seeds, "item_id long, seed long, one long, two long").checkpoint()
    spots = seeds.select(F.explode(F.array("one", "two")).alias("spot")).groupBy(F.shiftright("spot", 6).alias("word"))
    rows = spots.agg(F.bit_or(F.expr("shiftleft(1L, cast(spot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)  # 2 MB, however many items there are
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    shared = spark.sparkContext.broadcast(bits)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for chunk in chunks(batch.column("text")):
                each = list(shingles_per_text(chunk, SEED_WORDS))
                ends = np.cumsum([len(s) for s in each])
                flat = np.concatenate(each)
                one, two = _spots(flat)
                hit = (shared.value[one >> 6] >> (one & 63).astype(np.uint64)) & np.uint64(1)
                hit &= (shared.value[two >> 6] >> (two & 63).astype(np.uint64)) & np.uint64(1)
                hits = np.flatnonzero(hit)
                owner = np.searchsorted(ends, hits, "right")
                for row in np.unique(owner):
                    rows.append(chunk.start + int(row))
                    found.append(np.unique(flat[hits[owner == row]]).view(np.int64))
            some = batch.take(pa.array(rows, pa.int64()))
            found = pa.array(found, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("text"), found], ["doc_id", "text", "seeds"])

    suspects = documents.mapInArrow(likely, "doc_id long, text string, seeds array<long>").checkpoint()
    pairs = suspects.select("doc_id", F.explode("seeds").alias("seed")).join(seeds.select("item_id", "seed"), "seed")
    pairs = pairs.select("doc_id", "item_id").distinct()

    @F.arrow_udf("coverage double, tiles int")
    def tiled(texts: pa.Array, passages: pa.Array) -> pa.Array:
        coverage, tiles = [], []
        for text, passage in zip(texts.to_pylist(), passages.to_pylist(), strict=True):
            item = _hashes(passage)
            found = tile(_hashes(text), item)
            coverage.append(sum(n for _, _, n in found) / max(len(item), 1))
            tiles.append(len(found))
        return pa.StructArray.from_arrays([pa.array(coverage, pa.float64()), pa.array(tiles, pa.int32())], ["coverage", "tiles"])

    compared = pairs.join(items.withColumnRenamed("text", "passage"), "item_id").join(suspects.select("doc_id", "text"), "doc_id")
    compared = compared.select("doc_id", "item_id", tiled("text", "passage").alias("found"))
    return compared.select("doc_id", "item_id", "found.*").where(F.col("coverage") >= least_coverage)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and how much of it is covered."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
