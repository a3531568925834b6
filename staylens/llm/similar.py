"""Groups of near-duplicate texts: an exact Jaccard join of word shingles by grouped prefixes.

Two texts link when their sets of five-word shingles have a Jaccard similarity of at least 0.8. Such
sets, in any common order of shingles, share one among the first fifth of either (the prefix). The
order puts shingles that many texts use last, so prefixes hold telling ones.

1. Texts with equal sets form a class; classes with equal prefix and set size form a group. Only
   groups are joined.
2. Group pairs come from shared prefix shingles. A shared shingle counts only if enough shingles
   follow it in both sets for the threshold. That shortens the prefixes to a ninth for equal sizes.
3. Surviving pairs are expanded to classes. Parity bits of their sets rule out most pairs; the texts of the
   others are then brought together and their whole sets compared.

Most prefix shingles belong to one text only. They travel once, with nothing but the text's id and
their place; all else is attached to the shared ones.

Large sets of near copies would give pairs in the square of their number. A first pass therefore
compares each group only with one leader per shingle, which joins most copies of one text. The leader
is the group with the fewest rarer shingles of its own: copies that were changed in different places
differ less from it than from each other. A second pass covers all pairs that are not yet connected,
so no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from staylens.llm.columns import few_texts_at_once, if_small, join_spread, text_or_empty
from staylens.llm.components import components
from staylens.llm.vectors import GramCounts, chunks, shingle_hashes, shingles_per_text, word_hashes, words
from staylens.sources.sinks import new_work_dir

SHINGLE_WORDS = 5
#: Repeated shingles that are ordered by their count, at most; all others come first, by hash.
MOST_RANKED = 1 << 21
#: Parity bits of a set, at least; larger sets have as many as shingles, rounded up to a power of two.
LEAST_BITS = 512
#: Pairs of texts whose shingle sets are held at the same time.
PAIRS_TOGETHER = 128


def _prefix_length(n: int) -> int:
    """Shingles of which a set of n shares at least one with any set of similarity 0.8 or more."""
    return n - (4 * n + 4) // 5 + 1 if n else 0


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = GramCounts(drop_single=True)
    for batch in batches:
        for chunk in chunks(batch.column(0)):
            spans = words(chunk)
            runs = shingle_hashes(word_hashes(chunk, spans), SHINGLE_WORDS)
            inside = np.ones(len(runs) + SHINGLE_WORDS, bool)
            for back in range(1, SHINGLE_WORDS):
                inside[np.maximum(spans.first[1:] - back, 0)] = False
            counts.add(runs[inside[: len(runs)]])
    for found, n in counts.ranges(least=2):
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent shingles of the column ``text`` in order, at most ``MOST_RANKED``, and their ranks.

    A rank is a rough logarithm of the count. Counts leave out what occurs once in a stretch of a
    task's texts. That can only change the order of shingles, which decides how many pairs are
    looked at, never which are found.
    """
    counts = texts.mapInArrow(_frequent, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    rank = F.least(F.lit(127), 1 + F.floor(4 * F.log2("n"))).cast("byte").alias("rank")
    rows = counts.where(F.col("n") >= total / MOST_RANKED).select("shingle", rank).toArrow()
    found = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], rows["rank"].to_numpy()[order]


def shingle_prefixes(documents: DataFrame) -> DataFrame:
    """``doc_id, n, class_key, group_key, bits, prefix`` for ``documents(doc_id, text)``; n is the set's size."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents.select("text")))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        last = max(len(known) - 1, 0)
        for batch in batches:
            sizes, classes, groups, bits, found = [], [], [], [], []
            for chunk in chunks(batch.column("text")):
                for shingles in shingles_per_text(chunk, SHINGLE_WORDS):
                    shingles = np.unique(shingles)
                    late = np.zeros(len(shingles), np.int8)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, shingles), last)
                        late = np.where(known[at] == shingles, rank[at], late)
                    prefix = shingles[np.argsort(late, kind="stable")[: _prefix_length(len(shingles))]]
                    bits.append(parity_bits(shingles).tobytes())
                    sizes.append(len(shingles))
                    classes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    groups.append(hashlib.blake2b(prefix.tobytes() + b"%d" % len(shingles), digest_size=16).digest())
                    found.append(prefix.view(np.int64))
            ends = np.concatenate(([0], np.cumsum([len(p) for p in found]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(classes, pa.binary()),
                    pa.array(groups, pa.binary()),
                    pa.array(bits, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else [], pa.int64())),
                ],
                ["doc_id", "n", "class_key", "group_key", "bits", "prefix"],
            )

    columns = "doc_id long, n long, class_key binary, group_key binary, bits binary, prefix array<long>"
    return documents.select("doc_id", "text").mapInArrow(prefixes, columns)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each remainder of the hashes whether an odd number of shingles has it, packed into bytes."""
    size = max(LEAST_BITS, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else LEAST_BITS
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool))


def least_difference(bits: bytes, other: bytes) -> int:
    """How many shingles two sets do not share, at least: one for each remainder whose parities differ."""
    small, large = sorted((np.frombuffer(bits, np.uint8), np.frombuffer(other, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(large.reshape(-1, len(small)), axis=0) ^ small).sum())


@F.arrow_udf(BooleanType())
def _may_reach_threshold(bits: pa.Array, others: pa.Array, total: pa.Array) -> pa.Array:
    """Whether the parity bits leave a similarity of 0.8 within reach; linked sets differ in a ninth of both sizes at most."""
    rows = zip(bits.to_pylist(), others.to_pylist(), total.to_pylist(), strict=True)
    return pa.array([9 * least_difference(one, other) <= n for one, other, n in rows], pa.bool_())


@F.arrow_udf(BooleanType())
def _reach_threshold(texts: pa.Array, others: pa.Array) -> pa.Array:
    """Whether two texts' sets of shingles have a similarity of 0.8 or more."""
    linked = []
    for at in range(0, len(texts), PAIRS_TOGETHER):
        sides = (side.slice(at, PAIRS_TOGETHER) for side in (texts, others))
        sets = [[np.unique(s) for chunk in chunks(side) for s in shingles_per_text(chunk, SHINGLE_WORDS)] for side in sides]
        for one, other in zip(*sets, strict=True):
            shared = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(100 * shared >= 80 * (len(one) + len(other) - shared))
    return pa.array(linked, pa.bool_())


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows whose doc_id is in one of the pairs."""
    needed = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct()
    return rows.join(if_small(needed), "doc_id", "left_semi")


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose parity bits leave the threshold within reach."""
    pairs = pairs.checkpoint()
    sets = _of_pairs(sets, pairs)
    side = lambda k: sets.select(F.col("doc_id").alias(k), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}"))
    both = join_spread(pairs.join(side("b"), "b"), side("a"), ["a"], "b")
    return both.where(_may_reach_threshold("bits_a", "bits_b", F.col("n_a") + F.col("n_b"))).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose whole shingle sets reach the threshold."""
    pairs = _alike(pairs, sets).checkpoint()
    texts = _of_pairs(documents, pairs)
    side = lambda k: texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}"))
    both = join_spread(pairs, side("a"), ["a"], "b").join(side("b"), "b")
    return both.where(_reach_threshold("text_a", "text_b")).select("a", "b")


def _within_reach(n: str, at: str, m: str) -> F.Column:
    """Whether a set of size n still has the shingles from position ``at`` on that a link to one of size m needs.

    Linked sets share at least 4/9 of n + m. The first that they share has all the others behind it.
    """
    return 9 * (F.col(n) - F.col(at)) >= 4 * (F.col(n) + F.col(m))


@few_texts_at_once
def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest doc_id reachable over links, the row's own included. A text of one
    to four words has a single shingle, the whole; null, empty and blank texts have none and link to
    nothing. Ids are unique integers; other columns are left aside; an empty table gives none.
    """
    spark: SparkSession = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    work = new_work_dir(spark, "shingles")
    prefixes = shingle_prefixes(documents)  # worked out twice: stored prefixes would take a third of the texts' space
    prefixes.drop("prefix").write.parquet(f"{work}/sets")
    sets = spark.read.parquet(f"{work}/sets")
    filled = sets.where("n > 0").select("doc_id", "n", "class_key", "group_key")

    # A class or group is named after its smallest doc_id.
    classes = filled.groupBy("class_key").agg(F.min("doc_id").alias("node"), F.first("n").alias("n"), F.first("group_key").alias("group_key"))
    classes = classes.checkpoint()
    groups = classes.groupBy("group_key").agg(F.min("node").alias("group"))
    members = classes.join(groups, "group_key").select("group", "node", "n").checkpoint()
    leads = members.where("group = node").select("group", "n")
    places = prefixes.where("doc_id is not null").select(F.col("doc_id").alias("group"), F.posexplode("prefix").alias("at", "shingle"))
    places = places.where("shingle is not null").select("group", "shingle", "at").repartition("shingle")
    leader = F.min(F.struct("at", "group")).alias("leader")  # all columns and the same rows, so that both uses share one shuffle
    used = places.groupBy("shingle").agg(F.count("*").alias("texts"), leader).where("texts > 1")
    entries = places.join(used, "shingle").select("shingle", "group", "at", F.col("leader.group").alias("a"))
    entries = entries.join(leads, "group").checkpoint()  # without the other texts of a group

    # First pass: each group with its shingles' leaders, each class with the first of its group.
    stars = entries.where(F.col("group") != F.col("a")).groupBy("a", F.col("group").alias("b"), "n").agg(F.count("*").alias("shared"))
    stars = stars.where(F.col("shared") * 20 >= F.col("n")).join(leads.select(F.col("group").alias("a"), F.col("n").alias("m")), "a")
    stars = stars.where(F.col("n").between(F.col("m") * 0.8 - 1e-6, F.col("m") * 1.25 + 1e-6))
    inside = members.where("group <> node").select(F.col("group").alias("a"), F.col("node").alias("b"))
    links = _linked(stars.select("a", "b").unionAll(inside), sets, documents).checkpoint()
    found = components(links)

    # Second pass: all pairs of groups that are not in one component. A group in several has none.
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()
    whole = labelled.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    whole = whole.select("group", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(-1 - F.col("group")).alias("component"))
    earlier = F.lag("shingle").over(Window.partitionBy("group").orderBy("at")).alias("before")
    placed = entries.join(whole, "group").select("shingle", "group", "n", "at", "component", earlier).checkpoint()
    several = placed.groupBy("shingle").agg(
        F.min_by("component", F.struct("at", "group")).alias("of_leader"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    placed = placed.join(several.where("low < high"), "shingle").withColumn("apart", F.col("component") != F.col("of_leader"))
    some = placed.where("apart").select("shingle", F.col("group").alias("a"), F.col("n").alias("m"), F.col("at").alias("at_a"), F.col("before").alias("before_a"), F.col("component").alias("other"))
    once = ~F.col("apart") | (F.col("a") < F.col("group"))
    reached = _within_reach("n", "at", "m") & _within_reach("m", "at_a", "n")
    first = ~F.coalesce(F.col("before") == F.col("before_a"), F.lit(False))  # else an earlier shingle gives the pair
    pairs = placed.join(some, "shingle").where((F.col("component") != F.col("other")) & once & reached & first)
    pairs = pairs.select(F.least("a", "group").alias("g"), F.greatest("a", "group").alias("h")).distinct()
    own = labelled.join(whole.where("component < 0"), "group", "left_semi").select(F.col("group").alias("g"), F.col("group").alias("h")).distinct()
    side = lambda g, node: labelled.select(F.col("group").alias(g), F.col("node").alias(node), F.col("component").alias(f"of_{node}"))
    pairs = pairs.unionAll(own).join(side("g", "a"), "g").join(side("h", "b"), "h")
    pairs = pairs.where("of_a <> of_b and (g <> h or a < b)").select("a", "b")
    found = components(links.unionAll(_linked(pairs, sets, documents)))

    named = classes.join(found, "node", "left").select("class_key", F.coalesce("component", "node").alias("component_id"))
    result = join_spread(filled.select("doc_id", "n", "class_key"), named, ["class_key"], "doc_id")
    result = result.select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    return result.unionAll(sets.where("n = 0").select("doc_id", "n", "doc_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
