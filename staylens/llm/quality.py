"""Text quality from heuristics that vote, without any hand-labelled text.

Seven heuristics look at a whole text and vote good, bad or not at all. Expectation-maximisation over
all texts estimates how often each heuristic votes how on good and on bad texts, and from that the
probability that a text is good given all its votes. These probabilities are the labels of a linear
scorer over hashed words and word shapes, which also judges texts that the heuristics disagree on and
learns words that good or bad texts prefer.

Votes form at most 3**7 patterns, so the estimation works on pattern counts; the scorer's weights
have ``FEATURES`` entries. Both are aggregated over all texts and bounded in size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import text_or_empty
from staylens.llm.curves import fit_logistic
from staylens.llm.vectors import Chunk, chunks, mixed, shingle_hashes, word_hashes, words

#: Each heuristic's measure is a share of a text's words: good up to the first bound, bad from the
#: second on. The last three count the share that lacks something usual.
HEURISTICS = {
    "with symbols": (0.02, 0.15),
    "in capitals": (0.1, 0.4),
    "before an exclamation mark": (0.05, 0.2),
    "repeating the word before": (0.02, 0.1),
    "in runs of three seen before": (0.1, 0.3),
    "of more than three letters": (0.85, 0.97),
    "alone in their line or cell": (0.2, 0.5),
}
PATTERNS = 3 ** len(HEURISTICS)
GOOD, BAD, NONE = 0, 1, 2
#: Texts with fewer words are too short for the heuristics to vote on.
LEAST_WORDS = 10
#: A bad vote is taken to be at most this frequent on good texts. Each kind of bad text sets off only
#: one or two heuristics; without the bound, a rare kind would pass for errors on good texts.
MOST_FALSE_ALARMS = 0.001
FEATURES = 1 << 18
#: So many texts' worth of words of either kind are believed before a feature is seen; rare ones so weigh little.
BELIEF = 0.1
BINS = 400

_UPPER, _LETTER, _SYMBOL, _BANG, _PIPE = (np.zeros(256, bool) for _ in range(5))
_UPPER[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SYMBOL[[ord(c) for c in "#$%&*+/<=>@\\^_`{|}~[]"]] = True
_BANG[ord("!")] = True
_PIPE[[ord("|"), ord("\t")]] = True


@dataclass(frozen=True)
class QualityModel:
    """Weight per hashed feature of a word, and the curve from a text's mean weight to a probability."""

    weights: np.ndarray
    intercept: float
    slope: float


def _word_traits(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One row per heuristic, true for each word that counts for it; each text's first word; and hashes of words."""
    spans = words(chunk)
    n = len(spans.starts)

    def inside(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[chunk.data], dtype=np.int64)))
        return total[spans.ends] - total[spans.starts]

    letter, upper = inside(_LETTER), inside(_UPPER)
    hashes = word_hashes(chunk, spans)
    text = np.repeat(np.arange(len(spans.first) - 1), np.diff(spans.first))
    same = np.zeros(n, bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    again = np.zeros(n, bool)
    runs = shingle_hashes(hashes, 3)
    own = np.flatnonzero(text[: len(runs)] == text[2:][: len(runs)])  # runs inside one text
    _, first_seen = np.unique(runs[own] ^ mixed(text[own]), return_index=True)  # seen before in the same text
    again[own] = True
    again[own[first_seen]] = False
    pipe = inside(_PIPE) > 0
    cell = np.zeros(n, bool)
    cell[:-1] |= pipe[1:] & (text[1:] == text[:-1])
    symbols = inside(_SYMBOL) > 0
    traits = np.array([symbols, (upper > 1) & (upper * 2 > letter), inside(_BANG) > 0, same, again, letter > 3, pipe | cell])
    return traits, spans.first, hashes


def _votes(traits: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each text's votes as one number in base three."""
    n = np.diff(first)
    pattern = np.zeros(len(n), np.int64)
    for trait, (good, bad) in zip(traits, HEURISTICS.values(), strict=True):
        total = np.concatenate(([0], np.cumsum(trait, dtype=np.int64)))
        share = np.diff(total[first]) / np.maximum(n, 1)
        vote = np.select([n < LEAST_WORDS, share >= bad, share <= good], [NONE, BAD, GOOD], NONE)
        pattern = pattern * 3 + vote
    return pattern


def _features(traits: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Two hashed features of each word: itself, and its shape, from its own traits and those of the word before."""
    own = np.zeros(traits.shape[1], np.uint64)
    for trait in traits:
        own = own * np.uint64(2) + trait
    before = np.concatenate((own[:1], own[:-1]))
    before[first[:-1][np.diff(first) > 0]] = 0
    shapes = mixed(own * np.uint64(1 << len(HEURISTICS)) + before + np.uint64(1))
    return (np.array([hashes, shapes]) % np.uint64(FEATURES)).astype(np.int64)


def _mean_weights(weights: np.ndarray, traits: np.ndarray, first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mean weight of each text's words; 0 for a text without words."""
    n = np.diff(first)
    each = weights[_features(traits, first, hashes)].sum(axis=0)
    return np.bincount(np.repeat(np.arange(len(n)), n), each, len(n)) / np.maximum(n, 1)


def estimate_labels(patterns: np.ndarray, n: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of good for every vote pattern, by expectation-maximisation over pattern counts.

    The heuristics' error rates start from the belief that a bad vote is rare on good texts.
    """
    votes = np.array([[p // 3**i % 3 for i in reversed(range(len(HEURISTICS)))] for p in range(PATTERNS)])
    counts = np.zeros(PATTERNS)
    counts[patterns] = n
    rates = np.array([[[0.85, 0.02, 0.13]] * len(HEURISTICS), [[0.55, 0.3, 0.15]] * len(HEURISTICS)])
    prior = np.array([0.8, 0.2])
    good = np.ones(PATTERNS)
    for _ in range(rounds):
        chance = np.log(prior)[:, None] + sum(np.log(rates[:, i, votes[:, i]]) for i in range(len(HEURISTICS)))
        good = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
        weights = np.array([good * counts, (1 - good) * counts])
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        for i in range(len(HEURISTICS)):
            for vote in (GOOD, BAD, NONE):
                rates[:, i, vote] = weights[:, votes[:, i] == vote].sum(axis=1) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        rates[0, :, BAD] = np.minimum(rates[0, :, BAD], MOST_FALSE_ALARMS)
    return good


def train_quality(documents: DataFrame) -> QualityModel:
    """Labels estimated from the votes on all texts of ``documents``, and a scorer learned from them."""
    spark = documents.sparkSession
    texts = documents.select(text_or_empty().alias("text"))

    @F.arrow_udf("int")
    def votes(text: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([_votes(*_word_traits(chunk)[:2]) for chunk in chunks(text)]), pa.int32())

    rows = texts.groupBy(votes("text").alias("pattern")).count().collect()  # at most PATTERNS rows
    posterior = estimate_labels(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], float))
    shared = spark.sparkContext.broadcast(posterior)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        good, bad = np.zeros(FEATURES), np.zeros(FEATURES)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                traits, first, hashes = _word_traits(chunk)
                each = np.diff(first)
                share = np.repeat(1 / np.maximum(each, 1), each)  # a text counts once, whatever its length
                weight = share * np.repeat(shared.value[_votes(traits, first)], each)
                for feature in _features(traits, first, hashes):
                    good += np.bincount(feature, weight, FEATURES)
                    bad += np.bincount(feature, share - weight, FEATURES)
        used = np.flatnonzero(good + bad)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(good[used]), pa.array(bad[used])], ["feature", "good", "bad"])

    counts = texts.mapInArrow(count_features, "feature long, good double, bad double").groupBy("feature")
    found = counts.agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")).toArrow()  # at most FEATURES rows
    feature, good, bad = (found[k].to_numpy() for k in ("feature", "good", "bad"))
    all_good, all_bad = max(good.sum(), 1e-9), max(bad.sum(), 1e-9)
    either = all_good + all_bad
    weights = np.zeros(FEATURES)
    weights[feature] = np.log((good + BELIEF * all_good / either) / all_good)
    weights[feature] -= np.log((np.maximum(bad, 0) + BELIEF * all_bad / either) / all_bad)
    known = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("bin int, good double")
    def placed(text: pa.Array) -> pa.Array:
        bins, good = [], []
        for chunk in chunks(text):
            traits, first, hashes = _word_traits(chunk)
            raw = np.clip(_mean_weights(known.value, traits, first, hashes), -10, 10)
            bins.append(np.where(np.diff(first) < LEAST_WORDS, -1, np.rint((raw + 10) * BINS / 20)))
            good.append(shared.value[_votes(traits, first)])
        columns = [pa.array(np.concatenate(bins).astype(np.int32)), pa.array(np.concatenate(good))]
        return pa.StructArray.from_arrays(columns, ["bin", "good"])

    judged = texts.select(placed("text").alias("at")).groupBy("at.bin").agg(F.sum("at.good").alias("good"), F.count("*").alias("n"))
    rows = [row for row in judged.collect() if row["bin"] >= 0]  # at most BINS + 1 rows
    x, good, n = (np.array([row[k] for row in rows], float) for k in ("bin", "good", "n"))
    return QualityModel(weights, *fit_logistic(x * 20 / BINS - 10, good, n))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: better) and ``kept`` (whether it is at least 0.5).

    A text's score depends on that text and the model alone. Columns of those two names are replaced. Null
    texts and texts without words score 0. One of fewer than ``LEAST_WORDS`` words is filled up with words
    that say nothing, so its score lies nearer to 0.5 the shorter it is.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        known, scores = shared.value, []
        for chunk in chunks(texts):
            traits, first, hashes = _word_traits(chunk)
            n = np.diff(first)
            margin = known.intercept + known.slope * _mean_weights(known.weights, traits, first, hashes)
            margin *= np.minimum(n / LEAST_WORDS, 1)
            scores.append(np.where(n > 0, 1 / (1 + np.exp(-np.clip(margin, -50, 50))), 0))
        return pa.array(np.concatenate(scores))

    return documents.withColumn("score", judge(text_or_empty())).withColumn("kept", F.col("score") >= 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the heuristics' votes on all of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_quality(documents, train_quality(documents)).select("doc_id", "score", "kept")
