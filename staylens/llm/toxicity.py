"""Toxicity scores from two class-conditional Kneser-Ney word models.

One model describes toxic training texts, the other ordinary ones. Each discounts its word counts
by its own Kneser-Ney discount and gives the mass it saves to a backoff that both share: a word's
number of classes it was seen in, over all words. A text's score compares its log-likelihoods under
the two models per word, so words that speak for ordinary text weigh against those that speak for
toxicity. A word's log-ratio counts from ``SURE`` standard errors on: smaller ones are what chance
gives uncommon words, and would add up in long texts. As texts are added, errors shrink and more
words count. A logistic curve, fitted on training texts that the counts leave out, turns the
comparison into a probability.

Words are counted once per text and are letters only, lower case. The table of telling words stays
in Spark. All of it is sent to the tasks if it is small; else only the most used words are, and the
others are joined with the texts that use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import held_out_by, if_small, join_spread, padded_lower
from staylens.llm.curves import fit_logistic
from staylens.llm.vectors import Chunk, GramCounts, chunks, letters, sums_per_text, word_hashes, words

#: Words sent to every task; a model may have any number more.
MOST_WORDS = 1 << 20
SURE = 2.0
#: Steps of the comparison's square root, to either side of 0, that the calibration tells apart.
BINS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of words, sorted, their log-ratios, a table ``word, ratio`` of any others, and the curve's two numbers."""

    words: np.ndarray
    ratios: np.ndarray
    others: DataFrame | None = None
    intercept: float = -3.0
    slope: float = 0.0


def _word_ids(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a chunk's words, and the index of each text's first word (one more at the end)."""
    chunk = chunk._replace(data=letters(chunk.data))
    spans = words(chunk)
    return word_hashes(chunk, spans, lower=False), spans.first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {True: GramCounts(), False: GramCounts()}
    for batch in batches:
        for toxic, counted in counts.items():
            rows = batch.column("toxic") if toxic else pc.invert(batch.column("toxic"))
            for chunk in chunks(batch.column("text").filter(rows)):
                hashes, first = _word_ids(chunk)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))
                order = np.lexsort((text, hashes))
                hashes, text = hashes[order], text[order]
                again = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
                counted.add(hashes[np.concatenate(([True], ~again))] if len(hashes) else hashes)
    for toxic, counted in counts.items():
        found, n = counted.merged()
        n, none = pa.array(n), pa.array(np.zeros(len(n), np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.view(np.int64)), n if toxic else none, none if toxic else n], names=["word", "toxic", "ordinary"]
        )


def count_words(labelled: DataFrame) -> DataFrame:
    """``word, toxic, ordinary``: texts of each class that use each word, from ``text, toxic boolean``."""
    return (
        labelled.select(padded_lower("text").alias("text"), "toxic")
        .mapInArrow(_count_words, "word long, toxic long, ordinary long")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )


def word_ratios(counts: DataFrame, most_words: int = MOST_WORDS) -> ToxicityModel:
    """All words whose likelihoods surely differ, at most ``most_words`` of them as arrays; not yet calibrated."""
    counts = counts.checkpoint()
    sides = ("toxic", "ordinary")
    sums = [F.coalesce(F.sum(k), F.lit(0)).alias(f"{k}_sum") for k in sides]
    kinds = [F.count_if(F.col(k) >= 1).alias(f"{k}_kinds") for k in sides]
    seen = [F.count_if(F.col(k) == i).alias(f"{k}_{i}") for k in sides for i in (1, 2)]
    total = counts.agg(*sums, *kinds, *seen).first()
    if not total["toxic_sum"] or not total["ordinary_sum"]:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    backoff = sum((F.col(k) >= 1).cast("int") for k in sides) / (total["toxic_kinds"] + total["ordinary_kinds"])

    def likelihood(k: str) -> Column:
        once, twice = total[f"{k}_1"], total[f"{k}_2"]
        discount = max(once, 1) / max(once + 2 * twice, 2)
        kept = F.greatest(F.col(k) - discount, F.lit(0.0)) / total[f"{k}_sum"]
        return kept + discount * total[f"{k}_kinds"] / total[f"{k}_sum"] * backoff

    ratio = F.log(likelihood("toxic") / likelihood("ordinary"))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("ordinary") + 0.5))
    sure = F.signum(ratio) * F.greatest(F.abs(ratio) - SURE * error, F.lit(0.0))
    octave = F.floor(F.log2(F.col("toxic") + F.col("ordinary")) * 4)
    rated = counts.select("word", sure.alias("ratio"), octave.alias("octave"))
    telling = rated.where("ratio <> 0").checkpoint()
    if telling.count() <= most_words:
        return _model(telling)
    # Frequent words that tell nothing are sent as well, so that the join does not meet them.
    sizes = rated.groupBy("octave").count().orderBy(F.desc("octave")).collect()  # four rows for each doubling of use
    sent = [row["octave"] for row, upto in zip(sizes, accumulate(row["count"] for row in sizes), strict=True) if upto <= most_words]
    least = min(sent, default=sizes[0]["octave"] + 1)
    return _model(rated.where(F.col("octave") >= least), telling.where(F.col("octave") < least).select("word", "ratio"))


def _model(sent: DataFrame, others: DataFrame | None = None) -> ToxicityModel:
    rows = sent.select("word", "ratio").toArrow()
    found, ratios = rows["word"].to_numpy().view(np.uint64), rows["ratio"].to_numpy()
    order = np.argsort(found)
    return ToxicityModel(found[order], ratios[order], others)


def _look_up(hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the hashes in the sorted ``known``, and which of them are there."""
    if not len(known):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return at, known[at] == hashes


def _joined_ratios(documents: DataFrame, others: DataFrame, shared: Broadcast) -> DataFrame:
    """``_key, _more``: what the words of ``others`` add to the comparison of each text that uses any."""

    def unsent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("_key").to_numpy()
            for chunk in chunks(batch.column("text")):
                hashes, first = _word_ids(chunk)
                length = np.diff(first)
                text = np.repeat(np.arange(len(length)), length)
                other = ~_look_up(hashes, shared.value[0])[1]
                pairs, n = np.unique(np.stack([text[other].astype(np.uint64), hashes[other]]), axis=1, return_counts=True)
                text = pairs[0].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[chunk.start + text]), pa.array(pairs[1].view(np.int64)), pa.array(n / length[text])],
                    names=["_key", "word", "share"],
                )

    texts = documents.select(_text_key().alias("_key"), padded_lower("text").alias("text"))
    used = texts.mapInArrow(unsent, "_key long, word long, share double").dropDuplicates(["_key", "word"]).checkpoint()
    found = join_spread(used, others, ["word"], "_key")
    return found.groupBy("_key").agg(F.sum(F.col("share") * F.col("ratio")).alias("_more")).checkpoint()


def _text_key() -> Column:
    return F.xxhash64(padded_lower("text"))


def compare_models(documents: DataFrame, model: ToxicityModel, into: str) -> DataFrame:
    """``documents`` with a column ``into``: the log-ratio of the two models per word of the whole text."""
    shared = documents.sparkSession.sparkContext.broadcast((model.words, model.ratios))

    @F.arrow_udf("double")
    def compare(texts: pa.Array) -> pa.Array:
        (known, known_ratios), found = shared.value, [np.zeros(0)]
        for chunk in chunks(texts):
            hashes, first = _word_ids(chunk)
            at, there = _look_up(hashes, known)
            ratios = np.zeros(len(hashes))
            ratios[there] = known_ratios[at[there]]
            found.append(sums_per_text(ratios, first) / np.maximum(np.diff(first), 1))
        return pa.array(np.concatenate(found))

    compared = documents.withColumn(into, compare(padded_lower("text")))
    if model.others is None:
        return compared
    more = if_small(_joined_ratios(documents, model.others, shared))
    compared = compared.withColumn("_key", _text_key()).join(more, "_key", "left")
    return compared.withColumn(into, F.col(into) + F.coalesce("_more", F.lit(0.0))).drop("_key", "_more")


def _root(name: str) -> Column:
    """The square root of a comparison's size, with its sign."""
    return F.signum(name) * F.sqrt(F.abs(name))


def calibrated(model: ToxicityModel, compared: DataFrame) -> ToxicityModel:
    """The model with a logistic curve over the comparison's square root, from ``ratio, toxic boolean``."""
    step = F.round(F.greatest(F.least(_root("ratio"), F.lit(4.0)), F.lit(-4.0)) * BINS / 4)
    bins = compared.groupBy(step.alias("bin")).agg(
        F.count_if("toxic").alias("toxic"), F.count("*").alias("n")
    )
    rows = bins.orderBy("bin").collect()  # at most 2 * BINS + 1 rows
    x, toxic, n = (np.array([row[k] for row in rows], float) for k in ("bin", "toxic", "n"))
    intercept, slope = fit_logistic(x * 4 / BINS, toxic, n)
    return replace(model, intercept=intercept, slope=max(slope, 0.0))


def train_toxicity(labelled: DataFrame, most_words: int = MOST_WORDS) -> ToxicityModel:
    """A model from ``doc_id, text, toxic``; every fourth text is left to the calibration.

    Rows without a label are left out. Without texts of both kinds every score is low.
    """
    labelled = labelled.where(F.col("toxic").isNotNull()).withColumn("toxic", F.col("toxic") == 1)
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = word_ratios(count_words(labelled.where(~for_curve).select("text", "toxic")), most_words)
    return calibrated(model, compare_models(labelled.where(for_curve).select("text", "toxic"), model, "ratio"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: likelier toxic) and ``predicted`` (1 from 0.5 on).

    Columns of those two names are replaced. Null and empty texts get the score of a text without
    any telling word.
    """
    compared = compare_models(documents, model, "_ratio")
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + model.slope * _root("_ratio"))))
    return (
        compared.withColumn("score", score).drop("_ratio").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = held_out_by(0, 5)
    known = labels.where(~held_out & F.col("toxic").isNotNull())
    model = train_toxicity(documents.where(~held_out).join(if_small(known), "doc_id"))
    found = score_toxicity(documents.withColumn("held_out", held_out), model)
    return found.select("doc_id", "held_out", "score", "predicted")
