"""Language identification with bit-sliced Bloom filters of character n-grams.

Training counts the n-grams of every labelled text per language. An n-gram belongs to each language
that uses it at least ``OWN_SHARE`` times as often as the language that uses it most, so a foreign
passage inside a text does not teach its n-grams to the wrong language. All languages share one
Bloom filter whose slots hold a bit mask of languages: one look-up ANDs the masks of an n-gram's
slots and returns every language that contains the n-gram. The bits are counted per language over
the whole text, corrected for each language's false-positive rate, and the largest count decides.

The filter has a fixed number of slots, so what is sent to the driver and to the tasks is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import few_texts_at_once, has_letter, held_out_by, padded_lower, small_table
from staylens.llm.vectors import Chunk, GramCounts, byte_grams, chunks, letters, mixed, sums_per_text

GRAM_BYTES = 4
OWN_SHARE = 0.3
SLOT_BITS = 22
PROBES = 3
#: Returned for a text that is null or has no letter.
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[w][slot]`` holds the bits of languages 64w to 64w+63, most frequent language first."""

    languages: list[str]
    masks: list[np.ndarray]
    false_positive: np.ndarray


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    hashes = mixed(codes)
    step = np.uint64(64 // PROBES)
    return [((hashes >> (step * np.uint64(i))) & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64) for i in range(PROBES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, GramCounts] = {}
    for batch in batches:
        texts, langs = batch.column("text"), batch.column("lang")
        for lang in pc.unique(langs).to_pylist():
            for chunk in chunks(texts.filter(pc.equal(langs, lang))):
                codes, valid = byte_grams(letters(chunk.data), chunk.offsets, GRAM_BYTES)
                counts.setdefault(lang, GramCounts()).add(codes[valid])
    for lang, found in counts.items():
        for codes, n in found.ranges():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)],
                names=["lang", "code", "n"],
            )


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch.column("code").to_numpy().astype(np.uint64)
        for slots in _slots(codes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots.astype(np.int32)), batch.column("word"), batch.column("bits")],
                names=["slot", "word", "bits"],
            )


@few_texts_at_once
def train_language_filters(labelled: DataFrame) -> LanguageFilters:
    """Filters of every language in ``labelled(text, lang)``; rows without a language are left out."""
    spark = labelled.sparkSession
    counts = (
        labelled.where(F.col("lang").isNotNull())
        .select(padded_lower("text").alias("text"), F.col("lang").cast("string").alias("lang"))
        .mapInArrow(_count_grams, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").collect()
    languages = [row["lang"] for row in totals]
    size = 1 << SLOT_BITS
    masks = [np.zeros(size, np.uint64) for _ in range(max(1, -(-len(languages) // 64)))]
    if languages:
        numbers = [(row["lang"], i, float(row["total"])) for i, row in enumerate(totals)]
        known = small_table(spark, numbers, {"lang": pa.string(), "i": pa.int32(), "total": pa.float64()})
        rates = counts.join(F.broadcast(known), "lang").select("code", "i", (F.col("n") / F.col("total")).alias("rate"))
        top = rates.groupBy("code").agg(F.max("rate").alias("top"), F.collect_list(F.struct("i", "rate")).alias("uses"))
        owned = top.select("code", "top", F.explode("uses").alias("use")).where(F.col("use.rate") >= OWN_SHARE * F.col("top"))
        bits = owned.groupBy("code", F.floor(F.col("use.i") / 64).cast("int").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, use.i % 64)")).alias("bits")
        )
        filled = bits.mapInArrow(_fill_slots, "slot int, word int, bits long").groupBy("slot", "word").agg(
            F.bit_or("bits").alias("bits")
        )
        rows = filled.toArrow()  # at most one row per slot and 64 languages
        slots, word = rows["slot"].to_numpy(), rows["word"].to_numpy()
        found = rows["bits"].to_numpy().view(np.uint64)
        for w, mask in enumerate(masks):
            mask[slots[word == w]] = found[word == w]
    filled_share = np.array([np.mean((masks[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(languages))])
    if len(languages) <= 8:
        masks = [masks[0].astype(np.uint8)]
    return LanguageFilters(languages, masks, filled_share**PROBES)


def _language_counts(chunk: Chunk, known: LanguageFilters) -> np.ndarray:
    """n-grams of each text (rows) that each language (columns) contains, less the expected false hits."""
    codes, valid = byte_grams(letters(chunk.data), chunk.offsets, GRAM_BYTES)
    slots = _slots(codes)
    grams = sums_per_text(valid, chunk.offsets)
    counted = np.zeros((len(grams), len(known.languages)))
    for w, mask in enumerate(known.masks):
        hits = np.where(valid, mask[slots[0]], mask.dtype.type(0))
        for more in slots[1:]:
            hits &= mask[more]
        for i in range(64 * w, min(64 * w + 64, len(known.languages))):
            counted[:, i] = sums_per_text((hits >> mask.dtype.type(i % 64)) & mask.dtype.type(1), chunk.offsets)
    expected = grams[:, None] * known.false_positive
    return np.maximum(counted - expected, 0) / (1 - np.minimum(known.false_positive, 0.999))


def identify_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Columns of those two names are replaced. A null text or one without a letter gets
    ``UNDETERMINED`` and 0, and so does every text when no language was learned. Equal counts go to
    the language with more training text; a text without any known n-gram goes there with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def decide(texts: pa.Array) -> pa.Array:
        known = shared.value
        names, scores = [], []
        for chunk in chunks(texts):
            counted = _language_counts(chunk, known)
            best = counted.argmax(axis=1)
            top, total = counted.max(axis=1), counted.sum(axis=1)
            names.append(np.array(known.languages, object)[best])
            scores.append(np.divide(top, total, out=np.zeros(len(best)), where=total > 0))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"]
        )

    if not filters.languages:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = decide(padded_lower("text"))
    lettered = has_letter()
    return (
        documents.withColumn("_found", found)
        .withColumn("lang_pred", F.when(lettered, F.col("_found.lang_pred")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(lettered, F.col("_found.score")).otherwise(0.0))
        .drop("_found")
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known language."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = held_out_by(2, 4)
    filters = train_language_filters(documents.where(~held_out).select("text", "lang"))
    found = identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), filters)
    return found.select("doc_id", "held_out", "lang_pred", "score")
