"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where docs is what the stage before kept and the folder holds
the other tables, and returns its result. All but the last return rows of ``documents``, unchanged
but for a filled-in language.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import has_letter, without_ids
from staylens.llm.contamination import contaminated
from staylens.llm.exact import exact_groups
from staylens.llm.language import UNDETERMINED, identify_language, train_language_filters
from staylens.llm.packing import TOKENIZER_FILE, pack_documents
from staylens.llm.similar import similar_groups
from staylens.sources.sinks import new_work_dir


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a letter; a missing language is filled in if any language could be learned."""
    filters = train_language_filters(docs.select("text", "lang"))
    found = identify_language(docs.where(has_letter()), filters)
    predicted = F.nullif(F.col("lang_pred"), F.lit(UNDETERMINED))
    return found.withColumn("lang", F.coalesce("lang", predicted)).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_ids(docs, exact_groups(docs).where("not kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_ids(docs, similar_groups(docs).where("doc_id <> component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_ids(docs, contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document's tokens in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language", with_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each stage's result is stored before the next reads it."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
