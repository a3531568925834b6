"""Column expressions and joins that several text operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A side of a join is broadcast only when it is counted to have at most so many (narrow) rows.
BROADCAST_ROWS = 1_000_000
#: Texts that an executor and a Python worker hand over at once, at most, while an operator runs its steps.
TEXTS_AT_ONCE = 1000


def few_texts_at_once[**P, R](operator: Callable[P, R]) -> Callable[P, R]:
    """An operator on a table of texts whose own Spark jobs pass at most ``TEXTS_AT_ONCE`` rows to Python at once.

    Both sides hold such a batch in memory outside the heap and keep that memory for later steps. The
    session's setting is lowered only while the operator is called; the result, run later, follows the session.
    """

    @wraps(operator)
    def limited(documents: DataFrame, *args: P.args, **kwargs: P.kwargs) -> R:
        conf, name = documents.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
        before = conf.get(name)
        if not 0 < int(before) <= TEXTS_AT_ONCE:
            conf.set(name, str(TEXTS_AT_ONCE))
        try:
            return operator(documents, *args, **kwargs)
        finally:
            conf.set(name, before)

    return limited


def text_or_empty(name: str = "text") -> Column:
    """The text, a null one as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def has_letter(name: str = "text") -> Column:
    """Whether the text has a letter of any script; false for a null text."""
    return text_or_empty(name).rlike(r"\p{L}")


def padded_lower(name: str = "text") -> Column:
    """The lower-case text between spaces, so that the first and last words have word edges."""
    return F.concat(F.lit(" "), F.lower(text_or_empty(name)), F.lit(" "))


def held_out_by(remainder: int, parts: int) -> Column:
    """Whether ``crc32(doc_id as text) mod parts`` is the remainder kept for checking."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == remainder


def small_table(spark: SparkSession, rows: list[tuple], columns: dict[str, pa.DataType]) -> DataFrame:
    """A table of a few rows that the driver holds.

    They go to Spark as Arrow data. Plain Python rows would start further Python processes on every
    executor, which keep their memory while later steps run.
    """
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return spark.createDataFrame(pa.table({c: pa.array(v, t) for (c, t), v in zip(columns.items(), values, strict=True)}))


def if_small(narrow: DataFrame) -> DataFrame:
    """A table of ids for a join: broadcast when counted small enough, else left to a shuffle join."""
    return F.broadcast(narrow) if narrow.count() <= BROADCAST_ROWS else narrow


def join_spread(many: DataFrame, few: DataFrame, keys: list[str], deal_by: str) -> DataFrame:
    """Inner join of ``many`` rows to ``few``, which has one row per key, with frequent keys dealt out.

    Keys with more than a ten-thousandth of the rows (and more than 100) are at most 10,000; this
    bounded list is broadcast, their rows are dealt over several tasks by ``deal_by`` and their row
    of ``few`` is repeated for each. ``many`` is read twice more to find them, so it should be stored.
    """
    together = max(100, many.count() // 10_000)
    frequent = many.groupBy(*keys).count().where(F.col("count") > together)
    frequent = F.broadcast(frequent.select(*keys, F.ceil(F.col("count") / together).alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    many = many.join(frequent, keys, "left").withColumn("_part", F.pmod(F.xxhash64(deal_by), parts)).drop("_parts")
    few = few.join(frequent, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return many.join(few.withColumn("_part", F.col("_part").cast("long")), [*keys, "_part"]).drop("_part")


def numbered(rows: DataFrame, by: list[str], order: list[str], into: str) -> DataFrame:
    """``rows`` with a gapless number from 0 within each value of ``by``, however many rows share it.

    Rows are stored once and numbered within the stored partition they lie in; the counts of the
    partitions before are then added. No task sorts more rows than one partition holds.
    """
    rows = rows.withColumn("_segment", F.spark_partition_id()).checkpoint()
    counts = rows.groupBy(*by, "_segment").agg(F.count("*").alias("_count"))
    so_far = Window.partitionBy(*by).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*by, "_segment", F.coalesce(F.sum("_count").over(so_far), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*by, "_segment").orderBy(*order)) - 1
    placed = rows.withColumn("_place", place).join(before, [*by, "_segment"])
    return placed.withColumn(into, F.col("_before") + F.col("_place")).drop("_segment", "_place", "_before")


def without_ids(documents: DataFrame, dropped: DataFrame) -> DataFrame:
    """``documents``, unchanged but for the rows whose doc_id is in ``dropped``."""
    dropped = dropped.select("doc_id").distinct().checkpoint()
    return documents.join(if_small(dropped), "doc_id", "left_anti").select(*documents.columns)
