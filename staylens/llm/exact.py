"""Exact duplicates through an extendible-hash index on shared files.

The index holds one chain per text hash and length: how many rows it has and its head, the row with
the largest id. Rows are folded into chains where they are read, so a text with very many copies
adds one row per task. The index's directory doubles until no bucket holds more than ``bucket_rows``
chains, and each owner task writes the chains of one run of buckets, a range of hashes, as a file.

Equal hashes are not trusted: every row of a chain with more than one row has its bytes compared with
the head's. Rows that differ (a hash collision) form the next chain of that hash, until none is left.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import if_small, join_spread, small_table, text_or_empty
from staylens.sources.sinks import new_work_dir

#: Chains a bucket of the index may hold before it splits.
BUCKET_ROWS = 50_000
#: Leading hash bits counted at once to find overfull buckets; the directory's largest depth.
MOST_DEPTH = 16


def split_overfull(counts: dict[int, int], bucket_rows: int, most_depth: int = MOST_DEPTH) -> list[tuple[int, int]]:
    """Buckets (prefix, depth) in hash order, none holding more than ``bucket_rows`` unless at full depth.

    ``counts`` has the rows per hash prefix of ``most_depth`` bits. The directory starts as a single
    bucket and doubles its depth as long as a bucket overflows; only overfull buckets split.
    """
    done, open_buckets, depth = [], [0], 0
    while open_buckets:
        held: dict[int, int] = {}
        for prefix, n in counts.items():
            held[prefix >> (most_depth - depth)] = held.get(prefix >> (most_depth - depth), 0) + n
        overfull = [b for b in open_buckets if held.get(b, 0) > bucket_rows and depth < most_depth]
        done += [(b, depth) for b in open_buckets if b not in set(overfull)]
        open_buckets, depth = [half for b in overfull for half in (2 * b, 2 * b + 1)], depth + 1
    return sorted(done, key=lambda bucket: bucket[0] << (most_depth - bucket[1]))


def build_index(entries: DataFrame, path: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Write the chains of ``entries(hash, length, doc_id)`` to ``path`` and return them as read from there.

    Columns: ``hash, length, head, size, bucket``. Files are ordered by hash and hold whole buckets.
    """
    spark = entries.sparkSession
    chains = entries.groupBy("hash", "length").agg(F.max("doc_id").alias("head"), F.count("*").alias("size"))
    chains = chains.checkpoint()
    prefix = F.shiftrightunsigned("hash", 64 - MOST_DEPTH)
    counts = {row["prefix"]: row["count"] for row in chains.groupBy(prefix.alias("prefix")).count().collect()}
    buckets = split_overfull(counts, bucket_rows)
    starts = [prefix << (MOST_DEPTH - depth) for prefix, depth in buckets]
    owners = [(prefix, bisect_right(starts, prefix) - 1) for prefix in counts]
    directory = small_table(spark, owners, {"_prefix": pa.int64(), "bucket": pa.int32()})  # at most 2**MOST_DEPTH rows
    placed = chains.withColumn("_prefix", prefix).join(F.broadcast(directory), "_prefix").drop("_prefix")
    placed.repartitionByRange(len(buckets), "bucket").sortWithinPartitions("bucket", "hash").write.parquet(path)
    return spark.read.parquet(path)


def exact_groups(documents: DataFrame, hash_of: Column | None = None, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Rows with equal texts form a group; a null text equals an empty one. ``keep_id`` is the group's
    largest doc_id, and ``kept`` marks that row. Rows that also share the id are all marked. Other
    columns are left aside. An empty table gives an empty result. ``hash_of`` replaces the hash of
    the column ``text``.
    """
    spark: SparkSession = documents.sparkSession
    chain = ["hash", "length"]
    result = ["doc_id", F.col("head").alias("keep_id"), F.col("size").alias("group_size"), "text_sha256"]
    rest = documents.select("doc_id", text_or_empty().alias("text"))
    rest = rest.withColumn("hash", F.xxhash64("text") if hash_of is None else hash_of)
    rest = rest.withColumn("length", F.octet_length("text"))
    groups = []
    while not groups or not rest.isEmpty():
        work = new_work_dir(spark, "text-index")
        index = build_index(rest.select("doc_id", *chain), f"{work}/chains", bucket_rows)
        shared_text = F.when(F.col("size") > 1, F.col("text")).alias("text")
        hashed = rest.select("doc_id", *chain, F.sha2("text", 256).alias("text_sha256"))
        groups.append(hashed.join(index.where("size = 1"), chain).select(*result))

        # Only texts that share their hash and length with others are moved or stored.
        shared = rest.join(if_small(index.where("size > 1").drop("bucket")), chain)
        shared.withColumn("text_sha256", F.sha2("text", 256)).write.parquet(f"{work}/members")
        several = spark.read.parquet(f"{work}/members")
        heads = several.where("doc_id = head").groupBy(*chain).agg(F.max("text").alias("head_text"))
        differs = F.col("text") != F.col("head_text")
        compared = join_spread(several, heads, chain, "doc_id").select(
            "doc_id", *chain, "head", "size", "text_sha256", F.when(differs, F.col("text")).alias("text")
        )
        compared = compared.checkpoint()
        rest = compared.where("text is not null").select("doc_id", "text", *chain)
        same = compared.where("text is null")
        if not rest.isEmpty():
            others = rest.groupBy(*chain).agg(F.count("*").alias("others"))
            same = same.join(others, chain, "left").withColumn("size", F.col("size") - F.coalesce("others", F.lit(0)))
        groups.append(same.select(*result))
    found = reduce(DataFrame.unionAll, groups)
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it is the one to keep."""
    return exact_groups(spark.read.parquet(f"{folder}/documents.parquet"))
