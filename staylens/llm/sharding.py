"""Shards of even row counts that keep linked documents together, by balanced label propagation.

Every document starts on a pseudo-random shard. In each round, documents that share a link key move
towards the shard where most of them are; a shard that more want to join than its quota has room for
admits a share of them, chosen by hash, and the others try another shard in the next round. Documents
of one key that sit on one shard behave alike, so a round joins and moves (key, shard) counts, not
documents. A key with more documents than a shard holds is split into blocks of half a shard first.

The rounds may leave keys on several shards, or a shard with more than its quota. So all keys are then
given room, largest first: on their own shard if it has room, else on the fullest one that has. Only
keys that fit on no shard stay split. This plan is made from the number of keys of each size.

Documents without links then even the shards out exactly: each shard ends with the same number of
rows, or one more.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import join_spread, numbered, text_or_empty

MOST_ROUNDS = 12


def _listed(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def _at(values: list[int], index: str) -> Column:
    return F.get(_listed(values), F.col(index))


def _share(*columns: object) -> Column:
    """A pseudo-random number from 0 to below 1 that the columns decide."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 20)) / float(1 << 20)


def propagate(cells: DataFrame, shards: int, room: int, rounds: int = MOST_ROUNDS) -> DataFrame:
    """``unit, size, shard`` for each unit of ``cells(unit, shard, n)``; the shard is -1 if it still lies on several.

    ``n`` documents of the unit are on the shard; no shard is to hold more than ``room`` of all.
    """
    cells = cells.checkpoint()
    for turn in range(rounds):
        held = {row["shard"]: row["n"] for row in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        free = [room - held.get(s, 0) for s in range(shards)]
        wish = F.max(F.struct((_at(free, "shard") > 0).alias("fits"), "n", _share("unit", "shard", F.lit(turn)), "shard"))
        wishes = cells.groupBy("unit").agg(F.sum("n").alias("total"), F.count("*").alias("spread"), wish.alias("wish"))
        wishes = wishes.select("unit", "total", "spread", F.col("wish.shard").alias("to"), (F.col("total") - F.col("wish.n")).alias("moving"))
        wishes = wishes.checkpoint()
        wanted = {row["to"]: row["n"] for row in wishes.where("spread > 1").groupBy("to").agg(F.sum("moving").alias("n")).collect()}
        if not wanted:
            break
        admitted = [int(1e6 * min(1.0, max(free[s], 0) / max(wanted.get(s, 0), 1))) for s in range(shards)]
        moves = wishes.where((F.col("spread") == 1) | (_share("unit", F.lit(turn + rounds)) * 1e6 < _at(admitted, "to")))
        stays = cells.join(moves.select("unit"), "unit", "left_anti").select("unit", "shard", "n")
        cells = moves.select("unit", F.col("to").alias("shard"), F.col("total").alias("n")).unionAll(stays).checkpoint()
    shard = F.when(F.count("*") == 1, F.min("shard")).otherwise(-1)
    return cells.groupBy("unit").agg(F.sum("n").alias("size"), shard.alias("shard"))


def plan_units(counts: dict[tuple[int, int], int], quota: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Shards with room for whole units, given how many there are of each (size, shard).

    Each entry (size, shard, first, end, to) sends the units numbered ``first`` to ``end`` - 1 among those of that
    size and shard to the shard ``to``. Units in no entry fit nowhere.
    """
    free, plan = list(quota), []
    by_size: dict[int, list[tuple[int, int]]] = {}
    for (size, shard), n in sorted(counts.items()):
        by_size.setdefault(size, []).append((shard, n))
    for size in sorted(by_size, reverse=True):
        waiting = []
        for shard, n in by_size[size]:
            stay = min(n, free[shard] // size) if shard >= 0 else 0
            if stay:
                plan.append((size, shard, 0, stay, shard))
                free[shard] -= stay * size
            waiting.append((shard, stay, n))
        for shard, first, n in waiting:
            for to in sorted(range(len(free)), key=free.__getitem__):
                moved = min(n - first, free[to] // size)
                if moved:
                    plan.append((size, shard, first, first + moved, to))
                    free[to] -= moved * size
                    first += moved
    return plan


def place_units(units: DataFrame, quota: list[int]) -> DataFrame:
    """``unit, shard`` for each of ``units(unit, size, shard)`` that fits whole on a shard."""
    units = numbered(units, ["size", "shard"], ["unit"], "_number").checkpoint()
    counts = {(row["size"], row["shard"]): row["count"] for row in units.groupBy("size", "shard").count().collect()}
    plan = units.sparkSession.createDataFrame(plan_units(counts, quota), "size long, shard int, first long, end long, to int")
    found = units.join(F.broadcast(plan), ["size", "shard"]).where("_number >= first and _number < end")
    return found.select("unit", F.col("to").alias("shard"))


def balanced_shards(documents: DataFrame, shards: int, key: str = "link_key") -> DataFrame:
    """``documents`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 within a shard.

    Rows with an equal, non-null ``key`` are linked and share a shard wherever they fit; row counts of
    shards differ by one at most. ``doc_id`` decides where a row starts. Columns named ``shard`` or
    ``slot`` are replaced. An empty table stays empty.
    """
    documents = documents.withColumn("_start", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).checkpoint()
    total = documents.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    block = max(total // (2 * shards), 1)
    keys = documents.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.when(F.col("_n") <= total // shards, 1).otherwise(F.ceil(F.col("_n") / block))
    unit = F.xxhash64(key, F.pmod(F.xxhash64("doc_id", F.lit(1)), blocks)).alias("unit")
    linked = join_spread(documents.select("doc_id", key, "_start"), keys, [key], "doc_id").select("doc_id", unit, "_start").checkpoint()
    cells = linked.groupBy("unit", F.col("_start").alias("shard")).agg(F.count("*").alias("n"))
    units = place_units(propagate(cells, shards, total // shards), quota).checkpoint()
    placed = join_spread(linked, units, ["unit"], "doc_id").select("doc_id", "shard")

    rows = documents.drop("shard", "slot").join(placed, "doc_id", "left")
    rows = rows.withColumn("_loose", F.col("shard").isNull()).withColumn("shard", F.coalesce("shard", "_start"))
    rows = numbered(rows, ["shard", "_loose"], ["doc_id"], "_number").checkpoint()
    held = {(row["shard"], row["_loose"]): row["count"] for row in rows.groupBy("shard", "_loose").count().collect()}
    bound = [held.get((s, False), 0) for s in range(shards)]
    count = [bound[s] + held.get((s, True), 0) for s in range(shards)]
    # Rows beyond a shard's quota, numbered over all shards, fill the free slots of the others in order.
    over = [0, *accumulate(max(c - q, 0) for c, q in zip(count, quota, strict=True))]
    free = [0, *accumulate(max(q - c, 0) for c, q in zip(count, quota, strict=True))]
    slot = F.col("_number") + F.when(F.col("_loose"), _at(bound, "shard")).otherwise(0)
    rows = rows.withColumn("slot", slot.cast("long")).withColumn("_spare", F.col("slot") - _at(quota, "shard"))
    number = F.when(F.col("_spare") >= 0, F.col("_spare") + _at(over, "shard"))
    rows = rows.withColumn("_spare", number)
    rows = rows.withColumn("_to", F.size(F.filter(_listed(free[:-1]), lambda start: start <= F.col("_spare"))) - 1)
    moved = F.col("_spare").isNotNull()
    rows = rows.withColumn("slot", F.when(moved, _at(count, "_to") + F.col("_spare") - _at(free, "_to")).otherwise(F.col("slot")))
    rows = rows.withColumn("shard", F.when(moved, F.col("_to")).otherwise(F.col("shard")))
    return rows.drop("_start", "_loose", "_number", "_spare", "_to")


def sharded_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard, with equal texts linked."""
    text = text_or_empty()
    documents = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link_key"),
    )
    placed = balanced_shards(documents, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
