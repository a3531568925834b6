"""A hash tree over the rows of a dataset: one root vouches for all of them, and a short proof for each.

Leaves form one tree per group, in order, and the groups' roots form a tree above them. A parent is the
SHA-256 of up to ``RUN`` consecutive nodes. At every level each node joins with its siblings, whose places
follow from its own; the first node of a run then emits the parent. No task needs more than one run at a
time, so a single group may hold all rows.

A row's proof is the digests beside its path to the root. Whoever keeps the root can check a row with it
alone: changed, missing and added rows lead to another root.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.columns import numbered

RUN = 8
#: What a leaf covers, in this order.
LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

_PATH = "array<struct<before:binary,after:binary>>"


def leaf_digest(columns: list[str | Column]) -> Column:
    """Hash of a row's values: each as its UTF-8 length, a colon and itself, or ``-`` if it is null."""
    fields = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(f), F.lit(":"), f), F.lit("-")) for f in fields]), 256)


def _hex(digests: Column) -> Column:
    """Digests in a row as the text of their hexadecimal digits."""
    return F.lower(F.hex(digests))


def _parent(before: Column, node: Column, after: Column) -> Column:
    """Digest of a run, from the hexadecimal digest of one node and the digests on either side."""
    return F.sha2(F.concat(_hex(before), node, _hex(after)), 256)


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the digests before and after them in their run.

    ``nodes`` has ``tree, place, size, digest`` and any other columns; ``size`` counts the tree's nodes.
    """
    start = F.col("place") - F.col("place") % RUN
    run = F.sequence(start, F.least(start + RUN - 1, F.col("size") - 1))
    sibling = F.explode_outer(F.array_remove(run, F.col("place"))).alias("sibling")
    others = nodes.select("tree", F.col("place").alias("sibling"), F.col("digest").alias("other"))
    joined = nodes.select("tree", "place", sibling).join(others, ["tree", "sibling"], "left")
    found = joined.groupBy("tree", "place").agg(F.sort_array(F.collect_list(F.struct("sibling", "other"))).alias("run"))

    def side(is_there) -> Column:
        text = F.transform(F.filter("run", lambda x: is_there(x["sibling"])), lambda x: F.hex(x["other"]))
        return F.unhex(F.array_join(text, ""))

    before, after = side(lambda at: at < F.col("place")), side(lambda at: at > F.col("place"))
    found = found.select("tree", "place", before.alias("before"), after.alias("after"))
    return nodes.join(found, ["tree", "place"]).select(*nodes.columns, "before", "after")


def _grown(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All trees over ``leaves(tree, place, size, digest, ...)``.

    Returns the roots as ``tree, root`` and the leaves with ``path``, the digests on either side at each level
    up to their tree's root. A tree of one leaf has that leaf as its root and an empty path.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, alone, nodes = [], [], leaves
    while largest > 1:
        levels.append(_with_siblings(nodes.where("size > 1")).checkpoint())
        alone.append(nodes.where("size = 1"))
        digest = F.unhex(_parent(F.col("before"), _hex(F.col("digest")), F.col("after"))).alias("digest")
        up = [F.expr(f"place div {RUN}").alias("place"), F.ceil(F.col("size") / RUN).alias("size")]
        nodes = levels[-1].where(F.col("place") % RUN == 0).select("tree", *up, digest)
        largest = -(-largest // RUN)
    alone.append(nodes)
    roots = reduce(DataFrame.unionAll, [a.select("tree", F.col("digest").alias("root")) for a in alone]).checkpoint()

    at_root = F.array().cast(_PATH).alias("path")
    paths = alone.pop().select("*", at_root)
    for level, ended in zip(reversed(levels), reversed(alone), strict=True):
        above = paths.select("tree", F.col("place").alias("up"), F.col("path").alias("onward"))
        joined = level.withColumn("up", F.expr(f"place div {RUN}")).join(above, ["tree", "up"])
        path = F.concat(F.array(F.struct("before", "after")), "onward").alias("path")
        paths = joined.select(*ended.columns, path).unionAll(ended.select("*", at_root))
    return roots, paths


def folded(path: str, leaf: str) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, F.col(leaf), lambda node, level: _parent(level["before"], node, level["after"]))


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``path``, the proof that each row belongs to the root.

    ``leaf`` names the column with each row's hexadecimal digest. Rows of a ``group`` are ordered by ``order``
    and then by their digest, groups by their value, null first. An empty table gives an empty result.
    """
    rows = rows.withColumn("digest", F.unhex(leaf)).checkpoint()
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("size"))
    groups = numbered(groups.repartitionByRange("_group"), [], ["_group"], "tree").select("_group", "tree", "size").checkpoint()
    placed = rows.join(groups, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    placed = numbered(placed.repartitionByRange("tree", order, "digest"), ["tree"], [order, "digest"], "place").checkpoint()
    subroots, paths = _grown(placed)
    trees = groups.count()
    upper = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(trees).cast("long").alias("size"), F.col("root").alias("digest"))
    root, onward = _grown(upper)
    onward = onward.join(root.select("tree", _hex(F.col("root")).alias("root")), "tree")
    onward = onward.select(F.col("place").alias("tree"), _hex(F.col("digest")).alias("subroot"), "root", F.col("path").alias("onward"))
    whole = F.concat("path", "onward").alias("path")
    return paths.join(onward, "tree").select(*[c for c in rows.columns if c != "digest"], "subroot", "root", whole)


def document_manifest(documents: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every document, and whether a slightly changed copy would still pass.

    Columns: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``. Trees follow ``lang``. Of every
    third document (by the checksum of its id) the copy under test has A-Z in lower case; the others are
    tested unchanged. Null values have a digest of their own; equal rows have equal leaves; other columns
    are left aside; an empty table gives an empty result.
    """
    capitals = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, capitals).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "lang", leaf_digest(LEAF_COLUMNS).alias("leaf"), leaf_digest([*LEAF_COLUMNS[:-1], changed]).alias("copy")
    )
    proofs = with_proofs(leaves, "lang", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda level: F.concat(_hex(level["before"]), _hex(level["after"]))), "")
    checked = proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded("path", "copy").alias("folded_root")
    )
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_with_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, with every proof tried out."""
    return document_manifest(spark.read.parquet(f"{folder}/documents.parquet"))
