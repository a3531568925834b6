"""Conversations from trees of replies, formatted for training.

A tree's root-to-leaf paths are enumerated by self-joins that double the distance they reach: a
message's parent, its grandparent, its ancestor four up, and so on. Paths are ranked by the mean
score of their messages, and each chosen path becomes one conversation.

In the formatted text ``<|im_start|>role<|im_sep|>text<|im_end|>`` marks a turn. Text that would read
as such a mark gets a backslash after its ``<``, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without ``<|``: each ``<``, any backslashes, ``|`` gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def reply_paths(messages: DataFrame, most_paths: int = 1) -> DataFrame:
    """``tree, rank, message, up``: the messages on each tree's best root-to-leaf paths.

    ``messages`` has ``tree, message, parent, score``; a message without a parent in its tree is a
    root. Rank 1 has the highest mean score (null counts as 0), ties going to the smaller leaf; ``up``
    is the distance from the leaf. Messages that reply to each other in a circle are on no path.
    """
    nodes = messages.select("tree", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    known = nodes.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known"))
    jump = nodes.join(known, ["tree", "parent"], "left").select(
        "tree", "message", F.when(F.col("known"), F.col("parent")).alias("to"), F.lit(1).alias("steps"), "score"
    )
    jump = jump.checkpoint()
    most_steps = 2 * jump.count()
    jumps, reach = [jump], 1
    while reach <= most_steps and not jumps[-1].where(F.col("to").isNotNull()).isEmpty():
        last = jumps[-1]
        next_ = last.select("tree", F.col("message").alias("to"), F.col("to").alias("on"), F.col("steps").alias("more"), F.col("score").alias("rest"))
        doubled = last.where(F.col("to").isNotNull()).join(next_, ["tree", "to"], "left").select(
            "tree", "message", F.col("on").alias("to"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), (F.col("score") + F.coalesce("rest", F.lit(0.0))).alias("score")
        )
        at_root = last.where(F.col("to").isNull()).select(*doubled.columns)
        jumps.append(doubled.unionAll(at_root).checkpoint())
        reach *= 2
    replied = nodes.select("tree", F.col("parent").alias("message"))
    leaves = jumps[-1].where(F.col("to").isNull()).join(replied, ["tree", "message"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("steps")), "message")
    paths = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_paths)
    paths = paths.select("tree", "rank", "message", F.lit(0).alias("up"))
    for k, jump in enumerate(jumps[:-1]):
        onward = jump.where(F.col("to").isNotNull()).select("tree", "message", "to")
        further = paths.join(onward, ["tree", "message"]).select("tree", "rank", F.col("to").alias("message"), (F.col("up") + 2**k).alias("up"))
        paths = paths.unionAll(further).checkpoint()
    return paths


def format_conversations(messages: DataFrame, most_paths: int = 1) -> DataFrame:
    """``tree, rank, formatted, segments`` for each chosen path of ``messages``.

    ``messages`` has ``tree, message, parent, role, text, score``; null roles and texts count as empty,
    and (tree, message) is unique. ``segments(text, trained)`` are the pieces that make up
    ``formatted``; the loss is taken on trained ones, the texts of the assistant. A message on several
    paths is trained on in the best of them only.
    """
    paths = reply_paths(messages, most_paths)
    first = paths.groupBy("tree", "message").agg(F.min("rank").alias("_first"))
    texts = messages.select("tree", "message", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = paths.join(first, ["tree", "message"]).join(texts, ["tree", "message"])
    turn = F.struct((-F.col("up")).alias("place"), "role", "text", ((F.col("role") == TRAINED_ROLE) & (F.col("rank") == F.col("_first"))).alias("trained"))
    chosen = turns.groupBy("tree", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def part(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    no = F.lit(False)
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                part(F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR)), no), part(escape(t["text"]), t["trained"]), part(F.lit(END + "\n"), no)
            ),
        )
    )
    return chosen.select("tree", "rank", segments.alias("segments")).select("tree", "rank", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    marked = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn: F.contains(turn, F.lit(SEPARATOR)))
    return F.transform(
        marked,
        lambda turn: F.struct(
            unescape(F.substring_index(turn, SEPARATOR, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(turn, SEPARATOR, -1), END, 1)).alias("text"),
        ),
    )


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Conversations given as rows ``conv_id, turn, role, text`` as trees in which each turn replies to the one before.

    Rows are ordered by turn, a null turn first, and rows of one turn by role and text; repeated rows
    are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    message = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), message.alias("message"), "role", "text").select(
        "tree", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation formatted and read back: its turns, its trained text and its length."""
    formatted = format_conversations(linear_trees(conversations).checkpoint())
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    read = formatted.select(F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
