"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``: the smallest node it is connected with.

    Each round every node takes the smallest label among its neighbours', and then the label of its
    label, so labels travel twice as far each time. Only ids are joined and aggregated; rounds are
    cut from each other by checkpoints.
    """
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, "node").select("node", F.least("component", "near").alias("next"), "component")
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("onward"))
        moved = hooked.join(onward, "next").select("node", F.least("next", "onward").alias("next"), "component").checkpoint()
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("next <> component").isEmpty():
            return labels
