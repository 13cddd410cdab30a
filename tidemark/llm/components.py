"""Connected components by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with its component: ``node``, ``component`` (its smallest node).

    ``links`` has long columns ``a`` and ``b``.  In each round every node moves to the
    neighbour, or itself, that comes first in a shuffled order, and links between moved
    nodes stay.  Links shrink by a constant share a round, whatever the shape.  Links of a
    node to itself count only to list it; links with a null end are dropped.
    """
    links = stage(links.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna().distinct(), "links")
    labels = stage(links.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "nodes").withColumn("root", F.col("node"))
    links = links.where("a <> b")
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ranked = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("rank"), F.col("b").alias("to"))).alias("best"))
        own = F.struct(F.xxhash64("a").alias("rank"), F.col("a").alias("to"))
        moves = stage(ranked.select(F.col("a").alias("from"), F.least("best", own)["to"].alias("to")), "moves")
        labels = labels.join(moves, F.col("root") == F.col("from"), "left").select("node", F.coalesce("to", "root").alias("root"))
        links = stage(
            links.join(moves.select(F.col("from").alias("a"), F.col("to").alias("c")), "a")
            .join(moves.select(F.col("from").alias("b"), F.col("to").alias("d")), "b")
            .where("c <> d").select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
    labels = stage(labels, "labels")
    names = stage(labels.groupBy("root").agg(F.min("node").alias("component")), "components")
    return labels.join(names, "root").select("node", "component")
