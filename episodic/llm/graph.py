"""Connected components of a graph of document links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``: the smallest node it can reach.

    Each round a node takes the smallest label among its neighbours, and then
    the label of that label, so chains shrink by more than half a round.  The
    loop ends when no label changes.  Minima are taken in partial sums, so a
    node with very many links is no burden to one task.

    Both directions of a link come from one stored result.  A source that finds
    other links each time it runs would otherwise leave some with one direction.
    """
    links = stored(links.select("a", "b"), "links")
    edges = stored(links.union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        offered = (edges.join(labels, edges["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
                   .union(labels).groupBy("node").agg(F.min("component").alias("near")))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        new = stored(offered.join(onward, "near").select("node", F.least("near", "far").alias("component")), "labels")
        before = labels.withColumnRenamed("component", "was")
        if new.join(before, "node").where("component <> was").isEmpty():
            return new
        labels = new
