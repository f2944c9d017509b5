"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventlens.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is named by
    its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so label paths halve and the rounds grow with the
    logarithm of a component's width.  Only minima are shuffled, so a node
    with very many edges costs each task one row.  Every round's labels are
    stored, which keeps plans short, and joined by a shuffle: broadcasts would pass
    them through the driver in every round.  Self-loops and repeated edges do no
    harm; an edge with a null end is left out.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    both = stored(pairs.union(pairs.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.min("b").alias("m"))
                    .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels.hint("merge"), both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("m")))
        lower = (labels.join(near.hint("merge"), "node")
                 .select("node", F.col("component").alias("was"),
                         F.least("component", "m").alias("next")))
        roots = labels.select(F.col("node").alias("next"), F.col("component").alias("root"))
        moved = stored(lower.join(roots.hint("merge"), "next")
                       .select("node", "was", F.least("next", "root").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.filter("was != component").isEmpty():
            return labels
