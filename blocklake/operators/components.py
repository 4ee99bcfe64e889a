"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _attach(pairs: DataFrame, keep) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = pairs.where(keep).join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return linked.unionByName(own).where("a <> b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` (src, dst) touches.

    ``component`` is the smallest node that can be reached. Rounds alternate
    two steps: link a node's larger neighbours to the smallest node it sees,
    then link all its smaller neighbours to the smallest of them. Distances
    shrink geometrically, so a chain of n nodes takes about log n rounds, and
    the loop ends only when nothing changes any more. Each round is written to
    ``spark.checkpoint.dir``; the driver sees a count and a checksum per round.
    Edges with a NULL end link nothing.
    """
    links = (
        edges.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst")
        .distinct()
    )
    links = links.checkpoint()
    seen = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        starred = _attach(both, F.col("v") > F.col("u"))
        down = starred.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        links = _attach(down, F.lit(True)).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every row of ``nodes`` (node); an unlinked node is
    its own component. ``edges`` as in :func:`component_labels`."""
    labels = component_labels(edges)
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
