"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.staging import staged


def _link_to_least(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    Either only the larger neighbours of every node are linked anew, or only
    the smaller ones together with the node itself.
    """
    if smaller_only:
        sides = links
    else:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = sides.join(least, "a")
    if smaller_only:
        found = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        found = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return found.distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Every linked ``node`` with the ``component``: the least node it can reach.

    ``links`` has two integer columns ``a`` and ``b``.  Two steps alternate
    until nothing changes: each node's larger neighbours, then its smaller
    ones, are linked to the least node around it.  A component becomes a star
    within about as many rounds as the logarithm of its longest path.  Each
    round's links are written to the shared checkpoint folder.
    """
    links = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        links = staged(_link_to_least(_link_to_least(links, smaller_only=False), smaller_only=True), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
