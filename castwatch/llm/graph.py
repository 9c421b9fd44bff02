"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castwatch.llm.common import stored


def _linked_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the least node next to it.

    ``larger_only`` links neighbours above the node; otherwise the node itself and neighbours below it
    are linked. The least neighbour is an aggregate with partial sums on the map side, and it is joined
    back, so that a node with very many neighbours is never one task's work.
    """
    around = edges.union(edges.select("low", "high")).toDF("node", "near") if larger_only else edges.toDF("node", "near")
    least = around.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    joined = around.join(least, "node")
    if larger_only:
        pairs = joined.filter("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        pairs = joined.select(F.col("near").alias("high"), F.col("least").alias("low")).union(least.select("node", "least"))
    return pairs.filter("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of ``edges`` (two columns of integers) to the least node of its component.

    Alternates two steps that turn every component into a star around its least node (Kiveris et al.,
    2014); the number of rounds grows with the logarithm of the component's size. Each round is written
    to the shared folder. Returns ``node`` and ``root``, also for the root itself. Repeated edges, loops
    and edges in either direction are allowed; no edges give no rows.
    """
    a, b = edges.columns
    edges = stored(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high > low").distinct(), "edges"
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = stored(_linked_to_least(_linked_to_least(edges, True), False), "edges")
    return edges.toDF("node", "root").union(edges.select("low", "low").distinct())
