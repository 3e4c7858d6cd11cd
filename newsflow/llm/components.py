"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.operators.lineage import materialize


def _hung_lower(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours under the smallest number around each node.

    With ``larger``, every node hangs its larger neighbours under the smallest of itself and
    its neighbours; otherwise its smaller neighbours and itself.  Both keep the components.
    """
    pairs = edges.union(edges.select("parent", "node")) if larger else edges
    lowest = pairs.groupBy("node").agg(F.min("parent").alias("low"))
    joined = pairs.join(lowest, "node")
    if larger:
        hung = joined.where(F.col("parent") > F.col("node")).select("parent", F.least("node", "low"))
    else:
        hung = joined.select("parent", "low").union(lowest)
    return hung.toDF("node", "parent").where(F.col("node") > F.col("parent")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not itself the smallest of its component.

    ``edges`` has two integer columns.  The two steps alternate until every node hangs
    directly under its component's smallest, which takes a number of passes that grows
    with the logarithm of the number of nodes.  No component is ever gathered in one
    task: a node with very many edges is only a large key of a sum and a join.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent"))
    now = materialize(now.where(F.col("node") > F.col("parent")).distinct())
    state = None
    while True:
        found = now.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return now.select("node", F.col("parent").alias("root"))
        state = found
        now = materialize(_hung_lower(_hung_lower(now, larger=True), larger=False))
