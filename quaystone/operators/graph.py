"""Graph algorithms over edge DataFrames, iterated as Spark jobs.

Each iteration is a join and a grouped aggregate; lineage is cut with a
reliable ``checkpoint()`` (written under the session's shared checkpoint
folder) so long iterations neither grow the plan nor depend on lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as ``(left, right)``
    edges. Returns one row per distinct left node: ``node`` and ``component``
    = the smallest left node of its component (binary order).

    Minimum-label propagation with pointer jumping: each right node takes the
    smallest label of its left neighbours, each left node the smallest label
    of its right neighbours, and then the label of its label (a node of the
    same component with a label no larger), which roughly halves long chains
    per round. Rounds repeat until no label changes; labels only decrease, so
    this ends. Every step is a join or a grouped minimum, which combines on
    the map side, so a right node shared by a third of all left nodes is
    still reduced in parallel."""
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where(
        F.col("l").isNotNull() & F.col("r").isNotNull()).distinct().checkpoint()
    labels = e.select(F.col("l").alias("node"), F.col("l").alias("label")).distinct().checkpoint()
    while True:
        right_label = (e.join(labels, e["l"] == labels["node"])
                       .groupBy("r").agg(F.min("label").alias("label")))
        offered = e.join(right_label, "r").groupBy("l").agg(F.min("label").alias("offer"))
        stepped = (labels.join(offered, labels["node"] == offered["l"], "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           F.col("label").alias("before")))
        hop = stepped.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = (stepped.join(hop, stepped["label"] == hop["_via"], "left")
                  .select("node", F.least("label", F.coalesce("_hop", "label")).alias("label"),
                          "before")).checkpoint()
        moved = jumped.where(F.col("label") < F.col("before")).limit(1).count()
        labels = jumped.select("node", "label")
        if moved == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def weighted_pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-10) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)`` and the node
    set ``nodes(node)``: rank(v) = (1-d)/N + d * (sum over u->v of
    rank(u) * w(u,v) / W(u) + (mass of nodes without out-edges) / N),
    ranks summing to 1. Iterates until the L1 change is below ``tolerance``.

    Nodes are numbered first, so that iterations shuffle numbers, however long the
    nodes' names are. Each iteration joins the edge shares with the current ranks, sums the
    inflow per node and joins it back to the ranks, keeping the old rank in
    the same row. The new ranks are checkpointed (so every iteration starts
    from a stored table, never a growing plan) and one aggregate over them
    returns two numbers: the L1 change and the mass of nodes without
    out-edges for the next step. Returns ``node, rank``."""
    if not 0 < damping < 1:
        raise ValueError("damping must be between 0 and 1")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    numbers = nodes.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    nodes = numbers.select(F.col("number").alias("node"))
    edges = (edges.join(numbers.select(F.col("node").alias("src"), F.col("number").alias("_from")), "src")
             .join(numbers.select(F.col("node").alias("dst"), F.col("number").alias("_to")), "dst")
             .select(F.col("_from").alias("src"), F.col("_to").alias("dst"), "weight")).checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    share = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
             .checkpoint())
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = (nodes.join(has_out, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out"),
                     F.lit(1.0 / n).alias("rank"))).checkpoint()
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:  # the change shrinks by the damping factor each time
        flow = (share.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        cached = (ranks.join(flow, ranks["node"] == flow["dst"], "left")
                  .select("node", "has_out", F.col("rank").alias("old"),
                          (F.lit((1.0 - damping) / n)
                           + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0))
                                               + F.lit(dangling / n))).alias("rank"))
                  .persist())
        new = cached.checkpoint()
        cached.unpersist()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("dangling")).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tolerance:
            break
    return numbers.join(ranks.select(F.col("node").alias("number"), "rank"), "number").select("node", "rank")
