"""Graph algorithms over small DataFrame graphs, run as iterated joins.

The tower graph has one node per tower, so its size is bounded by the
network, not by the call volume.  The graph is checkpointed once to the
shared checkpoint folder, and so is the state after every round: each round
is then a short plan over two stored inputs, lineage never grows, and a lost
executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlake.session import shared_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Component of every node of an undirected graph, by min-label propagation.

    Returns ``node`` and ``component`` (the smallest node id in its
    component).  Each round gives every node the smallest label among itself
    and its neighbours, then the label that its new label's node has; the
    second step halves long chains.  It runs until no label changes.
    """
    shared_dir(edges.sparkSession)
    both = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
            .distinct()).checkpoint()
    labels = (both.select(F.col("a").alias("node")).distinct()
              .withColumn("label", F.col("node"))).checkpoint()
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "b"), "b")
                   .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offer")))
        nearer = (labels.join(offered, "node")
                  .select("node", "label", F.least("label", "offer").alias("next")))
        ahead = nearer.select(F.col("node").alias("next"), F.col("next").alias("beyond"))
        updated = (nearer.join(ahead, "next")
                   .select("node", F.least("next", "beyond").alias("new"), "label")).checkpoint()
        labels = updated.select("node", F.col("new").alias("label"))
        if updated.where("new < label").isEmpty():
            break
    return labels.select("node", F.col("label").alias("component"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
             damping: float = 0.85, tolerance: float = 1e-10,
             max_iterations: int = 300, check_every: int = 5) -> DataFrame:
    """Weighted PageRank with the mass of dangling nodes spread evenly.

    Solves r(y) = (1-d)/N + d * (sum_x r(x) w(x,y)/W(x) + sum_{z dangling} r(z)/N).
    Returns ``node`` and ``rank``; ranks sum to 1.  The L1 change between
    rounds is measured every ``check_every`` rounds; iteration stops below
    ``tolerance``.
    """
    shared_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    out_weight = e.groupBy("src").agg(F.sum("w").alias("total"))
    transitions = (e.join(out_weight, "src")
                   .select("src", "dst", (F.col("w") / F.col("total")).alias("p"))).checkpoint()
    nodes = (transitions.select(F.col("src").alias("node"))
             .unionByName(transitions.select(F.col("dst").alias("node"))).distinct()
             .join(out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out")),
                   "node", "left")
             .select("node", F.col("has_out").isNotNull().alias("has_out"))).checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank")).checkpoint()
    for i in range(1, max_iterations + 1):
        dangling = ranks.where(~F.col("has_out")).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flows = (transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                 .groupBy(F.col("dst").alias("node"))
                 .agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.join(flows, "node", "left")
               .select("node", "has_out",
                       (F.lit((1 - damping) / n)
                        + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(n))
                        ).alias("rank"),
                       F.col("rank").alias("old"))).checkpoint()
        ranks = new.select("node", "has_out", "rank")
        if i % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta is None or delta < tolerance:
                break
    else:
        raise RuntimeError(f"ranks still changed after {max_iterations} rounds")
    return ranks.select("node", "rank")
