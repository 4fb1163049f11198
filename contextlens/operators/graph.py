"""Iterative graph algorithms on small symbol graphs, as DataFrame loops.

Nodes are lexicon symbols, so the graphs are bounded by the lexicon size, but
each step is still an ordinary join and aggregate executed by Spark. Every
step's result is written with a reliable ``checkpoint()`` (the folder named by
``spark.checkpoint.dir``): the plan of the next step starts from that file,
so plans do not grow with the number of steps and a lost executor recomputes
one step, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node of its connected component.

    ``edges`` has columns ``a, b`` (undirected). Labels start as the node
    itself. Each step takes the smallest label among neighbours, then the label
    of that label, so that even long chains need few steps. It ends when no
    label changes.
    """
    both = (
        edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least("node", F.min("dst")).alias("component"))
    labels = labels.checkpoint(eager=True)
    while True:
        offers = both.join(labels, both["dst"] == labels["node"]).groupBy("src").agg(F.min("component").alias("offer"))
        nearer = labels.join(offers, labels["node"] == offers["src"]).select(
            "node", F.col("component").alias("_old"), F.least("component", "offer").alias("_via")
        )
        jumps = labels.select(F.col("node").alias("_via"), F.col("component").alias("_next"))
        jumped = nearer.join(jumps, "_via").select(
            "node", F.least("_via", "_next").alias("component"), (F.least("_via", "_next") < F.col("_old")).alias("_changed")
        )
        labels = jumped.checkpoint(eager=True)
        if labels.where("_changed").isEmpty():
            return labels.select("node", "component")


# PageRank steps chained in one plan between two checkpoints.
STEPS_PER_CHECKPOINT = 10


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12, max_steps: int = 10_000) -> DataFrame:
    """``node, rank``: stationary PageRank of a weighted directed graph (ranks sum to 1).

    ``edges`` has ``src, dst, weight``. The rank of nodes without out-edges is
    spread evenly over all nodes. Because that spread equals the uniform
    teleport, the ranks are the normalised solution of ``x = (1 - d) / n + d * P'x``
    where ``P'`` only holds the real edges (dangling mass simply leaves the
    system). A step is therefore one join and one aggregate with no global sum,
    several steps chain in one plan between checkpoints, and one final sum
    normalises. Stops when the total absolute change over a chain of steps is
    below ``tolerance``.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    moves = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
    moves = moves.groupBy("src", "dst").agg(F.sum("p").alias("p")).checkpoint(eager=True)
    zeros = nodes.select("node", F.lit(0.0).alias("c"))
    base = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        inflow = moves.join(x, moves["src"] == x["node"]).select(F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("c"))
        summed = inflow.unionByName(zeros).groupBy("node").agg(F.sum("c").alias("c"))
        return summed.select("node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("x"))

    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint(eager=True)
    done = 0
    while done < max_steps:
        chained = x
        for _ in range(min(STEPS_PER_CHECKPOINT, max_steps - done)):
            chained = step(chained)
        chained = chained.checkpoint(eager=True)
        done += STEPS_PER_CHECKPOINT
        change = (
            chained.join(x.withColumnRenamed("x", "_old"), "node")
            .agg(F.sum(F.abs(F.col("x") - F.col("_old"))).alias("c"))
            .collect()[0]["c"]
        )
        x = chained
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by more than {tolerance} after {done} steps")
    total = x.agg(F.sum("x").alias("t")).collect()[0]["t"]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
