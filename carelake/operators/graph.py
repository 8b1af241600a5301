"""Iterative graph algorithms over DataFrames: connected components and PageRank.

Both iterate joins and grouped aggregates until a fixed point.  Every few
iterations the state is checkpointed to the shared checkpoint folder, which
bounds the plan size and the lineage a lost executor would have to replay.
The edge list stays distributed; only one convergence number per check
reaches the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import cut_lineage


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a graph: (node, component), the component being its least node.

    Only nodes with an edge to another node are returned; null ends and loops are ignored.
    Each round links every neighbourhood to its least member, first for the larger neighbours and then for
    the smaller ones, until the edges form one star per component. The number of rounds
    grows with the logarithm of the longest chain, and there is no limit on them. Minima are combined
    before each shuffle, so a node with very many edges needs no task of its own.
    """
    def links(frame: DataFrame) -> DataFrame:
        return frame.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = cut_lineage(links(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))))
    before = state(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = links(both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        large = cut_lineage(large)
        lower = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lower, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lower.select("a", "m"))
        current = cut_lineage(links(small))
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             check_every: int = 10) -> DataFrame:
    """Weighted PageRank with dangling mass spread evenly over all nodes.

    ``nodes`` has column ``node``; ``edges`` has ``src``, ``dst``, ``weight``.
    rank(v) = (1-d)/N + d * (sum over u->v of rank(u) w(u,v)/out(u) + dangling/N).

    The iteration runs on x = d * P'x + (1-d)/N with dangling rows left empty;
    the normalised fixed point x / sum(x) is exactly the PageRank above, and
    each step reads only the previous vector, which is checkpointed. Every
    ``check_every`` steps the L1 change of x is measured; the iteration ends once it is
    below ``tol``, which the damping guarantees.
    """
    nodes = cut_lineage(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = cut_lineage(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p")))
    teleport = (1.0 - damping) / n
    x = cut_lineage(nodes.withColumn("x", F.lit(1.0 / n)))

    def step(cur: DataFrame) -> DataFrame:
        flow = cur.select(F.col("node").alias("src"), "x").join(norm, "src") \
            .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("x") * F.col("_p")).alias("_in"))
        return flow.join(nodes, "node", "right").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x"))

    for i in count(1):
        new = cut_lineage(step(x))
        if i % check_every == 0:
            delta = new.join(x.withColumnRenamed("x", "_prev"), "node").agg(F.sum(F.abs(F.col("x") - F.col("_prev")))).first()[0]
            if delta < tol:
                x = new
                break
        x = new
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
