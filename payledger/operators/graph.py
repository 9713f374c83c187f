"""Iterative graph algorithms on DataFrames: components, shortest hops, PageRank.

Every round is a pair of joins and aggregations over the edge table and a node
table with one row per node; nothing is collected to the driver except one
number per round (a change count, a residual) to decide when to stop.  Each
round's result is checkpointed to the shared checkpoint folder, which cuts
the lineage (so a lost executor recomputes one round, not all of them) and
keeps plans from growing with the number of rounds.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payledger.session import ensure_checkpoint_dir


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    )
    return both.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id reachable, ignoring direction.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among its neighbours, then the label of its label.  Labels
    only decrease and always name a node of the same component, so the fixed
    point is the component minimum; jumping shortens long chains quickly.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    und = _undirected(edges).checkpoint(eager=True)
    labels = (
        und.groupBy("a")
        .agg(F.min("b").alias("m"))
        .select(F.col("a").alias("node"), F.least("a", "m").alias("label"))
        .checkpoint(eager=True)
    )
    while True:
        nbr = (
            und.join(labels.select(F.col("node").alias("b"), F.col("label").alias("lb")), "b")
            .groupBy("a")
            .agg(F.min("lb").alias("m"))
            .withColumnRenamed("a", "node")
        )
        hooked = labels.join(nbr, "node", "left").select("node", F.least("label", F.coalesce("m", "label")).alias("label"))
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = (
            hooked.join(parent, F.col("label") == F.col("_p"), "left")
            .select("node", F.least("label", F.coalesce("_pl", "label")).alias("label"))
            .checkpoint(eager=True)
        )
        old = labels.select("node", F.col("label").alias("_old"))
        changed = jumped.join(old, "node").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def shortest_hops(edges: DataFrame, source: int) -> DataFrame:
    """(node, hops): least number of directed edges from ``source``; the source has 0.

    Breadth-first search by rounds: the frontier's out-neighbours not yet
    visited become the next frontier.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    arcs = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    visited = spark.createDataFrame([(int(source), 0)], "node bigint, hops int")
    frontier = visited
    for k in itertools.count(1):
        nxt = (
            arcs.join(frontier.select(F.col("node").alias("src")), "src")
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(k))
            .checkpoint(eager=True)
        )
        if nxt.isEmpty():
            return visited
        visited = visited.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt


def pagerank(weighted: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 1000, chain: int = 6) -> DataFrame:
    """(node, rank) of the stationary PageRank over weighted directed edges (src, dst, w).

    Rank of nodes without outgoing edges is spread evenly over all nodes, as
    is the teleport share.  With both uniform, the PageRank vector is the
    solution ``x`` of ``x = damping * P'x + (1 - damping) / N`` scaled to sum
    to 1, where ``P'`` simply drops dangling nodes' mass.  That iteration
    needs no per-round scalar, so ``chain`` rounds run as one plan; after each
    chain the vector is checkpointed and one aggregate gives the largest
    change of the normalised rank, which must fall below ``tol``.
    """
    spark = weighted.sparkSession
    ensure_checkpoint_dir(spark)
    out = weighted.groupBy("src").agg(F.sum("w").alias("out"))
    nodes = (
        weighted.select(F.col("src").alias("node")).unionByName(weighted.select(F.col("dst").alias("node"))).distinct()
    ).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, rank double")
    step = weighted.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).cast("double").alias("p")).checkpoint(eager=True)
    teleport = (1 - damping) / n
    x = nodes.withColumn("x", F.lit(1.0 / n)).checkpoint(eager=True)
    total = 1.0
    done = 0
    while done < max_rounds:
        nxt = x
        for _ in range(chain):
            contrib = (
                step.join(nxt.select(F.col("node").alias("src"), "x"), "src")
                .groupBy("dst")
                .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
                .withColumnRenamed("dst", "node")
            )
            nxt = nodes.join(contrib, "node", "left").select(
                "node", (F.lit(teleport) + damping * F.coalesce("c", F.lit(0.0))).alias("x")
            )
        nxt = nxt.checkpoint(eager=True)
        done += chain
        new_total = nxt.agg(F.sum("x")).first()[0]
        delta = (
            nxt.join(x.select("node", F.col("x").alias("_old")), "node")
            .agg(F.max(F.abs(F.col("x") / F.lit(new_total) - F.col("_old") / F.lit(total))))
            .first()[0]
        )
        x, total = nxt, new_total
        if delta is not None and delta < tol:
            return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks did not converge in {done} rounds")
