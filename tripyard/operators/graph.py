"""Iterative graph algorithms over edge tables, as DataFrame joins and aggregates.

Edges are aggregated first (one row per distinct pair with its weight), so
the iterations run over the graph, not over the trips behind it. Each
iteration is a join plus a ``groupBy``; lineage is cut with reliable
``checkpoint()`` calls into the session's checkpoint folder, so a lost
executor re-reads the last checkpoint instead of replaying every iteration.
Only one scalar per iteration (the convergence measure) reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import ensure_checkpoint_dir


def weighted_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Rows of (src, dst) → one edge per distinct pair with its row count as weight."""
    return pairs.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.count(F.lit(1)).alias("weight"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 200) -> DataFrame:
    """Weighted PageRank of a directed graph given as (src, dst, weight).

    With probability ``damping`` the walk follows an out-edge in proportion to
    its weight, otherwise it jumps to a node chosen uniformly; a node without
    out-edges always jumps. Ranks sum to 1. Iterates until the L1 change of the
    rank vector falls below ``tol``, and fails if ``max_iter`` rounds don't reach that.

    Each round is one join of the rank vector with the transition table plus
    one aggregate, and a reliable checkpoint of the new vector; one small
    aggregate then returns both the change and the mass held by nodes without
    out-edges, which the next round spreads uniformly.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    trans = edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")).checkpoint()
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.coalesce(F.col("has_out"), F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    sizes = nodes.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("has_out")).alias("dangling")).first()
    n = sizes["n"]
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    ranks = nodes.select("node", "has_out", F.lit(1.0 / n).alias("rank"))
    dangling = sizes["dangling"] / n
    teleport = (1.0 - damping) / n
    for _ in range(max_iter):
        contrib = (
            trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        spread = teleport + damping * dangling / n
        new = (
            ranks.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
            .select(
                "node",
                "has_out",
                (F.lit(spread) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
            .checkpoint()
        )
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats["dangling"]
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_iter} rounds")
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Undirected components of (src, dst) edges: each node's smallest reachable node id.

    Min-label propagation with pointer jumping: each round every node takes
    the smallest label among itself and its neighbours, then the label of its
    label. Rounds grow with the logarithm of the diameter, not the node count;
    if ``max_iter`` of them are not enough, it fails.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").checkpoint()
    und = (
        edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
        .union(edges.select(F.col("dst").alias("a"), F.col("src").alias("b")))
        .filter(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("comp")).checkpoint()
    for _ in range(max_iter):
        nbr = (
            und.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("comp").alias("m"))
        )
        stepped = labels.join(nbr, "node", "left").select(
            "node",
            F.least(F.col("comp"), F.coalesce(F.col("m"), F.col("comp"))).alias("comp"),
            F.col("comp").alias("old"),
        )
        # Pointer jumping: adopt the label of the node named by the label.
        jump = stepped.select(F.col("node").alias("comp"), F.col("comp").alias("comp2"))
        new = (
            stepped.join(jump, "comp", "left")
            .select(
                "node",
                F.least(F.col("comp"), F.coalesce(F.col("comp2"), F.col("comp"))).alias("comp"),
                "old",
            )
            .checkpoint()
        )
        # The previous label travels with each node, so convergence needs no join.
        changed = new.filter(F.col("comp") != F.col("old")).count()
        labels = new.select("node", "comp")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"{changed} nodes still change their component after {max_iter} rounds")
    return labels


def shortest_paths(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(src, dst, cost, path) of the cheapest way between every two nodes that edges (src, dst, cost) link.

    ``edges`` has one row per ordered pair of different nodes and costs above 0. Each round extends the
    paths that the last one improved by one edge and keeps the cheapest of each pair. Paths have as many
    edges as there were rounds at most, so the result is complete when nothing improves; it fails if
    ``max_rounds`` don't get there. ``path`` lists the nodes from ``src`` to ``dst``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst", "cost").checkpoint()
    steps = edges.select(F.col("src").alias("dst"), F.col("dst").alias("next"), F.col("cost").alias("step"))
    known = edges.withColumn("path", F.array("src", "dst"))
    latest = known
    for _ in range(max_rounds):
        # Only the last stop of the best extension is kept; the path before it is looked up afterwards.
        longer = (
            latest.select("src", "dst", "cost")
            .join(steps, "dst")
            .filter("src <> next")
            .groupBy("src", F.col("next").alias("to"))
            .agg(F.min(F.struct((F.col("cost") + F.col("step")).alias("cost"), F.col("dst").alias("via"))).alias("best"))
        )
        old = known.select("src", F.col("dst").alias("to"), F.col("cost").alias("old_cost"))
        better = longer.join(old, ["src", "to"], "left").filter("old_cost is null or best.cost < old_cost").select("src", "to", "best.cost", F.col("best.via").alias("dst"))
        latest = better.join(latest.select("src", "dst", "path"), ["src", "dst"]).select("src", F.col("to").alias("dst"), "cost", F.concat("path", F.array("to")).alias("path")).checkpoint()
        if latest.isEmpty():
            return known
        known = known.join(latest.select("src", "dst"), ["src", "dst"], "left_anti").unionByName(latest).checkpoint()
    raise RuntimeError(f"shortest paths still improve after {max_rounds} rounds")
