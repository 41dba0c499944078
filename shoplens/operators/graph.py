"""Iterative graph algorithms on edge DataFrames.

Both algorithms repeat a join and an aggregation until a fixed point. Each
round's result is saved with a reliable ``checkpoint`` under the shared
checkpoint folder, which cuts the growing lineage (so planning time stays
flat) and lets a lost executor's work be read back instead of recomputed
from the first round. The Spark driver receives at most one number per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import checkpointed as _saved


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
) -> DataFrame:
    """Label every node with the smallest node id in its connected component.

    Edges are taken as undirected. Each round sets a node's label to the
    smallest label among itself and its neighbours, then jumps pointers
    (a node takes its label's label), which roughly halves the remaining
    distance each round. Labels only decrease and always name a node of the
    same component, so the loop ends exactly when no label changes, and
    every component then carries its minimum.
    Returns columns ``node`` and ``label``.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    undirected = _saved(pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _saved(undirected.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node")))

    while True:
        nbr_min = (
            undirected.join(labels.select(F.col("node").alias("b"), F.col("label").alias("nl")), on="b")
            .groupBy("a")
            .agg(F.min("nl").alias("nbr"))
        )
        stepped = labels.join(nbr_min, labels["node"] == nbr_min["a"], "left").select(
            "node", F.col("label").alias("old"), F.least("label", F.coalesce("nbr", "label")).alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = _saved(
            stepped.join(hop, on="label", how="left").select(
                "node", "old", F.least("label", F.coalesce("hop", "label")).alias("label")
            )
        )
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            return labels


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    node: str = "node",
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    rounds_per_check: int = 4,
) -> DataFrame:
    """Stationary visit probability of a weighted random walk with teleporting.

    The rank solves ``r(q) = (1-d)/N + d * (sum_p r(p) w(p,q) / W(p) + D / N)``
    where ``W(p)`` is p's total outgoing weight and ``D`` the rank held by
    nodes without outgoing edges; ranks sum to 1.

    Both uniform terms add the same amount to every node, so ``r`` is
    proportional to ``y = 1 + d C y`` (``C`` moves each node's value along
    its outgoing shares) and ``r = y / sum(y)``. ``y`` is summed as a
    Neumann series: ``delta_0 = 1``, ``delta_k = d C delta_(k-1)``,
    ``y_k = y_(k-1) + delta_k``. One round is one join of the shares with
    ``delta`` and one aggregation, saved by a checkpoint; no global number
    is needed between rounds. Since ``|delta_(k+1)| <= d |delta_k|``, the rest of the series
    is at most ``|delta_k| d / (1-d)``, so the loop stops, checking every
    ``rounds_per_check`` rounds, once the L1 error of the normalised ranks is
    provably below ``tolerance``. Mass lost through pages without links makes
    that happen well before the worst case. Returns ``node`` and ``rank``.
    """
    if not 0.0 < damping < 1.0:
        raise ValueError("damping must be strictly between 0 and 1")
    e = edges.select(F.col(src).alias("p"), F.col(dst).alias("q"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("p").agg(F.sum("w").alias("out_weight"))
    shares = _saved(e.join(out_w, on="p").select("p", "q", (F.col("w") / F.col("out_weight")).alias("share")))
    base = _saved(nodes.select(F.col(node).alias("node")).distinct())
    state = base.select("node", F.lit(1.0).alias("delta"), F.lit(1.0).alias("y"))
    rounds = 0
    while True:
        rounds += 1
        sources = state.select(F.col("node").alias("p"), "delta")
        moved = shares.join(sources, on="p").select(
            F.col("q").alias("node"), (F.col("share") * F.col("delta")).alias("c"), F.lit(0.0).alias("y")
        )
        kept = state.select("node", F.lit(0.0).alias("c"), "y")
        # Each round reads the previous state twice, so it is saved every
        # round: an unsaved chain of rounds would repeat work exponentially.
        state = _saved(
            moved.unionByName(kept)
            .groupBy("node")
            .agg(
                (F.lit(damping) * F.sum("c")).alias("delta"),
                (F.sum("y") + F.lit(damping) * F.sum("c")).alias("y"),
            )
        )
        if rounds % rounds_per_check:
            continue
        sums = state.agg(F.sum("delta").alias("delta"), F.sum("y").alias("y")).first()
        if sums["y"] is None:
            return state.select("node", F.lit(None).cast("double").alias("rank"))
        if 2.0 * sums["delta"] * damping / (1.0 - damping) <= tolerance * sums["y"]:
            return state.select("node", (F.col("y") / F.lit(sums["y"])).alias("rank"))
