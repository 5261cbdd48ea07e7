"""Graph ranking on weighted edges, as DataFrame iterations.

PageRank by power iteration. One step joins every node's rank with its
normalised out-edges (the edge list is broadcast once its size is checked) and
sums the contributions per target in a two-phase aggregate; mass held by nodes
without out-edges is summed under a NULL target in the same aggregate and spread
evenly in the next step. Each step is materialised in the checkpoint folder, so
plans stay short and a lost executor only recomputes one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cabflow.operators.joins import fits_broadcast
from cabflow.sources.storage import cut_lineage

# Largest edge list broadcast to every task; above it the step uses a shuffled join.
MAX_BROADCAST_EDGES = 2_000_000


def pagerank(
    edges: DataFrame,
    scratch_path: str,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
    steps_per_check: int = 10,
) -> DataFrame:
    """Stationary ranks of the graph with columns (src, dst, weight).

    Nodes are every id seen as a source or a target. Returns (node, rank), ranks
    summing to 1: r(j) = (1-d)/N + d * (sum_i r(i) w(i,j)/out(i) + sum_{out(i)=0} r(i)/N).
    Stops when the largest relative change over ``steps_per_check`` steps is below
    ``tolerance``.
    """
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    nodes = cut_lineage(
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct(),
        f"{scratch_path}/nodes",
    )
    n = nodes.count()
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = cut_lineage(
        edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")),
        f"{scratch_path}/links",
    )
    if fits_broadcast(links, MAX_BROADCAST_EDGES):
        links = F.broadcast(links)
    zero_in = nodes.select(F.col("node").alias("dst"), F.lit(0.0).alias("_part"))
    base = (1.0 - damping) / n

    def contributions(ranks: DataFrame) -> DataFrame:
        """Per target: rank flowing in; the NULL target holds the dangling mass."""
        parts = (
            ranks.select(F.col("node").alias("src"), "rank")
            .join(links, "src", "left")
            .select("dst", (F.col("rank") * F.coalesce(F.col("p"), F.lit(1.0))).alias("_part"))
        )
        return parts.unionByName(zero_in).groupBy("dst").agg(F.sum("_part").alias("_in"))

    def ranks_from(flows: DataFrame, dangling: float) -> DataFrame:
        return flows.where(F.col("dst").isNotNull()).select(
            F.col("dst").alias("node"),
            (F.lit(base) + F.lit(damping) * (F.col("_in") + F.lit(dangling / n))).alias("rank"),
        )

    ranks = cut_lineage(nodes.select("node", F.lit(1.0 / n).alias("rank")), f"{scratch_path}/ranks_0")
    checked = ranks
    for iteration in range(1, max_iterations + 1):
        # One job per step: the dangling mass is observed while the flows are stored.
        observation = Observation(f"pagerank_{iteration}")
        observed = contributions(ranks).observe(
            observation, F.sum(F.when(F.col("dst").isNull(), F.col("_in"))).alias("dangling")
        )
        flows = cut_lineage(observed, f"{scratch_path}/flows_{iteration}")
        ranks = ranks_from(flows, observation.get.get("dangling") or 0.0)
        if iteration % steps_per_check == 0:
            change = (
                ranks.alias("a")
                .join(checked.alias("b"), "node")
                .agg(F.max(F.abs(F.col("a.rank") - F.col("b.rank")) / F.col("b.rank")))
                .first()[0]
            )
            if change is not None and change < tolerance:
                break
            checked = ranks
    else:
        raise RuntimeError(f"ranks did not settle in {max_iterations} steps")
    total = ranks.agg(F.sum("rank").alias("_total"))
    return ranks.crossJoin(F.broadcast(total)).select("node", (F.col("rank") / F.col("_total")).alias("rank"))
