"""Weighted PageRank by power iteration, with one join and one aggregation per iteration."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from hailstone.operators.joins import hot_keys, join_many_to_one
from hailstone.sources.workspace import materialised, materialize

_CHECKPOINT_INTERVAL = 5


@materialised
def pagerank(
    nodes: DataFrame, edges: DataFrame, follow: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` with its PageRank `score`, its stationary probability in a random walk.

    `follow` is the damping factor: the probability of taking an edge, chosen by weight. Otherwise,
    and always at dangling nodes, the walk teleports to a random node. The L1 error of the scores
    is below `tolerance`.
    """
    if not 0 <= follow < 1:
        raise ValueError("follow must be at least 0 and below 1")
    num_nodes, min_node = nodes.agg(count("*"), F.min("node")).first()
    scores = nodes.select("node", lit(1 / max(num_nodes, 1)).alias("score"))
    if not num_nodes:
        return scores
    virtual_node = min_node - 1
    transitions = materialize(_build_transitions(nodes, edges, virtual_node, num_nodes))
    teleport_scores = nodes.select("node", lit((1 - follow) / num_nodes))
    hot_nodes = hot_keys(transitions, "node")
    # The skew join reads the scores twice, so without a checkpoint the plan doubles each iteration.
    steps = 1 if hot_nodes else _CHECKPOINT_INTERVAL

    error = math.inf
    while error >= tolerance / 2:
        previous_scores = scores
        for _ in range(steps):
            outgoing = join_many_to_one(transitions, scores, "node", hot=hot_nodes)
            contributions = outgoing.select(
                "dst", follow * col("score") * col("chance")
            )
            scores = _sum_scores(contributions.union(teleport_scores))
        scores = materialize(scores)
        deltas = _sum_scores(
            scores.union(previous_scores.select("node", -col("score")))
        )
        # Each iteration's delta is at most `follow` times the previous one, which bounds the error.
        error = (
            deltas.agg(F.sum(F.abs("score"))).first()[0]
            * follow**steps
            / (1 - follow**steps)
        )

    node_scores = scores.filter(col("node") != virtual_node)
    return node_scores.withColumn(
        "score", col("score") / node_scores.agg(F.sum("score")).first()[0]
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, virtual_node: int, num_nodes: int
) -> DataFrame:
    """Return the probability (`chance`) of each transition from `node` to `dst`.

    Dangling nodes link to `virtual_node`, which links to every real node. This preserves the real
    nodes' relative scores without blocking each iteration on the sum of the dangling scores.
    """
    outgoing = edges.withColumnRenamed("src", "node")
    out_weights = outgoing.groupBy("node").agg(F.sum("weight").alias("total"))
    probability = (col("weight") / col("total")).alias("chance")
    transitions = join_many_to_one(outgoing, out_weights, "node").select(
        "node", "dst", probability
    )
    dangling = nodes.join(out_weights, "node", "anti").select(
        "node", lit(virtual_node), lit(1.0)
    )
    return transitions.union(dangling).union(
        nodes.select(lit(virtual_node), "node", lit(1 / num_nodes))
    )


def _sum_scores(contributions: DataFrame) -> DataFrame:
    return (
        contributions.toDF("node", "score")
        .groupBy("node")
        .agg(F.sum("score").alias("score"))
    )
