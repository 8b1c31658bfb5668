"""Community detection on an undirected, weighted graph, using local search on modularity."""

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    struct,
    when,
    xxhash64,
)

from hailstone.operators.edges import symmetrize_edges
from hailstone.sources.workspace import materialised, materialize

# A change must raise modularity by more than this, so rounding errors cannot prevent convergence.
MIN_GAIN = 1e-10
RESTARTS = 8


class _CommunityAssignment(NamedTuple):
    """A scored assignment, with each node's `degree`, `group` and best move (`target`, `gain`)."""

    units: DataFrame
    modularity: float
    movers: int
    best_mover: int | None


@materialised
def find_communities(edges: DataFrame, restarts: int = RESTARTS) -> DataFrame:
    """Return each `node` with its weighted `degree` and `community` (the smallest member's id).

    Edge direction is ignored. Weights must be integers and there must be no self-loops. The search
    is deterministic: it starts from singleton communities and stops when neither moving a node nor
    merging two communities raises modularity. If the result is no better than a single community,
    it restarts from a random bisection, up to `restarts` times.
    """
    adjacency = materialize(
        symmetrize_edges(edges)
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = materialize(
        adjacency.groupBy(col("src").alias("unit")).agg(F.sum("weight").alias("degree"))
    )
    total_degree = nodes.agg(F.sum("degree")).first()[0]
    members = nodes.withColumn("group", col("unit"))
    for seed in range(restarts + 1 if total_degree else 0):
        members, modularity, *_ = _optimize_modularity(members, adjacency, total_degree)
        if modularity > MIN_GAIN or seed == restarts:
            break
        members = nodes.withColumn("group", _hash_bucket(seed, 2))
    labels = materialize(members.groupBy("group").agg(F.min("unit").alias("community")))
    return members.join(labels, "group").select(
        col("unit").alias("node"), "degree", "community"
    )


def _optimize_modularity(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Move nodes until convergence, merging communities once few improving moves remain.

    Moves are applied in parallel, so their gains may cancel out. In that case a smaller sample is
    tried, down to the single best move, which is guaranteed to raise modularity.
    """
    assignment = _evaluate_assignment(members, edges, total_degree)
    num_buckets = 2
    merge_threshold = assignment.movers // 4
    for step in count():
        if assignment.movers <= merge_threshold:
            if merged := _merge_communities(assignment.units, edges, total_degree):
                assignment = _evaluate_assignment(merged, edges, total_degree)
                continue
            if not assignment.movers:
                return assignment
            merge_threshold = 0
        is_sampled = (_hash_bucket(-step - 1, num_buckets) == 0) | (
            col("unit") == assignment.best_mover
        )
        new_group = when(is_sampled & _has_gain(), col("target")).otherwise(
            col("group")
        )
        candidate = _evaluate_assignment(
            assignment.units.withColumn("group", new_group), edges, total_degree
        )
        if candidate.modularity > assignment.modularity + MIN_GAIN:
            assignment = candidate
            num_buckets = max(num_buckets // 2, 1)
        else:
            num_buckets *= 4


def _evaluate_assignment(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> _CommunityAssignment:
    """Compute the assignment's modularity and each node's best move in one pass over the edges."""
    dst_groups = members.select("unit", "group").toDF("dst", "target")
    outgoing = edges.join(dst_groups, "dst").select(
        col("src").alias("unit"), "target", "weight"
    )
    group_degrees = members.groupBy(col("group").alias("target")).agg(
        F.sum("degree").alias("size")
    )
    candidates = (
        outgoing.union(members.select("unit", "group", lit(0)))
        .groupBy("unit", "target")
        .agg(F.sum("weight").alias("weight"))
        .join(members.select("unit", "degree", "group"), "unit")
        .join(group_degrees, "target")
    )
    is_current_group = col("target") == col("group")
    degree = col("degree")
    other_degree = col("size") - when(is_current_group, degree).otherwise(0)
    scored = candidates.withColumn(
        "pull", (col("weight") - degree / total_degree * other_degree) / total_degree
    )
    current_score = F.max(when(is_current_group, col("pull")))
    best_move = F.max(when(~is_current_group, struct("pull", "target")))
    node_moves = scored.groupBy("unit", "degree", "group").agg(
        current_score.alias("held"),
        best_move["target"].alias("target"),
        (best_move["pull"] - current_score).alias("gain"),
    )
    metrics = Observation()
    observed = node_moves.observe(
        metrics,
        F.sum(col("held") - (degree / total_degree) ** 2).alias("modularity"),
        count_if(_has_gain()).alias("movers"),
        max_by("unit", struct("gain", "unit")).alias("best_mover"),
    )
    return _CommunityAssignment(materialize(observed), **metrics.get)


def _merge_communities(
    members: DataFrame, edges: DataFrame, total_degree: int
) -> DataFrame | None:
    """Merge community pairs that are each other's best match; these merges cannot conflict.

    Returns None if no merge raises modularity.
    """
    members = members.select("unit", "degree", "group")
    for endpoint in ("src", "dst"):
        labelled = edges.join(
            members.select("unit", "group").toDF(endpoint, "group"), endpoint
        )
        edges = labelled.drop(endpoint).withColumnRenamed("group", endpoint)
    groups = members.groupBy("group").agg(F.sum("degree").alias("degree"))
    cross_edges = edges.filter(col("src") != col("dst"))
    proposals = _evaluate_assignment(
        groups.withColumn("unit", col("group")), cross_edges, total_degree
    )
    if not proposals.movers:
        return None
    pair_key = greatest("unit", "target").alias("group"), least("unit", "target").alias(
        "to"
    )
    should_merge = (F.count("*") == 2) | bool_or(col("unit") == proposals.best_mover)
    pairs = (
        proposals.units.filter(_has_gain())
        .groupBy(*pair_key)
        .agg(should_merge.alias("is_agreed"))
    )
    merges = pairs.filter("is_agreed").groupBy("group").agg(F.min("to").alias("to"))
    return materialize(
        members.join(merges, "group", "left").withColumn("group", nvl("to", "group"))
    )


def _has_gain() -> Column:
    return col("gain") > MIN_GAIN


def _hash_bucket(seed: int, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(seed), "unit"), lit(num_buckets))
