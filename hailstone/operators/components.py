"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from hailstone.operators.edges import symmetrize_edges
from hailstone.operators.joins import hot_keys, join_many_to_one
from hailstone.sources.workspace import materialised, materialize


@materialised
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` with its `component`, identified by one of its member nodes.

    Each iteration relabels every node with the lowest-ranked node among itself and its neighbours.
    A random ranking shrinks the graph by a constant fraction even along a chain, so the iteration
    count is logarithmic in the graph size. Each ranking is used twice, which fully contracts any
    star, and a hub's neighbours are aggregated rather than collected.
    """
    remaining = materialize(_deduplicate_edges(edges))
    label_history = []
    while not remaining.isEmpty():
        labels = materialize(
            _compute_node_labels(remaining, seed=len(label_history) // 2)
        )
        hot_nodes = hot_keys(symmetrize_edges(remaining), "src")
        label_history.append((labels, hot_nodes))
        for endpoint in ("src", "dst"):
            labelled = join_many_to_one(
                remaining, labels.toDF(endpoint, "name"), endpoint, hot=hot_nodes
            )
            remaining = labelled.drop(endpoint).withColumnRenamed("name", endpoint)
        remaining = materialize(_deduplicate_edges(remaining))

    components = label_history.pop()[0] if label_history else remaining
    for labels, hot_nodes in reversed(label_history):
        final_labels = components.toDF("component", "final")
        labelled = join_many_to_one(
            labels, final_labels, "component", "left", hot_nodes
        )
        components = materialize(
            labelled.select("node", coalesce("final", "component").alias("final"))
        )
    return components.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias(
        "dst"
    )
    return edges.filter(col("src") != col("dst")).select(*sorted_endpoints).distinct()


def _compute_node_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbours.

    Seed 0 ranks by id, since callers typically link each node to the smallest id in its group.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col) if seed else col(node_col)

    min_endpoint = when(rank("src") < rank("dst"), col("src")).otherwise(col("dst"))
    return (
        symmetrize_edges(edges.withColumn("better", min_endpoint))
        .groupBy(col("src").alias("node"))
        .agg(min_by("better", rank("better")).alias("component"))
    )
