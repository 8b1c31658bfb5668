"""Helpers for graphs stored as edge lists with `src`, `dst` and an optional `weight` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single pass."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    endpoints = inline(array(struct("src", "dst"), reversed_edge))
    return edges.select(endpoints, *edges.drop("src", "dst").columns)
