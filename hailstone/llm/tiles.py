"""Split groups into bounded tiles for pairwise comparison, and find connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hailstone.operators.components import connected_components
from hailstone.sources.workspace import materialize

TILE_KEYS = ("group", "low", "high")


def assign_tiles(members: DataFrame, slice_cost: int) -> DataFrame:
    """Assign the members (`group`, `id`, `cost`, `clique`) of each group to comparison tiles.

    Each group is split into slices costing about `slice_cost`. A tile pairs slices `low` and
    `high`, and `slice` is the member's own slice. Every pair in a group is compared in exactly one
    tile, except pairs within the core (the lowest-numbered `clique`), which are known to be linked.
    A cluster of near-duplicates therefore needs no comparisons, or one pass if it has a few outliers.
    """
    by_clique = members.groupBy("group", "clique").agg(
        F.sum("cost").alias("cost"), count("*").alias("members")
    )
    groups = by_clique.groupBy("group").agg(
        F.min("clique").alias("core"),
        coalesce(min_by("cost", "clique"), lit(0)).alias("core_cost"),
        F.sum("cost").alias("cost"),
        F.sum("members").alias("members"),
    )
    other_cost = col("cost") - col("core_cost")
    layouts = materialize(
        groups.filter((col("members") > 1) & (other_cost > 0)).select(
            "group",
            "core",
            ceil(other_cost / slice_cost).alias("other_slices"),
            ceil(col("core_cost") / slice_cost).alias("core_slices"),
        )
    )
    in_core = col("clique") == col("core")
    other_slices = col("other_slices")
    id_hash = xxhash64("id")
    slice_id = when(in_core, other_slices + pmod(id_hash, "core_slices")).otherwise(
        pmod(id_hash, other_slices)
    )
    n_paired_slices = when(in_core, other_slices).otherwise(
        other_slices + col("core_slices")
    )
    return (
        members.join(layouts, "group")
        .withColumn("slice", slice_id)
        .withColumn("met", explode(sequence(lit(0), n_paired_slices - 1)))
        .select(
            *members.columns,
            "slice",
            least("slice", "met").alias("low"),
            greatest("slice", "met").alias("high"),
        )
        # Repartition to avoid skew: the join leaves all of a group's tiles in one partition.
        .repartition(*TILE_KEYS)
    )


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the links (`left`, `right`) into `roots` and return each row's minimum connected row.

    Tiles emit only the link from each row to its root, which is enough to preserve connectivity.
    """
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def find_linked_components(links: DataFrame) -> DataFrame:
    """Map each `id` linked to another (`src`, `dst`) to its component's minimum id, `least`."""
    components = connected_components(links)
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("least"))
    )
    return components.join(min_ids, "component").select(
        col("node").alias("id"), "least"
    )
