"""All-pairs shortest paths."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from hailstone.sources.workspace import materialize

# A path's cost packs its weight into the high bits of a bigint and its hop count into these low
# bits. A single `min` then selects the lowest weight and breaks ties by fewest hops.
_LEG_BITS = 20


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum `weight`, the fewest hops (`legs`) at that weight, and the `direct` edge
    weight, if any, for each reachable pair of distinct nodes. Weights must be positive integers.

    Each iteration extends only the newly improved paths by one edge, until no path improves.
    """
    cost = col("cost")
    edge_costs = materialize(
        edges.select("src", "dst", (col("weight") * 2**_LEG_BITS + 1).alias("cost"))
    )
    next_hops = edge_costs.toDF("via", "dst", "leg_cost")
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism

    best_paths = frontier = edge_costs
    while not frontier.isEmpty():
        # The join has a high fan-out, so repartition its input across all cores first.
        candidates = (
            frontier.repartition(num_partitions, "src")
            .toDF("src", "via", "cost")
            .join(next_hops, "via")
            .filter(col("src") != col("dst"))
            .select("src", "dst", (cost + col("leg_cost")).alias("cost"))
        )
        updated_paths = materialize(
            best_paths.withColumn("before", cost)
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("src", "dst")
            .agg(F.min(cost).alias("cost"), F.min("before").alias("before"))
        )
        best_paths = updated_paths.drop("before")
        frontier = updated_paths.filter(~cost.eqNullSafe(col("before"))).drop("before")

    return best_paths.join(
        edge_costs.toDF("src", "dst", "direct"), ["src", "dst"], "left"
    ).select(
        "src",
        "dst",
        shiftright(cost, _LEG_BITS).alias("weight"),
        (cost % 2**_LEG_BITS).cast("int").alias("legs"),
        shiftright("direct", _LEG_BITS).alias("direct"),
    )
