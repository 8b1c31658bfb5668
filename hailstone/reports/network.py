"""Zone graph reports. Trips are aggregated to one edge per route before graph algorithms run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailstone.functions.trips import has_plausible_duration, has_route
from hailstone.operators.communities import find_communities
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.pagerank import pagerank
from hailstone.operators.paths import shortest_paths
from hailstone.reports.routes import route_times
from hailstone.schemas import ROUTE
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import checkpoint_rows


def flow_rank(trips: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank, with routes weighted by trip count.

    The random walk follows an outgoing trip with probability `damping` and otherwise teleports to
    a random zone.
    """
    nodes = zones.select(col("zone_id").alias("node"))
    edges = checkpoint_rows(
        _build_flow_edges(trips.filter(has_route()))
        .join(nodes.toDF("src"), "src", "semi")
        .join(nodes.toDF("dst"), "dst", "semi")
    )

    def count_trips_by(node_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(col(node_col).alias("node")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        pagerank(nodes, edges, damping)
        .join(count_trips_by("src", "trips_out"), "node", "left")
        .join(count_trips_by("dst", "trips_in"), "node", "left")
        .fillna(0, ["trips_out", "trips_in"])
        .select(col("node").alias("zone_id"), "trips_out", "trips_in", "score")
    )


def fastest_paths(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest paths between zones, with routes weighted by median duration."""
    routes = route_times(trips.filter(_is_interzone_trip() & has_plausible_duration()))
    edges = routes.filter(col("trips") >= min_trips).select(*ROUTE, "median_seconds")
    return shortest_paths(edges.toDF("src", "dst", "weight")).toDF(
        "from_location_id", "to_location_id", "path_seconds", "legs", "direct_seconds"
    )


def service_areas(trips: DataFrame) -> DataFrame:
    """Detect communities of densely connected zones, labeling each with its lowest zone ID."""
    edges = _build_flow_edges(trips.filter(_is_interzone_trip()))
    return find_communities(edges).toDF("zone_id", "trip_ends", "area_id")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the passenger flow graph.

    Returns one row per zone, with scores that sum to 1. High-scoring zones are candidates for taxi
    stands and depots.
    """
    return flow_rank(*read_inputs(spark, data_dir, "taxi_trips", "zones"))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between all connected zones using shortest paths over observed routes.

    Returns one row per ordered pair of connected zones, including pairs with no direct trips, and
    shows where an indirect path is faster than the direct route.
    """
    return fastest_paths(read_input(spark, data_dir, "taxi_trips"))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection.

    Returns one row per zone, with its area. Zones in an area have more trips between them than
    expected from their trip volumes, so a cab assigned to an area tends to stay within it.
    """
    return service_areas(read_input(spark, data_dir, "taxi_trips"))


def _is_interzone_trip() -> Column:
    return col("pickup_location_id") != col("dropoff_location_id")


def _build_flow_edges(trips: DataFrame) -> DataFrame:
    return (
        deduplicate_trips(trips, *ROUTE)
        .groupBy(*ROUTE)
        .count()
        .toDF("src", "dst", "weight")
    )
