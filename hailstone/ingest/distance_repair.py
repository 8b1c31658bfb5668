"""Imputation of missing or implausible trip distances."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, rint

from hailstone.functions.trips import (
    distance_category,
    has_plausible_distance,
    has_route,
)
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.operators.quantiles import count_values, median
from hailstone.operators.running import with_window_totals
from hailstone.schemas import ROUTE
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import checkpoint_rows


def impute_distances(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return trips lacking a plausible distance, with the route median and its category imputed.

    Without imputation, their distance category is null or wrong. The estimate is null if the route
    has fewer than `min_trips` plausible distances. Distances are rounded to ten metres, which caps
    each route's window partition at about 20,000 rows regardless of trip volume.
    """
    quantized_distance = rint(col("trip_distance") * 100).alias("steps")
    valid_trips = deduplicate_trips(
        trips.filter(has_route() & has_plausible_distance()), *ROUTE, quantized_distance
    )
    route_medians = checkpoint_rows(
        with_window_totals(
            count_values(valid_trips, *ROUTE, "steps"), ROUTE, "steps", ["n"]
        )
        .filter(col("total_n") >= min_trips)
        .groupBy(*ROUTE)
        .agg((median("steps") / 100).alias("trip_distance"))
    )
    invalid_trips = trips.filter(~has_plausible_distance().eqNullSafe(True))
    return (
        deduplicate_trips(
            invalid_trips, *ROUTE, col("trip_distance").alias("recorded_distance")
        )
        .join(broadcast_if_small(route_medians), list(ROUTE), "left")
        .select("trip_id", *ROUTE, "recorded_distance", "trip_distance")
        .withColumn("distance_category", distance_category())
    )


def trip_distance_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and implausible trip distances from other trips on the same route.

    Returns one row per affected trip, with the recorded distance, the estimate and its category.
    Without imputation, these trips have a null or incorrect distance category.
    """
    return impute_distances(read_input(spark, data_dir, "taxi_trips"))
