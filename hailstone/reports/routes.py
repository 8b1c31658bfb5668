"""Travel time and fare reports by route (an ordered pair of pickup and dropoff zones)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hailstone.functions.numbers import to_cents, is_positive
from hailstone.functions.trips import has_route, is_plausible_trip, trip_duration
from hailstone.ingest.enrich import with_zone_name
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.operators.quantiles import count_values, quantile
from hailstone.operators.running import with_running_totals, with_window_totals
from hailstone.schemas import ROUTE
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import checkpoint_rows

# Fares more than this many interquartile ranges (IQRs) outside their route's quartiles are outliers.
OUTLIER_IQR_MULTIPLIER = 3


def route_times(trips: DataFrame) -> DataFrame:
    """Compute the trip count, exact median and p90 duration, and average speed for each route.

    `trips` must already be filtered to plausible durations. These have at most 10,800 distinct
    values in whole seconds, which bounds each route's window partition regardless of trip volume.
    """
    per_duration = (
        deduplicate_trips(
            trips, *ROUTE, trip_duration().alias("seconds"), "trip_distance"
        )
        .groupBy(*ROUTE, "seconds")
        .agg(count("*").alias("n"), F.sum("trip_distance").alias("km"))
    )
    total_hours = F.sum(col("seconds") * col("n")) / 3600
    return (
        with_window_totals(per_duration, ROUTE, "seconds", ["n"])
        .groupBy(*ROUTE)
        .agg(
            F.sum("n").alias("trips"),
            quantile("seconds", 1, 2).alias("median_seconds"),
            quantile("seconds", 9, 10).alias("p90_seconds"),
            (F.sum("km") / total_hours).alias("speed_kmh"),
        )
    )


def travel_time_table(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute `route_times` for plausible trips and add the pickup and dropoff zone names."""
    route_stats = route_times(trips.filter(has_route() & is_plausible_trip()))
    enriched = with_zone_name(route_stats, zones, "pickup_location_id", "pickup_zone")
    enriched = with_zone_name(enriched, zones, "dropoff_location_id", "dropoff_zone")
    return enriched.select(
        *ROUTE, "pickup_zone", "dropoff_zone", *route_stats.drop(*ROUTE).columns
    )


def fare_outliers(
    trips: DataFrame, min_trips: int = 10, spreads: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return trips whose fare is more than `spreads` IQRs below Q1 or above Q3 for their route.

    Routes with fewer than `min_trips` valid trips are excluded.
    """
    valid_fares = trips.filter(has_route() & is_positive(col("fare_amount"))).select(
        "trip_id", *ROUTE, to_cents(col("fare_amount")).alias("fare_cents")
    )
    fare_counts = count_values(
        deduplicate_trips(valid_fares.dropna()), *ROUTE, "fare_cents"
    )
    quartiles = checkpoint_rows(
        with_running_totals(fare_counts, ROUTE, "fare_cents", ["n"])
        .filter(col("total_n") >= min_trips)
        .groupBy(*ROUTE)
        .agg(
            quantile("fare_cents", 1, 4).alias("q1_cents"),
            quantile("fare_cents", 3, 4).alias("q3_cents"),
        )
    )
    fare = col("fare_cents")
    q1 = col("q1_cents")
    q3 = col("q3_cents")
    margin = (q3 - q1) * spreads
    side = when(fare - q3 > margin, "high").when(q1 - fare > margin, "low")
    outliers = valid_fares.join(broadcast_if_small(quartiles), list(ROUTE)).filter(
        side.isNotNull()
    )
    return deduplicate_trips(outliers, *ROUTE, fare, q1, q3).withColumn("side", side)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone-to-zone table of trip counts, median and p90 travel times, and speed.

    Returns one row per route, using only plausible trips. Use the median for customer estimates and
    the 90th percentile for planning.
    """
    return travel_time_table(*read_inputs(spark, data_dir, "taxi_trips", "zones"))


def route_fare_outliers(
    spark: SparkSession, data_dir: str, spreads: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Flag trips whose fare is an outlier for their route.

    Returns one row per outlier, with the route's quartiles and a `side` of high or low. Use it to
    identify meters that need inspection.
    """
    return fare_outliers(read_input(spark, data_dir, "taxi_trips"), spreads=spreads)
