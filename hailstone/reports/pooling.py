"""Ride-pooling potential, computed from aggregated counts without a self-join on trips."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftright

from hailstone.functions.clock import MICROSECOND, microseconds
from hailstone.functions.numbers import is_finite
from hailstone.functions.trips import has_route
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import hot_keys, partition_unless_skewed
from hailstone.operators.running import with_running_totals
from hailstone.schemas import PICKUP, ROUTE
from hailstone.sources.inputs import read_input

MAX_WAIT = timedelta(minutes=10)
SEATS = 4


def pooling_potential(
    trips: DataFrame, max_wait: timedelta = MAX_WAIT, seats: int = SEATS
) -> DataFrame:
    """Count the paid trips, poolable trips and possible trip pairs for each route.

    Two trips can be pooled if their pickups are at most `max_wait` apart and their combined
    passenger count is at most `seats`. A rolling sum per party size counts the trips within
    `max_wait` of each pickup, avoiding the quadratic cost of a self-join on busy routes.
    """
    fare = col("fare_amount")
    party_size = col("passenger_count")
    is_valid = (
        has_route()
        & col(PICKUP).isNotNull()
        & is_finite(fare)
        & (fare > 0)
        & (party_size >= 1)
    )
    pickup_micros = microseconds(col(PICKUP)).alias("time")
    valid_trips = deduplicate_trips(
        trips.filter(is_valid), *ROUTE, "passenger_count", pickup_micros
    )

    party_sizes = range(1, seats)
    size_counts = {
        f"leaving_{size}": count_if(party_size == size) for size in party_sizes
    }
    by_time = partition_unless_skewed(
        valid_trips, "time", hot_keys(trips, PICKUP), size=trips.count()
    )
    pickups = by_time.groupBy(*ROUTE, "time").agg(
        F.count("*").alias("trips"),
        *(count.alias(name) for name, count in size_counts.items()),
    )
    rolling = with_running_totals(
        pickups, ROUTE, "time", list(size_counts), reach=max_wait // MICROSECOND
    )

    poolable_count = partner_count = compatible_count = lit(0)
    for size in reversed(party_sizes):
        # Sizes descend, so each iteration frees one seat and adds the next larger partner size.
        compatible_count += col(f"running_leaving_{seats - size}")
        partners_per_trip = compatible_count - int(2 * size <= seats)
        partner_count += col(f"leaving_{size}") * partners_per_trip
        poolable_count += col(f"leaving_{size}") * (partners_per_trip > 0).cast("int")
    route_totals = rolling.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"),
        F.sum(poolable_count).alias("poolable_trips"),
        shiftright(F.sum(partner_count), 1).alias("possible_pairs"),
    )
    return route_totals.withColumn(
        "poolable_share", col("poolable_trips") / col("trips")
    )


def route_pooling_potential(
    spark: SparkSession,
    data_dir: str,
    max_wait: timedelta = MAX_WAIT,
    seats: int = SEATS,
) -> DataFrame:
    """Report how many trips on each route could have been pooled with another trip.

    Returns one row per route. Use it to identify routes with potential demand for shared rides.
    """
    return pooling_potential(read_input(spark, data_dir, "taxi_trips"), max_wait, seats)
