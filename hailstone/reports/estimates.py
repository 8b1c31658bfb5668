"""Approximate metrics computed in a single pass over raw rows, avoiding a deduplication shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from hailstone.functions.clock import month_start
from hailstone.functions.numbers import sum_or_zero
from hailstone.functions.trips import distance_category, has_route, trip_duration
from hailstone.ingest.enrich import with_zone_name
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import join_many_to_one
from hailstone.schemas import PICKUP, ROUTE
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import checkpoint_rows, resolve_output_folder

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8 percent.
SKETCH_BITS = 14
# Limits a quantile's rank error to about 1/2000 of the group size.
QUANTILE_ACCURACY = 2000
MIN_ROUTE_SHARE = 0.005

_ZONE_MONTH_KEYS = ["pickup_location_id", "pickup_month"]


def estimated_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Estimate distinct trips, zones, locations and routes per source file and overall.

    The overall row has a null `source_file`. It merges the per-file sketches, so trips are scanned
    only once.
    """
    # Hash zone names because HLL sketches ignore empty strings.
    sketch_inputs = {
        "total_trips": col("trip_id"),
        "distinct_zones": when(col("zone_name").isNotNull(), xxhash64("zone_name")),
        "distinct_pickup_locations": col("pickup_location_id"),
        "distinct_routes": when(has_route(), xxhash64(*ROUTE)),
    }
    per_file = checkpoint_rows(
        with_zone_name(trips, zones)
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    overall = per_file.agg(
        sum_or_zero("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    sketches = per_file.unionByName(overall, allowMissingColumns=True)
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_inputs}
    )


def customer_sketches_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    schema = "pickup_location_id bigint, pickup_month date, sketch binary"
    return ParquetTable(
        spark, f"{warehouse}/zone_customer_sketches", schema, key=_ZONE_MONTH_KEYS
    )


def update_customer_sketches(
    trips: DataFrame, bills: DataFrame, sketches: ParquetTable
) -> None:
    """Merge these trips' customers into the stored sketches. The update is idempotent."""
    valid_pickups = trips.filter(
        col(PICKUP).isNotNull() & col("pickup_location_id").isNotNull()
    )
    rides = deduplicate_trips(
        valid_pickups,
        "pickup_location_id",
        month_start(col(PICKUP)).alias("pickup_month"),
    )
    new_sketches = (
        join_many_to_one(bills.filter(col("customer_id").isNotNull()), rides, "trip_id")
        .groupBy(*_ZONE_MONTH_KEYS)
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    sketches.accumulate(new_sketches, hll_union_agg)


def estimated_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per zone."""
    running_window = Window.partitionBy("pickup_location_id").orderBy("pickup_month")
    return sketches.select(
        *_ZONE_MONTH_KEYS,
        hll_sketch_estimate("sketch").alias("customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "customers_to_date"
        ),
    )


def estimated_durations(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trip durations by distance category and pickup hour."""
    percentiles = 50, 90, 99

    def extract_percentile(index: int) -> Column:
        return col("quantiles")[index].alias(f"p{percentiles[index]}_seconds")

    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        trips.filter((trip_duration() > 0) & col("trip_distance").isNotNull())
        .withColumns(
            {"distance_category": distance_category(), "pickup_hour": hour(PICKUP)}
        )
        .groupBy("distance_category", "pickup_hour")
        .agg(
            count("*").alias("row_count"),
            percentile_approx(trip_duration(), probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", *map(extract_percentile, range(len(percentiles))))
        .drop("quantiles")
    )


def frequent_routes(trips: DataFrame, min_share: float = MIN_ROUTE_SHARE) -> DataFrame:
    """Return routes that account for at least `min_share` of all rows with a route.

    Route cardinality is low enough for each task to pre-aggregate its counts before the shuffle.
    This is cheaper than a heavy-hitter sketch and gives exact results.
    """
    counts = checkpoint_rows(trips.filter(has_route()).groupBy(*ROUTE).count())
    total = counts.agg(sum_or_zero("count")).first()[0]
    return counts.filter(col("count") >= round(min_share * total, 6)).select(
        *ROUTE,
        col("count").alias("estimated_rows"),
        lit(total).cast("long").alias("total_rows"),
    )


def trip_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips, zones and routes per monthly file and overall.

    Returns one row per file, plus an overall row with a null `source_file`. The estimates avoid
    shuffling trips at the cost of about 1 percent error.
    """
    return estimated_metrics(*read_inputs(spark, data_dir, "taxi_trips", "zones"))


def zone_distinct_customers_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each zone's monthly and cumulative distinct customers from stored sketches.

    Returns one row per zone and month. Later runs with the same `output_dir` update the sketches
    incrementally, so past months do not need to be reprocessed.
    """
    sketches = customer_sketches_table(spark, resolve_output_folder(spark, output_dir))
    update_customer_sketches(
        *read_inputs(spark, data_dir, "taxi_trips", "customer_data"), sketches
    )
    return estimated_customers(sketches.read())


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations by distance category and pickup hour.

    Returns one row per category and hour from a single pass over the raw rows, for quickly
    profiling files that are too large to sort.
    """
    return estimated_durations(read_input(spark, data_dir, "taxi_trips"))


def frequent_routes_approx(
    spark: SparkSession, data_dir: str, min_share: float = MIN_ROUTE_SHARE
) -> DataFrame:
    """Find routes that account for a significant share of all traffic.

    Returns one row per route with at least `min_share` of the raw rows. These are candidates for a
    fixed fare or a shuttle service.
    """
    return frequent_routes(read_input(spark, data_dir, "taxi_trips"), min_share)
