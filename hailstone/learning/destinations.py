"""Next-destination recommendations for each customer."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from hailstone.functions.clock import timestamp_ntz_literal
from hailstone.learning.common import TRAINING_END
from hailstone.learning.registry import EvaluationResult, report_evaluation
from hailstone.operators.dedupe import get_customer_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.schemas import PICKUP, ROUTE
from hailstone.sources.inputs import read_inputs
from hailstone.sources.tables import store
from hailstone.sources.workspace import (
    checkpoint_rows,
    resolve_output_folder,
    materialize,
)

# Weight of a pickup relative to a dropoff. Pickups count because customers make return trips.
DEPARTURE_WEIGHT = 0.5
# Smoothing prior: pseudo-visits added per customer, distributed by overall zone popularity.
PRIOR_VISITS = 5.0

_COUNT_COLUMNS = ("earlier_visits", "departures", "later_visits")


def recommend_destinations(
    trips: DataFrame,
    bills: DataFrame,
    zones: DataFrame,
    path: str,
    training_end: date = TRAINING_END,
    top_k: int = 3,
) -> EvaluationResult:
    """Write the `top_k` recommended zones for every customer with a trip before `training_end`.

    The evaluation metric is hit rate: the share of these customers' later trips that ended in a
    recommended zone. The baseline recommends the most popular zones to everyone.
    """
    trip_counts = materialize(
        _count_customer_zone_trips(trips, bills, zones, training_end)
    )
    popularity = checkpoint_rows(_compute_zone_popularity(trip_counts, zones))
    zones_by_popularity = popularity.orderBy(desc("share"), "zone_id")
    top_zones = [row.zone_id for row in zones_by_popularity.take(top_k)]

    ranked = materialize(_rank_zones(trip_counts, popularity, top_zones))
    is_recommended = col("place") <= len(top_zones)
    recommended = ranked.filter(is_recommended).select(
        "customer_id", "place", "zone_id", "earlier_visits"
    )

    def compute_hit_rate(is_hit: Column) -> Column:
        hits = F.sum(when(is_hit, col("later_visits")).otherwise(0))
        return try_divide(hits, F.sum("later_visits"))

    hit_rate, baseline = ranked.agg(
        compute_hit_rate(is_recommended),
        compute_hit_rate(col("zone_id").isin(top_zones)),
    ).first()
    return report_evaluation(
        "destinations",
        store(recommended, path),
        hit_rate=hit_rate,
        baseline_hit_rate=baseline,
    )


def customer_destination_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Recommend the three most likely next destination zones for each customer.

    Returns three rows per customer with a trip before `training_end`, for shortcuts in a booking
    app. The recommendations are stored, and their hit rate on later trips is logged.
    """
    trips, bills, zones = read_inputs(
        spark, data_dir, "taxi_trips", "customer_data", "zones"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/destination_suggestions"
    return recommend_destinations(trips, bills, zones, path, training_end).rows


def _count_customer_zone_trips(
    trips: DataFrame, bills: DataFrame, zones: DataFrame, training_end: date
) -> DataFrame:
    """Count training-period dropoffs and pickups, and holdout dropoffs, per customer and zone."""
    zone_ids = broadcast_if_small(
        zones.select(col("zone_id").alias("dropoff_location_id"))
    )
    valid_trips = trips.filter(col(PICKUP).isNotNull()).join(
        zone_ids, "dropoff_location_id", "semi"
    )
    train_flag = (col(PICKUP) < timestamp_ntz_literal(training_end)).alias("is_earlier")
    customer_trips = get_customer_trips(valid_trips, bills, *ROUTE, train_flag)
    endpoints = customer_trips.select(
        "*", posexplode(array(*ROUTE)).alias("end", "zone_id")
    )
    is_train = col("is_earlier")
    is_dropoff = col("end") == 1
    return (
        endpoints.filter(is_train | is_dropoff)
        .groupBy("customer_id", "zone_id")
        .agg(
            count_if(is_train & is_dropoff), count_if(~is_dropoff), count_if(~is_train)
        )
        .toDF("customer_id", "zone_id", *_COUNT_COLUMNS)
    )


def _compute_zone_popularity(trip_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's `share` of all dropoffs in the training period."""
    visits = checkpoint_rows(
        trip_counts.groupBy("zone_id").agg(F.sum("earlier_visits").alias("visits"))
    )
    total_visits = visits.agg(F.sum("visits")).first()[0]
    share = coalesce("visits", lit(0)) / (total_visits or 1)
    return zones.join(visits, "zone_id", "left").select("zone_id", share.alias("share"))


def _rank_zones(
    trip_counts: DataFrame, popularity: DataFrame, top_zones: list[int]
) -> DataFrame:
    """Rank each customer's own zones and the overall `top_zones`, adding the rank as `place`.

    No other zone can outrank `top_zones`, so these are the only candidates needed. A customer has
    at most one row per zone, so window partitions stay small even for the largest account.
    """
    popular_candidates = (
        trip_counts.filter(col("earlier_visits") > 0)
        .select("customer_id")
        .distinct()
        .withColumn("zone_id", explode(lit(top_zones).cast("array<bigint>")))
    )
    window = Window.partitionBy("customer_id")
    candidates = (
        trip_counts.unionByName(popular_candidates, allowMissingColumns=True)
        .repartition("customer_id")
        .groupBy("customer_id", "zone_id")
        .agg(*(F.sum(coalesce(name, lit(0))).alias(name) for name in _COUNT_COLUMNS))
        .join(broadcast_if_small(popularity), "zone_id")
    )
    affinity = col("earlier_visits") + DEPARTURE_WEIGHT * col("departures")
    rank_window = window.orderBy(
        (affinity + PRIOR_VISITS * col("share")).desc(), "zone_id"
    )
    ranked = candidates.withColumns(
        {
            "place": row_number().over(rank_window),
            "visits": F.max("earlier_visits").over(window),
        }
    )
    return ranked.filter(col("visits") > 0)
