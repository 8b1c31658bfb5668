"""Effects of rain on trip duration and tips.

Overall wet and dry averages are confounded, since rain also changes who rides, where and when.
The comparison is therefore stratified by pickup zone, distance category, weekend flag and hour.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, try_divide, when

from hailstone.functions.clock import hour_start, is_weekend
from hailstone.functions.numbers import is_finite, sum_or_zero
from hailstone.functions.trips import (
    CARD_PAYMENT,
    distance_category,
    is_plausible_trip,
    trip_duration,
)
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.reports.weather_feed import classify_wet_hours
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_inputs
from hailstone.sources.workspace import checkpoint_rows

# Lower fares are nominal charges whose tips do not reflect normal tipping.
MIN_VALID_FARE = 1


def rain_effects(trips: DataFrame, readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute wet-to-dry ratios of duration and card tips by borough and distance category.

    A factor of 1.1 means 10% higher in the rain. `compared_trips` counts wet trips in strata that
    also contain dry trips. `raw_duration_factor` is the unstratified ratio of seconds per kilometre.
    """

    def adjusted_ratio(numerator: str, denominator: str) -> Column:
        dry_rate = try_divide(f"dry_{numerator}", f"dry_{denominator}")
        observed = F.sum(when(dry_rate.isNotNull(), col(f"wet_{numerator}")))
        return try_divide(observed, F.sum(dry_rate * col(f"wet_{denominator}")))

    def seconds_per_km(prefix: str) -> Column:
        return F.sum(f"{prefix}_seconds") / F.sum(f"{prefix}_km")

    boroughs = zones.select(col("zone_id").alias("pickup_location_id"), "borough")
    return (
        _aggregate_by_stratum(trips, readings)
        .join(boroughs, "pickup_location_id", "left")
        .groupBy("borough", "distance_category")
        .agg(
            sum_or_zero("wet_trips").alias("wet_trips"),
            sum_or_zero("dry_trips").alias("dry_trips"),
            sum_or_zero(when(col("dry_trips") > 0, col("wet_trips"))).alias(
                "compared_trips"
            ),
            (seconds_per_km("wet") / seconds_per_km("dry")).alias(
                "raw_duration_factor"
            ),
            adjusted_ratio("seconds", "km").alias("duration_factor"),
            adjusted_ratio("tips", "fares").alias("tip_factor"),
        )
    )


def rain_trip_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of rain on trip duration and tips.

    Returns one row per pickup borough and distance category, using a stratified comparison. Use it
    to adjust arrival estimates in wet hours.
    """
    return rain_effects(
        *read_inputs(spark, data_dir, "taxi_trips", "weather_history", "zones")
    )


def _aggregate_by_stratum(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Sum wet and dry trip metrics by pickup zone, distance category, weekend flag and hour."""
    fare = col("fare_amount")
    tip = col("tip_amount")
    has_valid_tip = (
        (col("payment_type") == CARD_PAYMENT) & (fare >= MIN_VALID_FARE) & (tip >= 0)
    )
    has_valid_tip &= is_finite(fare) & is_finite(tip)
    valid_trips = deduplicate_trips(
        trips.filter(is_plausible_trip()),
        PICKUP,
        "pickup_location_id",
        "trip_distance",
        trip_duration().alias("seconds"),
        when(has_valid_tip, fare).alias("fares"),
        when(has_valid_tip, tip).alias("tips"),
    )
    hourly_weather = broadcast_if_small(checkpoint_rows(classify_wet_hours(readings)))
    agg_exprs = (
        F.sum(when(col("is_wet") == is_wet, col(metric))).alias(f"{prefix}_{metric}")
        for prefix, is_wet in (("wet", True), ("dry", False))
        for metric in ("trips", "seconds", "km", "fares", "tips")
    )
    return (
        valid_trips.join(hourly_weather, hour_start(col(PICKUP)) == col("hour_start"))
        .withColumns({"trips": lit(1), "km": col("trip_distance")})
        .groupBy(
            "pickup_location_id",
            distance_category().alias("distance_category"),
            is_weekend(col(PICKUP)).alias("on_weekend"),
            hour(PICKUP).alias("pickup_hour"),
        )
        .agg(*agg_exprs)
    )
