"""Demand reports by the weather and daylight conditions at the time of each trip."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    hour,
    lit,
    max_by,
    pmod,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from hailstone.functions.clock import (
    CITY_UTC_OFFSET,
    HOUR,
    MICROSECOND,
    SECONDS_PER_DAY,
    hour_start,
    second_of_day,
    to_epoch_seconds,
)
from hailstone.functions.numbers import is_finite, sum_or_zero
from hailstone.functions.trips import (
    mean_duration,
    mean_tip_ratio,
    trip_duration,
    trip_totals,
)
from hailstone.ingest.fact import deduplicate_and_enrich
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small, hot_keys, join_many_to_one
from hailstone.operators.quantiles import count_values, median
from hailstone.operators.running import with_running_totals
from hailstone.operators.temporal import as_of_join, overlap_join
from hailstone.reports.demand import hourly_zone_pickups
from hailstone.reports.weather_feed import (
    DESCRIPTION,
    classify_wet_hours,
    prevailing_weather,
    rain_spells,
    reading_hour,
)
from hailstone.schemas import DROPOFF, PICKUP, PRECIPITATION, SUNRISE, SUNSET
from hailstone.sources.inputs import read_inputs
from hailstone.sources.workspace import checkpoint_rows

# Older readings are too stale to represent the weather at pickup time.
MAX_READING_AGE = 3 * HOUR
DEMAND_MEASURES = (
    "temperature",
    "humidite_wm",
    "vitesse_vent_m_per_sec",
    PRECIPITATION,
    "couverture_nuageuse_perc",
)


def with_latest_weather(
    trips: DataFrame, readings: DataFrame, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Join each trip to the latest reading with a non-null temperature as of its pickup time."""
    candidates = readings.filter(col("temperature").isNotNull()).select(
        col("id").alias("weather_id"),
        "date_insertion",
        DESCRIPTION,
        "temperature",
        PRECIPITATION,
    )
    join_args = candidates, PICKUP, "date_insertion", "weather_id", max_age
    pickups = deduplicate_trips(trips, PICKUP)
    if not (skewed_keys := hot_keys(trips, PICKUP)):
        return as_of_join(pickups, *join_args)
    latest_weather = as_of_join(trips.select(PICKUP).distinct(), *join_args)
    enriched = join_many_to_one(
        pickups, latest_weather, PICKUP, "left", hot=skewed_keys
    )
    return enriched.select(*pickups.columns, *candidates.columns)


def demand_by_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute deduplicated trip counts and averages by hour of day and prevailing weather."""
    return (
        _hourly_trips(trips)
        .join(prevailing_weather(readings), "hour_start", "left")
        .groupBy(hour("hour_start").alias("pickup_hour"), DESCRIPTION)
        .agg(
            F.sum("trips").alias("number_of_trips"),
            count("*").alias("clock_hours"),
            mean_duration(),
            mean_tip_ratio(),
        )
    )


def rain_uplift(trips: DataFrame, readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's ratio of pickups per wet hour to pickups per dry hour."""
    hourly_weather = checkpoint_rows(classify_wet_hours(readings))
    is_wet = col("is_wet")
    wet_hours, dry_hours = hourly_weather.agg(
        count_if(is_wet), count_if(~is_wet)
    ).first()
    pickups = hourly_zone_pickups(trips).join(hourly_weather, "hour_start")
    zone_totals = pickups.groupBy(col("pickup_location_id").alias("zone_id")).agg(
        F.sum(when(is_wet, col("trips"))).alias("wet_trips"),
        F.sum(when(~is_wet, col("trips"))).alias("dry_trips"),
    )
    all_zones = zones.select(
        "zone_id",
        lit(wet_hours).cast("long").alias("wet_hours"),
        lit(dry_hours).cast("long").alias("dry_hours"),
    )
    rates = try_divide("wet_trips", "wet_hours"), try_divide("dry_trips", "dry_hours")
    counts = all_zones.join(zone_totals, "zone_id", "left").fillna(
        0, ["wet_trips", "dry_trips"]
    )
    return counts.withColumn("uplift", try_divide(*rates))


def trips_during_rain(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each rain spell with the count and full (not prorated) revenue of overlapping trips.

    Spells start and end on the hour, so trips are pre-aggregated by their first and last hour.
    """
    spells = checkpoint_rows(rain_spells(readings))
    valid_trips = trips.filter(col(DROPOFF) > col(PICKUP))
    unique_trips = deduplicate_trips(valid_trips, PICKUP, DROPOFF, "total_amount")
    last_hour = hour_start(col(DROPOFF) - lit(MICROSECOND))
    intervals = unique_trips.groupBy(
        hour_start(col(PICKUP)).alias("from_hour"),
        (last_hour + lit(HOUR)).alias("to_hour"),
    ).agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    overlaps = overlap_join(
        intervals, spells, ("from_hour", "to_hour"), ("spell_start", "spell_end")
    )
    return (
        spells.join(
            overlaps.select("spell_start", "trips", "revenue"), "spell_start", "left"
        )
        .groupBy(*spells.columns)
        .agg(
            sum_or_zero("trips").alias("trips"), sum_or_zero("revenue").alias("revenue")
        )
    )


def demand_correlations(
    trips: DataFrame, readings: DataFrame, measures: Sequence[str] = DEMAND_MEASURES
) -> DataFrame:
    """Correlate hourly pickup counts with each weather measure's hourly median, by hour of day."""
    unpivoted = readings.select(reading_hour(), *measures).unpivot(
        "hour_start", list(measures), "measure", "value"
    )
    group_cols = ["measure", "hour_start"]
    counts = count_values(
        unpivoted.filter(is_finite(col("value"))), *group_cols, "value"
    )
    cumulative_counts = with_running_totals(counts, group_cols, "value", ["n"])
    medians = cumulative_counts.groupBy(*group_cols).agg(median("value").alias("x"))
    points = medians.join(_hourly_trips(trips), "hour_start", "left")

    x, y = col("x"), coalesce("trips", lit(0))
    is_defined = (count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    covariance = when(is_defined, covar_pop(x, y))
    return points.groupBy("measure", hour("hour_start").alias("hour_of_day")).agg(
        count("*").alias("points"),
        try_divide(covariance, stddev_pop(x) * stddev_pop(y)).alias("correlation"),
        try_divide(covariance, var_pop(x)).alias("slope"),
    )


def split_by_daylight(
    trips: DataFrame, daily_readings: DataFrame, utc_offset: timedelta = CITY_UTC_OFFSET
) -> DataFrame:
    """Aggregate each date's trips by `day`, `night` or `unknown` (missing sunrise or sunset)."""

    def local_second_of_day(utc_time_col: str) -> Column:
        shifted = second_of_day(col(utc_time_col)) + int(utc_offset.total_seconds())
        return pmod(shifted, lit(SECONDS_PER_DAY))

    sun_times = (
        daily_readings.withColumns(
            {"rise": local_second_of_day(SUNRISE), "set": local_second_of_day(SUNSET)}
        )
        .dropna(subset=["rise", "set"])
        .groupBy(col("date_insertion").cast("date").alias("pickup_date"))
        .agg(max_by("rise", "id").alias("rise"), max_by("set", "id").alias("set"))
    )
    valid_trips = deduplicate_trips(
        trips.filter(col(PICKUP).isNotNull()), PICKUP, DROPOFF, "total_amount"
    )
    pickup_second = pmod(to_epoch_seconds(col(PICKUP)), lit(SECONDS_PER_DAY))
    light_condition = (
        when(col("rise").isNull(), "unknown")
        .when((pickup_second >= col("rise")) & (pickup_second < col("set")), "day")
        .otherwise("night")
    )
    return (
        valid_trips.withColumn("pickup_date", col(PICKUP).cast("date"))
        .join(broadcast_if_small(sun_times), "pickup_date", "left")
        .groupBy("pickup_date", light_condition.alias("light"))
        .agg(
            count("*").alias("trips"),
            avg(trip_duration()).alias("avg_trip_duration"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def trips_with_latest_weather(
    spark: SparkSession, data_dir: str, max_age: timedelta = MAX_READING_AGE
) -> DataFrame:
    """Enrich each trip with the latest weather reading at or before its pickup.

    Returns one row per trip, with null weather if no reading falls within `max_age` before pickup.
    Later readings are never used, so the result is point-in-time correct for model training.
    """
    trips, readings = read_inputs(spark, data_dir, "taxi_trips", "weather_history")
    return with_latest_weather(trips, readings, max_age)


def hourly_demand_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trips by pickup hour and prevailing weather.

    Returns one row per hour of day and normalized description. Each trip is counted once; divide
    the count by `clock_hours` to compare rare and common weather conditions.
    """
    return demand_by_weather(
        *read_inputs(spark, data_dir, "taxi_trips", "weather_history")
    )


def zone_rain_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uplift in each zone's hourly pickups during rain.

    Returns one row per zone. An `uplift` of 1.2 means 20% more pickups per wet hour than per dry
    hour. Use it to decide where to dispatch cabs when rain is forecast.
    """
    return rain_uplift(
        *read_inputs(spark, data_dir, "taxi_trips", "weather_history", "zones")
    )


def rain_spells_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rain spells with the count and revenue of the trips that overlap them.

    Returns one row per run of consecutive wet hours, for analysis of individual storms. A long trip
    is counted in every spell it overlaps.
    """
    return trips_during_rain(
        *read_inputs(spark, data_dir, "taxi_trips", "weather_history")
    )


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation between weather measures and demand for each hour of day.

    Returns one row per measure and hour of day, with correlation and regression slope. Grouping by
    hour avoids spurious correlation from the daily seasonality of both weather and demand.
    """
    return demand_correlations(
        *read_inputs(spark, data_dir, "taxi_trips", "weather_history")
    )


def daylight_trip_split(
    spark: SparkSession, data_dir: str, utc_offset: timedelta = CITY_UTC_OFFSET
) -> DataFrame:
    """Compare daytime and nighttime trips for each date.

    Returns one row per pickup date and light condition. Sunrise and sunset are recorded in UTC;
    `utc_offset` converts them to the local time used by trip timestamps.
    """
    return split_by_daylight(
        *read_inputs(spark, data_dir, "taxi_trips", "dim_weather"), utc_offset
    )


def _hourly_trips(trips: DataFrame) -> DataFrame:
    enriched = deduplicate_and_enrich(trips.filter(col(PICKUP).isNotNull()))
    return enriched.groupBy(hour_start(col(PICKUP)).alias("hour_start")).agg(
        *trip_totals()
    )
