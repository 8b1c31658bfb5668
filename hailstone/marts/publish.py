"""Publish individual models as session views, directly from the raw tables in a data directory.

Each model is a single query plan that reads and shuffles only the data it needs. To build several,
materialize the fact table once and use `hailstone.plans.models`.
"""

from pyspark.sql import DataFrame, SparkSession

from hailstone.ingest.fact import deduplicate_and_enrich, build_fact_rows
from hailstone.marts.staging import stage_trips, stage_weather
from hailstone.marts.trip_weather import (
    hourly_summary,
    in_sunrise_hours,
    pair_trips_with_readings,
)
from hailstone.marts.trips import HighValue, customers_above, overall_metrics
from hailstone.sources.inputs import read_inputs
from hailstone.sources.tables import publish_view


def trip_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both staging models and the mart that joins trips to weather on sunrise hour.

    One row per trip and daily reading whose sunrise hour equals the pickup hour, regardless of
    date, with nine fact columns and ten weather columns. This is the hourly summary's detail table.
    """
    trips, zones, readings = read_inputs(
        spark, data_dir, "taxi_trips", "zones", "dim_weather"
    )
    publish_view(stage_trips(build_fact_rows(trips, zones)), "stg_taxi")
    stg_weather = publish_view(stage_weather(readings), "stg_weather")
    sunrise_trips = stage_trips(
        build_fact_rows(in_sunrise_hours(trips, stg_weather), zones)
    )
    return publish_view(
        pair_trips_with_readings(sunrise_trips, stg_weather), "trip_weather_join"
    )


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the overall trip metrics mart.

    A single row of dashboard KPIs over deduplicated trips: trip count, mean duration, sum and mean
    of the tip ratios, and the zone names and pickup locations served.
    """
    fact = build_fact_rows(*read_inputs(spark, data_dir, "taxi_trips", "zones"))
    return publish_view(overall_metrics(fact), "trip_metrics")


def trip_summary_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart of trip counts and means by pickup hour and weather description.

    One row per hour and description with both trips and readings whose sunrise is in that hour. The
    mart's definition joins weather twice, so `number_of_trips` is a multiple of the hour's trips.
    """
    trips, readings = read_inputs(spark, data_dir, "taxi_trips", "dim_weather")
    sunrise_trips = deduplicate_and_enrich(in_sunrise_hours(trips, readings))
    return publish_view(
        hourly_summary(sunrise_trips, readings), "trip_summary_per_hour"
    )


def high_value_customers(
    spark: SparkSession, data_dir: str, thresholds: HighValue = HighValue()
) -> DataFrame:
    """Publish the mart of customers with many trips, high spending and a high mean tip ratio.

    One row per customer above all three `thresholds`, for loyalty offers. The tip threshold is a
    ratio: pass 0.15 for 15 percent.
    """
    trips, bills = read_inputs(spark, data_dir, "taxi_trips", "customer_data")
    return publish_view(
        customers_above(deduplicate_and_enrich(trips), bills, thresholds),
        "high_value_customers",
    )
