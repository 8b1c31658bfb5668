"""Hourly trip aggregates, updated incrementally with each batch's new trips.

Trips are deduplicated against a Parquet table. Streaming `dropDuplicates` would keep them in the
state store, costing one lookup per row, and would shuffle all duplicates of a trip to one task.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from hailstone.functions.clock import HOUR, hour_start, time_bucket
from hailstone.functions.numbers import sum_or_zero
from hailstone.functions.trips import TRIP_TOTALS_SCHEMA, trip_totals
from hailstone.ingest.enrich import enrich_trips
from hailstone.marts.trip_weather import by_sunrise_hour, combine_hourly_counts
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.schemas import (
    FACT_TRIPS_SCHEMA,
    PICKUP,
    TRIPS_SCHEMA,
    WEATHER_TABLE_SCHEMA,
    narrowed,
)
from hailstone.sources.inputs import stream_input
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import resolve_output_folder
from hailstone.streaming.runner import AVAILABLE_NOW, Pace, StreamConfig, start_stream

LATE_AFTER = 2 * HOUR

# Parquet predicate pushdown does not support `timestamp_ntz`, so the hour is also stored as a number.
ZONE_DEMAND_SCHEMA = """
    hour_no bigint, hour_start timestamp_ntz, pickup_location_id bigint,
    trips bigint, revenue double, late_trips bigint
"""
HOURLY_COUNTS_SCHEMA = (
    f"pickup_hour int, description_temps string, readings bigint, {TRIP_TOTALS_SCHEMA}"
)
HOURLY_SUMMARY_SCHEMA = """
    pickup_hour int, description_temps string,
    number_of_trips bigint, avg_trip_duration double, avg_tip_percentage double
"""
_ZONE_HOUR_KEYS = ["hour_no", "hour_start", "pickup_location_id"]
_HOUR_WEATHER_KEYS = ["pickup_hour", "description_temps"]


class DemandTables(NamedTuple):
    trips_seen: ParquetTable
    demand: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "DemandTables":
        columns = "trip_id", PICKUP, "pickup_location_id", "total_amount", "received_at"
        schema = narrowed(TRIPS_SCHEMA, *columns)
        return cls(
            ParquetTable(spark, f"{root}/demand_trips_seen", schema, key=["trip_id"]),
            ParquetTable(
                spark,
                f"{root}/zone_hourly_demand",
                ZONE_DEMAND_SCHEMA,
                key=_ZONE_HOUR_KEYS,
            ),
        )


class SummaryTables(NamedTuple):
    trips_seen: ParquetTable
    counts: ParquetTable
    summary: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "SummaryTables":
        schema = narrowed(
            FACT_TRIPS_SCHEMA,
            "trip_id",
            "pickup_hour",
            "trip_duration",
            "tip_percentage",
        )
        return cls(
            ParquetTable(spark, f"{root}/summary_trips_seen", schema, key=["trip_id"]),
            ParquetTable(
                spark,
                f"{root}/hourly_counts",
                HOURLY_COUNTS_SCHEMA,
                key=_HOUR_WEATHER_KEYS,
            ),
            ParquetTable(spark, f"{root}/hourly_summary", HOURLY_SUMMARY_SCHEMA),
        )


def start_zone_demand(
    trips: DataFrame,
    tables: DemandTables,
    config: StreamConfig,
    late_after: timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Incrementally aggregate pickups and revenue by hour and zone, rewriting only changed hours.

    `late_trips` counts trips received more than `late_after` past the end of their pickup hour.
    """
    is_late = col("received_at") > col("hour_start") + lit(HOUR + late_after)

    def accumulate_batch(batch: DataFrame, label: str) -> None:
        increments = (
            _register_new_trips(batch, tables.trips_seen, label)
            .withColumn("hour_no", time_bucket(col(PICKUP), HOUR))
            .withColumn("hour_start", hour_start(col(PICKUP)))
            .groupBy(*_ZONE_HOUR_KEYS)
            .agg(
                count("*").alias("trips"),
                sum_or_zero("total_amount").alias("revenue"),
                count_if(is_late).alias("late_trips"),
            )
        )
        tables.demand.accumulate(increments, label=label)

    trips_with_pickup = trips.filter(col(PICKUP).isNotNull()).select(
        *tables.trips_seen.schema.names
    )
    return start_stream(trips_with_pickup, accumulate_batch, tables, config)


def start_hourly_summary(
    trips: DataFrame, readings: DataFrame, tables: SummaryTables, config: StreamConfig
) -> StreamingQuery:
    """Refresh the hourly trip and weather summary as rows arrive on either stream.

    No stream-stream join is needed. Each stream updates a few running totals per hour, and every
    batch derives the summary by multiplying those totals.
    """

    def refresh_summary(batch: DataFrame, label: str) -> None:
        is_trip = col("trip_id").isNotNull()
        new_trips = _register_new_trips(batch.filter(is_trip), tables.trips_seen, label)
        increments = (
            new_trips.unionByName(batch.filter(~is_trip), allowMissingColumns=True)
            .groupBy(*_HOUR_WEATHER_KEYS)
            .agg(count_if(~is_trip).alias("readings"), *trip_totals())
        )
        tables.counts.accumulate(increments, label=label)
        counts = tables.counts.read()
        weather_counts = counts.filter(col("readings") > 0).select(
            *_HOUR_WEATHER_KEYS, "readings"
        )
        tables.summary.replace(combine_hourly_counts(counts, weather_counts), label)

    enriched_trips = enrich_trips(trips.filter(col(PICKUP).isNotNull()))
    events = enriched_trips.select(*tables.trips_seen.schema.names).unionByName(
        by_sunrise_hour(readings, "description_temps"), allowMissingColumns=True
    )
    return start_stream(events, refresh_summary, tables, config)


def stream_zone_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    late_after: timedelta = LATE_AFTER,
) -> DataFrame:
    """Aggregate the trip stream into pickups and revenue by zone and hour, including late trips.

    Returns one row per clock hour and zone, for dispatchers. `late_trips` counts the trips
    received more than `late_after` past the end of the hour.
    """
    root = resolve_output_folder(spark, output_dir)
    trips = stream_input(spark, data_dir, "taxi_trips", TRIPS_SCHEMA)
    tables = DemandTables.at(spark, root)
    config = pace.run_for(root, "zone_demand")
    start_zone_demand(trips, tables, config, late_after).awaitTermination()
    return tables.demand.read().drop("hour_no")


def stream_hourly_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream trips and daily readings into the hourly summary.

    Returns the same rows as `trip_summary_per_hour`, computed incrementally without a full rebuild.
    """
    root = resolve_output_folder(spark, output_dir)
    trips = stream_input(spark, data_dir, "taxi_trips", TRIPS_SCHEMA)
    readings = stream_input(spark, data_dir, "dim_weather", WEATHER_TABLE_SCHEMA)
    tables = SummaryTables.at(spark, root)
    config = pace.run_for(root, "hourly_summary")
    start_hourly_summary(trips, readings, tables, config).awaitTermination()
    return tables.summary.read()


def _register_new_trips(
    trips: DataFrame, trips_seen: ParquetTable, label: str
) -> DataFrame:
    """Store and return the batch's new trips. Replaying the batch returns the same rows."""
    trips_seen.append_missing(
        deduplicate_trips(trips.select(*trips_seen.schema.names)), label, source=trips
    )
    return trips_seen.read_label(label)
