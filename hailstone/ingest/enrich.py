"""Row-level enrichment of raw trips."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, dayofweek, hour

from hailstone.functions.trips import (
    distance_category,
    payment_label,
    tip_ratio,
    trip_duration,
)
from hailstone.ingest.trip_files import read_trip_files
from hailstone.operators.joins import broadcast_if_small
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import input_path

log = logging.getLogger(__name__)

_ENRICHED_COLUMNS = (
    "trip_duration",
    "distance_category",
    "tip_percentage",
    "pickup_hour",
    "pickup_dayofweek",
)


def trip_measures() -> dict[str, Column]:
    """Return the numeric enrichment expressions, keyed by column name."""
    return {
        "trip_duration": trip_duration(),
        "tip_percentage": tip_ratio(),
        "pickup_hour": hour(PICKUP),
        "pickup_dayofweek": dayofweek(PICKUP),
    }


def trip_labels() -> dict[str, Column]:
    """Return the categorical enrichment expressions, keyed by column name."""
    return {"payment_type": payment_label(), "distance_category": distance_category()}


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Add duration, distance category, tip ratio, pickup hour and day of week (1 is Sunday).

    The payment code is replaced by its label, so the input must be raw trips. All rows and all
    other columns are preserved.
    """
    enriched_trips = trips.withColumns(trip_measures() | trip_labels())
    return enriched_trips.select(
        *trips.drop(*_ENRICHED_COLUMNS).columns, *_ENRICHED_COLUMNS
    )


def with_zone_name(
    df: DataFrame,
    zones: DataFrame,
    location_col: str = "pickup_location_id",
    output_col: str = "zone_name",
) -> DataFrame:
    """Add the zone name for `location_col` as `output_col`; null if the id is null or unmatched."""
    zone_lookup = zones.select(
        col("zone_id").alias("_zone_id"), col("zone_name").alias(output_col)
    )
    joined_df = df.join(
        broadcast_if_small(zone_lookup), col(location_col) == col("_zone_id"), "left"
    )
    return joined_df.drop("_zone_id")


def preview(df: DataFrame, num_rows: int = 5) -> str:
    """Format the schema and the first `num_rows` rows as text."""
    lines = [df.columns, *df.take(num_rows)]
    return df.schema.treeString() + "\n".join(
        " | ".join(map(str, line)) for line in lines
    )


def trip_enrich_batch(
    spark: SparkSession, data_dir: str, **storage_options: str
) -> DataFrame:
    """Enrich every raw trip row, and log the resulting schema with a preview.

    Returns every raw row, including duplicates, with the measures and labels that reports group by.
    `storage_options` are passed to the reader, e.g. `fs.s3a.*` settings for a private bucket.
    """
    raw_trips = read_trip_files(
        spark, input_path(data_dir, "taxi_trips"), **storage_options
    )
    enriched_trips = enrich_trips(raw_trips)
    log.info("enriched trips:\n%s", preview(enriched_trips))
    return enriched_trips
