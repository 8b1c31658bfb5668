"""Validate raw trips and quarantine invalid records with their rule violations."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count_if,
    isnan,
    split,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, TimestampNTZType

from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.schemas import DROPOFF, PICKUP, require_columns
from hailstone.sources.inputs import read_inputs
from hailstone.sources.tables import store
from hailstone.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    usable: DataFrame
    quarantined: DataFrame
    trips_per_rule: dict[str, int]


def with_rule_violations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of violated rules that is empty for valid trips."""
    require_columns(trips, ["trip_id", "pickup_location_id"], IntegralType)
    require_columns(trips, [PICKUP, DROPOFF], TimestampNTZType)
    require_columns(trips, ["trip_distance", "fare_amount"], NumericType)
    known_zones = broadcast_if_small(zones.select(col("zone_id").alias("_known_zone")))
    joined = trips.join(
        known_zones, col("pickup_location_id") == col("_known_zone"), "left"
    )
    reasons = concat_ws(
        ",", *(when(violated, name) for name, violated in _rules().items())
    )
    return joined.withColumn("reasons", reasons).drop("_known_zone")


def validate_trips(
    trips: DataFrame, zones: DataFrame, output_dir: str
) -> ValidationResult:
    """Write each deduplicated trip to either `output_dir/usable` or `output_dir/quarantined`.

    Validation runs before deduplication, so each row is shuffled for only one of the outputs.
    """
    validated = with_rule_violations(trips, zones)
    is_usable = col("reasons") == ""
    usable = store(
        deduplicate_trips(validated.filter(is_usable).drop("reasons")),
        f"{output_dir}/usable",
    )
    quarantined = store(
        deduplicate_trips(validated.filter(~is_usable)), f"{output_dir}/quarantined"
    )

    reasons = split("reasons", ",")
    violation_counts = (
        count_if(array_contains(reasons, name)).alias(name) for name in _rules()
    )
    trips_per_rule = quarantined.agg(*violation_counts).first().asDict()
    log.info("quarantined trips per rule: %s", trips_per_rule)
    return ValidationResult(usable, quarantined, trips_per_rule)


def trip_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write usable and quarantined trips separately, and return the latter with their violations.

    Every trip is written with all its columns to exactly one of the two tables, so none is silently
    dropped. The violation count for each rule is logged.
    """
    trips, zones = read_inputs(spark, data_dir, "taxi_trips", "zones")
    require_columns(trips, ["source_file"])
    result = validate_trips(
        trips, zones, f"{resolve_output_folder(spark, output_dir)}/validated_trips"
    )
    return result.quarantined.select("trip_id", "source_file", "reasons")


def _rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a trip violates the rule."""
    pickup, dropoff = col(PICKUP), col(DROPOFF)
    distance = col("trip_distance")
    fare = col("fare_amount")
    return {
        "missing_time": pickup.isNull() | dropoff.isNull(),
        "negative_duration": dropoff < pickup,
        "bad_distance": distance.isNull() | isnan(distance) | (distance < 0),
        "bad_fare": fare.isNull() | isnan(fare) | (fare <= 0),
        "unknown_zone": col("_known_zone").isNull(),
    }
