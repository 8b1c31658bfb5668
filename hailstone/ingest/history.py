"""Trip version history (SCD Type 2) for reproducing and auditing past reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from hailstone.functions.clock import timestamp_ntz_literal, microseconds
from hailstone.ingest.corrections import CURRENT_VALUES, is_withdrawal
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.running import with_running_totals
from hailstone.sources.inputs import read_inputs
from hailstone.sources.workspace import materialize


def build_trip_versions(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build one row per trip version, valid over the interval [`valid_from`, `valid_to`).

    Current versions have a null `valid_to`. The original meter record has a null `correction_id`.
    It is valid from its arrival until the first correction, and is omitted unless it arrived before
    that correction. For corrections with the same timestamp, the highest id wins. A withdrawal
    closes the current version without opening a new one.

    Changes are numbered and self-joined on that number to find the next change. `lead` would give
    the same result, but would put all changes for a heavily corrected trip in one task.
    """
    latest_change = F.max(
        struct("correction_id", "change_kind", *CURRENT_VALUES)
    ).alias("change")
    changes = (
        corrections.groupBy("trip_id", col("issued_at").alias("valid_from"))
        .agg(latest_change)
        .withColumns({"position": microseconds(col("valid_from")), "n": lit(1)})
    )
    numbered_changes = materialize(
        with_running_totals(changes, ["trip_id"], "position", ["n"])
    )
    end_times = numbered_changes.select(
        "trip_id",
        (col("running_n") - 1).alias("running_n"),
        col("valid_from").alias("valid_to"),
    )
    corrected_versions = (
        numbered_changes.select("*", "change.*")
        .filter(~is_withdrawal())
        .join(end_times, ["trip_id", "running_n"], "left")
    )
    original_versions = (
        deduplicate_trips(
            trips, col("received_at").alias("valid_from"), *CURRENT_VALUES
        )
        .join(end_times.filter(col("running_n") == 0), "trip_id", "left")
        .filter(col("valid_to").isNull() | (col("valid_from") < col("valid_to")))
    )
    return corrected_versions.unionByName(
        original_versions, allowMissingColumns=True
    ).select("trip_id", "correction_id", "valid_from", "valid_to", *CURRENT_VALUES)


def as_of(versions: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the trips as of `timestamp`."""
    snapshot_time = timestamp_ntz_literal(timestamp)
    is_unexpired = col("valid_to").isNull() | (col("valid_to") > snapshot_time)
    return versions.filter((col("valid_from") <= snapshot_time) & is_unexpired)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every version of every trip with its validity period.

    Returns one row per version. Filter with `as_of` to reproduce a report as it was before later
    corrections.
    """
    return build_trip_versions(
        *read_inputs(spark, data_dir, "taxi_trips", "trip_corrections")
    )
