"""Store deduplicated trips bucketed by id to avoid repeated shuffles in reports.

Every report first deduplicates trips, and several then join bills on `trip_id`. Both steps shuffle
all trips unless Spark knows the data is bucketed by id. Using this table instead of the raw files
incurs that shuffle once at write time rather than once per report.
"""

from pyspark.sql import DataFrame, SparkSession

from hailstone.sources.inputs import bucketed_trips, input_path
from hailstone.sources.tables import publish_view
from hailstone.sources.workspace import resolve_output_folder


def trips_bucket_by_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Append new trips to the bucketed table and publish it as `bucketed_trips`.

    When `spark.hailstone.bucketedTrips` is set to `output_dir`, reports read this table instead of
    the raw trips. They can then deduplicate and join bills without shuffling the trips.
    """
    table = bucketed_trips(spark, resolve_output_folder(spark, output_dir))
    table.append_missing(
        spark.read.parquet(input_path(data_dir, "taxi_trips")), buckets
    )
    return publish_view(table.read(), "bucketed_trips")
