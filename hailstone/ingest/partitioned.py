"""Store deduplicated trips partitioned by pickup date so that reports can prune partitions.

Raw files are split by arrival time and records can arrive weeks late, so a query for a single week
has to scan all of them. This table is plain partitioned Parquet that any engine can read.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, unix_date
from pyspark.sql.types import StructType

from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import find_missing_rows
from hailstone.schemas import PICKUP, TRIPS_SCHEMA
from hailstone.sources.folders import Folder
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import resolve_output_folder

PARTITIONED_TRIPS_SCHEMA = StructType([*TRIPS_SCHEMA]).add("pickup_date", "date")


def append_by_date(trips: DataFrame, path: str) -> None:
    """Append trips missing from the table. Safe to rerun, including after a failed load.

    Duplicates share a pickup date, so only the partitions for incoming dates are scanned.
    Rebalancing writes one file for a small partition and splits a large one across tasks. Files are
    sorted by zone, so queries filtering on one zone can skip most of each Parquet file.
    """
    spark = trips.sparkSession
    pickup_date = col(PICKUP).cast("date")
    folder = Folder(spark, path)
    folder.create()
    new_trips = deduplicate_trips(trips.select(*TRIPS_SCHEMA.names)).withColumn(
        "pickup_date", pickup_date
    )
    if folder.count("pickup_date=*"):
        incoming_days = trips.agg(collect_set(unix_date(pickup_date))).first()[0]
        partition_filter = (
            unix_date("pickup_date").isin(incoming_days) | col("pickup_date").isNull()
        )
        existing_trips = read_by_date(spark, path).filter(partition_filter)
        new_trips = find_missing_rows(
            new_trips, existing_trips, ["trip_id"], source=trips
        )
    sorted_trips = new_trips.hint("rebalance", "pickup_date").sortWithinPartitions(
        "pickup_date", "pickup_location_id"
    )
    sorted_trips.write.mode("append").partitionBy("pickup_date").parquet(path)


def read_by_date(
    spark: SparkSession,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read trips picked up from `start_date` to `end_date` inclusive. Both bounds are optional."""
    trips = spark.read.schema(PARTITIONED_TRIPS_SCHEMA).parquet(path)
    if start_date:
        trips = trips.filter(col("pickup_date") >= start_date)
    if end_date:
        trips = trips.filter(col("pickup_date") <= end_date)
    return trips


def trips_partition_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write deduplicated trips partitioned by pickup date to enable partition pruning.

    Returns the stored trips with their `pickup_date`. Reruns append only new trips.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/trips_by_date"
    append_by_date(read_input(spark, data_dir, "taxi_trips"), path)
    return read_by_date(spark, path)
