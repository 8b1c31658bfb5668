"""Raw landing zone for trips, with one partition per monthly source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    shiftright,
    url_encode,
)
from pyspark.sql.types import StructType

from hailstone.functions.clock import month_start
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import resolve_output_folder

_PARTITION_COLUMN = "landed_file"


def land_trip_files(trips: DataFrame, raw_folder: str) -> None:
    """Write raw rows partitioned by source file. Landing a file again overwrites its partition.

    There is no shuffle, so a large file keeps its read parallelism when written. The partition
    value is a URL-encoded copy of `source_file`; the original stays in the data, where partition
    path handling cannot alter it.
    """
    output_df = trips.withColumn(_PARTITION_COLUMN, url_encode("source_file"))
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(_PARTITION_COLUMN).parquet(raw_folder)


def read_trip_files(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read all Parquet files at a path or glob, merging their schemas.

    `options` are passed through the reader to Hadoop, so they can include `fs.s3a.*` settings.
    """
    reader = spark.read.option("mergeSchema", True).options(**options)
    return reader.parquet(location).drop(_PARTITION_COLUMN)


def read_landed_files(
    spark: SparkSession, raw_folder: str, file_names: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given source files from the landing zone, pruning all other partitions."""
    landed_df = spark.read.schema(
        StructType([*schema]).add(_PARTITION_COLUMN, "string")
    ).parquet(raw_folder)
    partition_values = [url_encode(lit(name)) for name in file_names]
    return landed_df.filter(
        coalesce(_PARTITION_COLUMN, lit("")).isin(partition_values)
    ).drop(_PARTITION_COLUMN)


def list_source_files(trips: DataFrame) -> list[str]:
    """Return the distinct source file names, sorted in byte order."""
    return sorted(
        row.source_file for row in trips.select("source_file").distinct().collect()
    )


def describe_trip_files(trips: DataFrame) -> DataFrame:
    """Compute per-file row and trip counts, pickup range, and pickups outside their arrival month.

    Trip ids are aggregated into 64-bit bitmaps. This gives an exact distinct count and, because ids
    within a file are clustered, shuffles only one row for dozens of trips.
    """
    is_off_month = month_start(col(PICKUP)) != month_start(col("received_at"))
    partial_aggregates = trips.groupBy("source_file", shiftright("trip_id", 6)).agg(
        count("*").alias("rows"),
        bit_or(expr("shiftleft(1L, int(trip_id & 63))")).alias("ticked"),
        F.min(PICKUP).alias("first"),
        F.max(PICKUP).alias("last"),
        count_if(is_off_month).alias("off_month"),
    )
    return partial_aggregates.groupBy("source_file").agg(
        F.sum("rows").alias("row_count"),
        F.sum(bit_count("ticked")).alias("trip_count"),
        F.min("first").alias("first_pickup"),
        F.max("last").alias("last_pickup"),
        F.sum("off_month").alias("off_month_rows"),
    )


def trip_files_land(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all trip files, reload the latest to simulate the next daily run, and summarize each.

    Rows are stored unchanged so that every downstream table can be rebuilt from them. Returns one
    summary row per file, read back from the landing zone, for validating a delivery.
    """
    trips = read_input(spark, data_dir, "taxi_trips")
    raw_folder = f"{resolve_output_folder(spark, output_dir)}/raw/trips"
    file_names = list_source_files(trips)
    land_trip_files(trips, raw_folder)
    land_trip_files(trips.filter(col("source_file").isin(file_names[-1:])), raw_folder)
    return describe_trip_files(
        read_landed_files(spark, raw_folder, file_names, trips.schema)
    )
