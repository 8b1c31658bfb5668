"""Readers for input tables, each stored as a `<table>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailstone.sources.bucketed import BucketedTable
from hailstone.sources.folders import Folder, escape_glob

# By default, a file stream ignores files more than a week older than the latest one it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
# Split a large backlog into micro-batches so that a failure reprocesses only one of them.
MAX_BATCH_FILES = 5000
BUCKETED_TRIPS_SETTING = "spark.hailstone.bucketedTrips"


def input_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def has_input(spark: SparkSession, data_dir: str, table: str) -> bool:
    return Folder(spark, str(data_dir)).has(f"{table}.parquet")


def bucketed_trips(spark: SparkSession, store_dir: str) -> BucketedTable:
    return BucketedTable(spark, f"{store_dir}/bucketed_trips", "trip_id")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table, inferring the schema from its files.

    Trips are read from the bucketed table instead if its location is set in the session config.
    """
    if table == "taxi_trips" and (
        store_dir := spark.conf.get(BUCKETED_TRIPS_SETTING, None)
    ):
        return bucketed_trips(spark, store_dir).read()
    return spark.read.parquet(input_path(data_dir, table))


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, table) for table in tables]


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    max_batch_files: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Stream the existing and newly arriving files of an input table."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = (
        escape_glob(input_path(data_dir, table)).removesuffix("parquet") + "{parquet}"
    )
    return stream_parquet(spark, pattern, schema, max_batch_files)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_files: int = MAX_BATCH_FILES,
) -> DataFrame:
    """Stream Parquet files recursively from `path`, at most `max_batch_files` per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_batch_files, **ALL_FILES_OPTIONS
    )
    return reader.parquet(path)
