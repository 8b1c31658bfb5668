"""Read directories of small text files as one row per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailstone.functions.clock import to_city_time


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty files under a path or glob into the `weather_files` table schema.

    `landed_at` is the file's modification time. Pass the result to compaction, the legacy import
    or resent-file detection to run those jobs against a real directory.
    """
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        "_metadata.file_path",
        to_city_time(col("_metadata.file_modification_time")).alias("landed_at"),
        col("value").alias("content"),
    )
