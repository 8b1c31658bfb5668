"""Replay tables as streaming input when their files are too large or in the wrong format."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from hailstone.sources.folders import Folder
from hailstone.sources.inputs import MAX_BATCH_FILES, stream_input, stream_parquet

BATCHES = 2


def replay_input(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: StructType,
    staging_dir: str,
    num_batches: int = BATCHES,
) -> DataFrame:
    """Stream the `schema` columns of an input table, splitting new data into `num_batches` batches.

    Spark cannot split a file across micro-batches, so a staging stream with its own checkpoint
    first hash-partitions the rows of each unprocessed file into `staging_dir`, exactly once.
    """
    partitioned_dir = Folder(spark, f"{staging_dir}/rows")
    initial_file_count = partitioned_dir.count("share=*/part-*")
    partition_id = pmod(xxhash64(schema.names[0]), lit(num_batches))
    writer = (
        stream_input(spark, data_dir, table, schema)
        .withColumn("share", partition_id)
        .writeStream
    )
    writer.trigger(availableNow=True).start(
        partitioned_dir.path,
        "parquet",
        partitionBy="share",
        checkpointLocation=f"{staging_dir}/progress",
    ).awaitTermination()
    new_file_count = partitioned_dir.count("share=*/part-*") - initial_file_count
    max_batch_files = min(
        math.ceil(new_file_count / num_batches) or MAX_BATCH_FILES, MAX_BATCH_FILES
    )
    return stream_parquet(spark, partitioned_dir.path, schema, max_batch_files)


def unpack_weather_files(files_df: DataFrame, landing_dir: str) -> None:
    """Append the `content` of archived weather files to a landing directory.

    Small files are combined into a few large ones, with a newline after each to keep them separate.
    """
    files_df.select("content").write.mode("append").text(landing_dir)
