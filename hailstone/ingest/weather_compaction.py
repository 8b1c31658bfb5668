"""Compaction of the landing folder's many single-reading files into a few files per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    posexplode,
    xxhash64,
)

from hailstone.operators.joins import broadcast_if_small
from hailstone.operators.partitions import spread_over_cores
from hailstone.sources.inputs import read_input
from hailstone.sources.ndjson import split_lines
from hailstone.sources.workspace import checkpoint_rows, resolve_output_folder

TARGET_FILE_BYTES = 32 * 1024 * 1024


def compact_weather_files(
    files: DataFrame, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write all non-blank lines verbatim to `target/landed_date=...`, overwriting those partitions.

    Each day's lines are distributed evenly over at most `ceil(total bytes / file_bytes)` files, so
    a large partition is written by many tasks. `target` must be outside the folder that the
    weather stream watches, or the stream would ingest every line a second time.
    """
    lines = (
        spread_over_cores(files, "file_path")
        .select("*", posexplode(split_lines(col("content"))).alias("line_no", "line"))
        .filter(col("line").rlike(r"[^ \t]"))
        .withColumn("landed_date", col("landed_at").cast("date"))
    )
    file_count = ceil(F.sum(octet_length("line")) / file_bytes).alias("file_count")
    daily_file_counts = checkpoint_rows(lines.groupBy("landed_date").agg(file_count))

    repartitioned = (
        lines.join(broadcast_if_small(daily_file_counts), "landed_date")
        .withColumn("file_no", pmod(xxhash64("file_path", "line_no"), "file_count"))
        .repartition("landed_date", "file_no")
        .select("line", "landed_date")
    )
    writer = repartitioned.write.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=0
    )
    writer.mode("overwrite").partitionBy("landed_date").text(target)


def describe_compacted(spark: SparkSession, target: str) -> DataFrame:
    """Return daily counts of lines, distinct lines, bytes and files in a compacted folder."""
    lines = spark.read.schema("line string").text(target, lineSep="\n")
    if "landed_date" not in lines.columns:
        lines = lines.withColumn("landed_date", lit(None))
    file_stats = lines.groupBy("landed_date", "_metadata.file_name").agg(
        count("*").alias("lines"), F.sum(octet_length("line")).alias("bytes")
    )
    daily_totals = file_stats.groupBy("landed_date").agg(
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("line_bytes"),
        count("*").alias("files_written"),
    )
    cardinality = lines.groupBy("landed_date").agg(
        count_distinct("line").alias("distinct_lines")
    )
    return daily_totals.join(cardinality, "landed_date").select(
        col("landed_date").cast("date"),
        "line_count",
        "distinct_lines",
        "line_bytes",
        "files_written",
    )


def weather_files_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the landed weather files by day and return summary statistics.

    With one small file per reading, listing and opening files soon costs more than reading them.
    Compaction is lossless. Returns one row per day with line, byte and file counts.
    """
    target = f"{resolve_output_folder(spark, output_dir)}/weather_compacted"
    compact_weather_files(read_input(spark, data_dir, "weather_files"), target)
    return describe_compacted(spark, target)
