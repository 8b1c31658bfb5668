"""Weather observations and sliding-window statistics, updated as API responses and files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hailstone.ingest.weather_responses import (
    QUARANTINE_SCHEMA,
    flatten_responses,
    is_accepted,
)
from hailstone.schemas import (
    PRECIPITATION,
    WEATHER_RECORD_SCHEMA,
    WEATHER_RESPONSES_SCHEMA,
)
from hailstone.sources.inputs import stream_input
from hailstone.sources.ndjson import landed_readings, stream_weather_files
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import resolve_output_folder, materialize
from hailstone.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamConfig,
    start_stream,
    start_upserts,
)

SLIDING_STATS_SCHEMA = """
    window_start timestamp_ntz, readings bigint, min_temperature double, max_temperature double,
    avg_temperature double, max_gust double, wet_readings bigint
"""


def observations_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    metadata_schema = StructType.fromDDL(
        "observed_epoch bigint, fetched_at timestamp_ntz, fetch_id bigint"
    )
    schema = StructType(
        [*metadata_schema.add("fetches", "long"), *WEATHER_RECORD_SCHEMA]
    )
    return ParquetTable(
        spark, f"{warehouse}/weather_observations", schema, key=["observed_epoch"]
    )


def rejected_responses_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    """Return the quarantine table for responses that yielded no observation.

    Unlike a reading, an observation also requires the `dt` timestamp.
    """
    return ParquetTable(
        spark,
        f"{warehouse}/observation_quarantine",
        QUARANTINE_SCHEMA,
        key=["fetch_id"],
    )


def get_sliding_stats_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    return ParquetTable(
        spark,
        f"{warehouse}/weather_windows",
        SLIDING_STATS_SCHEMA,
        key=["window_start"],
    )


def start_observations_stream(
    responses: DataFrame,
    observations: ParquetTable,
    quarantine: ParquetTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert one row per observation time, with its earliest fetch and total fetch count."""

    def merge_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(flatten_responses(batch, needs_observed_time=True))
        quarantine.append(batch.filter(~is_accepted()), label)
        accepted = batch.filter(is_accepted()).withColumn("fetches", lit(1))
        stored = observations.lookup(accepted.select("observed_epoch"))
        earliest = F.min(struct("fetched_at", "fetch_id", *WEATHER_RECORD_SCHEMA.names))
        combined = (
            stored.union(accepted.select(*stored.columns))
            .groupBy("observed_epoch")
            .agg(F.sum("fetches").alias("fetches"), earliest.alias("earliest"))
        )
        observations.merge(combined.select("*", "earliest.*"), label=label)

    return start_stream(responses, merge_batch, [quarantine, observations], config)


def compute_sliding_stats(
    files: DataFrame, length: str = "3 hours", slide: str = "1 hour"
) -> DataFrame:
    """Aggregate readings with a non-null temperature over sliding windows of `landed_at`."""
    readings = landed_readings(files).filter(col("temperature").isNotNull())
    stats = readings.groupBy(window("landed_at", length, slide)).agg(
        count("*").alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        avg("temperature").alias("avg_temperature"),
        F.max("rafales_vent_m_per_sec").alias("max_gust"),
        count_if(col(PRECIPITATION) > 0).alias("wet_readings"),
    )
    return stats.select(col("window.start").alias("window_start"), "*").drop("window")


def stream_weather_observations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Stream weather API responses into a table with one row per observation.

    Collectors poll more often than the service updates, so duplicates would overweight some
    observations. Deduplication keeps the earliest fetch, even if it arrives last.
    """
    root = resolve_output_folder(spark, output_dir)
    responses = stream_input(
        spark, data_dir, "weather_responses", WEATHER_RESPONSES_SCHEMA
    )
    observations = observations_table(spark, root)
    quarantine = rejected_responses_table(spark, root)
    config = pace.run_for(root, "weather_observations")
    start_observations_stream(
        responses, observations, quarantine, config
    ).awaitTermination()
    return observations.read().drop("fetched_at")


def stream_weather_sliding_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate the stream of landed weather files over three-hour windows that slide hourly.

    Returns one row per window for a live dashboard: temperature statistics, maximum gust and the
    number of readings with precipitation. A late-arriving file updates every window it falls in.
    """
    root = resolve_output_folder(spark, output_dir)
    files = stream_weather_files(spark, data_dir)
    table = get_sliding_stats_table(spark, root)
    config = pace.run_for(root, "weather_windows")
    start_upserts(compute_sliding_stats(files), table, config).awaitTermination()
    return table.read()
