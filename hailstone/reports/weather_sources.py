"""Merge all weather feeds into one hourly temperature series to cover single-feed outages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    timestamp_seconds,
    when,
)

from hailstone.functions.clock import to_city_time, hour_start
from hailstone.functions.numbers import is_finite
from hailstone.ingest.weather_cleaning import to_celsius
from hailstone.ingest.weather_responses import flatten_responses, is_accepted
from hailstone.operators.partitions import spread_over_cores
from hailstone.operators.quantiles import count_values, median
from hailstone.operators.running import with_running_totals
from hailstone.sources.inputs import read_inputs
from hailstone.sources.ndjson import landed_readings

# The last epoch second of the year 9999.
_MAX_EPOCH_SECONDS = 253_402_300_799


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each hour's median temperature from the highest-priority feed that has readings.

    `feeds` is ordered by priority, highest first. Each feed has two columns: a timestamp and a
    temperature. Kelvin values are converted to Celsius. `feeds_present` counts the feeds with
    readings in the hour, and `disagreement` is the range (max - min) of their medians.
    """
    ranked_feeds = (
        df.toDF("time", "temperature").withColumns(
            {"rank": lit(rank), "feed": lit(name)}
        )
        for rank, (name, df) in enumerate(feeds.items())
    )
    readings = (
        reduce(DataFrame.union, ranked_feeds)
        .filter(col("time").isNotNull() & is_finite(col("temperature")))
        .withColumn("hour_start", hour_start(col("time")))
        .withColumn("temperature", to_celsius(col("temperature")))
    )
    group_cols = ["hour_start", "rank", "feed"]
    medians = (
        with_running_totals(
            count_values(readings, *group_cols, "temperature"),
            group_cols,
            "temperature",
            ["n"],
        )
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("readings"), median("temperature").alias("temperature"))
    )
    return medians.groupBy("hour_start").agg(
        *(
            min_by(name, "rank").alias(name)
            for name in ("feed", "readings", "temperature")
        ),
        count("*").alias("feeds_present"),
        (F.max("temperature") - F.min("temperature")).alias("disagreement"),
    )


def weather_feeds_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the polled readings from the other feeds and report discrepancies.

    Returns one row per hour covered by any feed. API responses are the first fallback, using the
    observation time, or the fetch time if that is missing or out of range. Landed files have the
    lowest priority because they only have a landing timestamp, which may be days late.
    """
    history, responses, files = read_inputs(
        spark, data_dir, "weather_history", "weather_responses", "weather_files"
    )
    api_readings = flatten_responses(responses).filter(is_accepted())
    epoch = col("observed_epoch")
    observed_at = to_city_time(
        timestamp_seconds(when(epoch.between(0, _MAX_EPOCH_SECONDS), epoch))
    )
    file_readings = landed_readings(spread_over_cores(files, "file_path"))
    feeds = {
        "weather_history": history.select("date_insertion", "temperature"),
        "weather_responses": api_readings.select(
            coalesce(observed_at, "fetched_at"), "temperature"
        ),
        "weather_files": file_readings.select("landed_at", "temperature"),
    }
    return merge_feeds(feeds)
