"""Reports on the polled weather feed: hourly aggregates, rain spells and outages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from hailstone.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    hour_start,
    add_hours,
    seconds_between,
    time_bucket,
)
from hailstone.functions.numbers import is_finite
from hailstone.functions.text import normalize_label
from hailstone.operators.quantiles import count_values, median, most_frequent
from hailstone.operators.running import with_running_totals
from hailstone.operators.temporal import (
    overlap_join,
    build_partial_sessions,
    with_previous_end,
)
from hailstone.schemas import PICKUP, PRECIPITATION
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import checkpoint_rows

DESCRIPTION = "description_temps"
MAX_STALE_HOURS = 6
# A longer gap between consecutive readings counts as an outage.
MAX_READING_GAP = HOUR


def reading_hour() -> Column:
    return hour_start(col("date_insertion")).alias("hour_start")


def hourly_series(
    readings: DataFrame, max_stale_hours: int = MAX_STALE_HOURS
) -> DataFrame:
    """Compute the hourly median temperature, mean precipitation and most frequent description.

    Missing hours are forward-filled for up to `max_stale_hours`. Each observed hour is exploded
    into the hours that follow it, which avoids an unpartitioned window over the whole series.
    """
    valid_readings = readings.filter(is_finite(col("temperature"))).select(
        "*", reading_hour()
    )
    per_temperature = valid_readings.groupBy("hour_start", "temperature").agg(
        count("*").alias("n"),
        F.sum(PRECIPITATION).alias("rain"),
        count(PRECIPITATION).alias("gauged"),
    )
    hourly_stats = (
        with_running_totals(per_temperature, ["hour_start"], "temperature", ["n"])
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("readings"),
            median("temperature").alias("temperature"),
            try_divide(F.sum("rain"), F.sum("gauged")).alias("precipitation"),
        )
    )
    description_counts = count_values(valid_readings, "hour_start", DESCRIPTION)
    top_descriptions = most_frequent(description_counts, ["hour_start"], DESCRIPTION)
    hourly_weather = hourly_stats.join(top_descriptions, "hour_start", "left")

    value_cols = "temperature", "precipitation", DESCRIPTION
    hours_stale = col("hours_stale")
    return (
        hourly_weather.withColumn(
            "hours_stale", explode(sequence(lit(0), lit(max_stale_hours)))
        )
        .groupBy(add_hours(col("hour_start"), hours_stale).alias("hour_start"))
        .agg(F.min(struct(hours_stale, "readings", *value_cols)).alias("freshest"))
        .select("hour_start", "freshest.*")
        .withColumn("readings", when(hours_stale == 0, col("readings")).otherwise(0))
        .select("hour_start", "readings", *value_cols, hours_stale)
    )


def prevailing_weather(readings: DataFrame) -> DataFrame:
    """Return each hour's most frequent description after case and Unicode normalization."""
    raw_counts = count_values(readings, reading_hour(), DESCRIPTION)
    normalized = raw_counts.withColumn(DESCRIPTION, normalize_label(col(DESCRIPTION)))
    counts = (
        normalized.filter(col(DESCRIPTION) != "")
        .groupBy("hour_start", DESCRIPTION)
        .agg(F.sum("n").alias("n"))
    )
    return most_frequent(counts, ["hour_start"], DESCRIPTION)


def classify_wet_hours(readings: DataFrame) -> DataFrame:
    """Return hours with precipitation data, flagged `is_wet` if most of their readings exceed 0."""
    precip = col(PRECIPITATION)
    return (
        readings.filter(is_finite(precip))
        .groupBy(reading_hour())
        .agg(
            (count_if(precip > 0) * 2 > count("*")).alias("is_wet"),
            F.max(precip).alias("peak"),
        )
    )


def rain_spells(readings: DataFrame) -> DataFrame:
    """Sessionize consecutive wet hours into rain spells. A dry or missing hour ends a spell."""
    wet_hours = classify_wet_hours(readings).filter("is_wet")
    intervals = wet_hours.withColumn("hour_end", col("hour_start") + lit(HOUR))
    partial_sessions = build_partial_sessions(
        intervals,
        [],
        ("hour_start", "hour_end"),
        timedelta(0),
        F.max("peak").alias("peak"),
    )
    spells = partial_sessions.groupBy("session_no").agg(
        F.min("piece_start").alias("spell_start"),
        F.max("piece_end").alias("spell_end"),
        count("*").alias("wet_hours"),
        F.max("peak").alias("peak_precipitation"),
    )
    return spells.drop("session_no")


def outages(readings: DataFrame, longer_than: timedelta = MAX_READING_GAP) -> DataFrame:
    """Find gaps exceeding `longer_than` between consecutive readings with a non-null temperature.

    Such a gap cannot fit inside a time bucket of width `longer_than`, so only the first and last
    timestamps of each bucket are compared.
    """
    reading_time = col("date_insertion")
    buckets = (
        readings.filter(col("temperature").isNotNull())
        .groupBy(time_bucket(reading_time, max(longer_than, MICROSECOND)).alias("slot"))
        .agg(F.min(reading_time).alias("first"), F.max(reading_time).alias("last"))
    )
    lagged = with_previous_end(buckets, [], ("first", "last"), "slot", width=DAY)
    gap_start = col("previous_end")
    gap_end = col("first")
    return lagged.filter(gap_end > gap_start + lit(longer_than)).select(
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        seconds_between(gap_start, gap_end).cast("double").alias("gap_seconds"),
    )


def outages_with_trips(
    readings: DataFrame, trips: DataFrame, longer_than: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Return each feed outage with the number of trips picked up strictly within it."""
    gaps = checkpoint_rows(outages(readings, longer_than))
    trips_in_gaps = overlap_join(
        trips.select("trip_id", PICKUP),
        gaps,
        (PICKUP, PICKUP),
        ("gap_start", "gap_end"),
    )
    counts = trips_in_gaps.groupBy("gap_start").agg(
        count_distinct("trip_id").alias("trips")
    )
    return gaps.join(counts, "gap_start", "left").fillna(0, ["trips"])


def hourly_weather_series(
    spark: SparkSession, data_dir: str, max_stale_hours: int = MAX_STALE_HOURS
) -> DataFrame:
    """Resample irregular readings into a forward-filled hourly series that is robust to outliers.

    Returns one row per hour that has readings or is at most `max_stale_hours` after one that does.
    Use it for charts and models that need regular intervals.
    """
    return hourly_series(
        read_input(spark, data_dir, "weather_history"), max_stale_hours
    )


def weather_feed_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = MAX_READING_GAP
) -> DataFrame:
    """Find weather feed outages and count the trips that started during each.

    Returns one row per gap exceeding `longer_than`. Weather data is least reliable for these trips.
    """
    readings, trips = read_inputs(spark, data_dir, "weather_history", "taxi_trips")
    return outages_with_trips(readings, trips, longer_than)
