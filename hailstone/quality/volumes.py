"""Volume checks that compare each feed's daily row count with its rolling baseline.

A stalled collector or a file loaded twice passes row-level validation and can only be detected
from the change in volume.
"""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    percentile,
    sequence,
    when,
)

from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import checkpoint_rows

# Arrival timestamp column for each feed.
ARRIVAL_TIMES = {
    "taxi_trips": "received_at",
    "trip_corrections": "issued_at",
    "customer_data": "billed_at",
    "weather_responses": "fetched_at",
    "weather_files": "landed_at",
    "weather_history": "date_insertion",
}
BASELINE_DAYS = 14
ALERT_FACTOR = 2.0


def daily_volumes(
    arrivals: DataFrame, factor: float = ALERT_FACTOR, as_of: date | None = None
) -> DataFrame:
    """Return a daily row count and `status` per `feed`, from its first `arrival_date` to `as_of`.

    `as_of` defaults to the latest arrival across all feeds, so a stalled feed is still detected.
    `usual_rows` is the median of up to 14 preceding days, which is robust to a single outlier. A
    day is `missing` if it has no rows, `low` or `high` if it deviates by more than `factor`, and
    `ok` otherwise. Window functions run on pre-aggregated data, with one row per feed and day.
    """
    day = col("arrival_date")
    row_count = col("row_count")
    baseline = col("usual_rows")
    feed_window = Window.partitionBy("feed").orderBy(day)
    counts = arrivals.dropna().groupBy("feed", day).agg(count("*").alias("row_count"))
    counts = checkpoint_rows(counts)
    last_day = lit(as_of or counts.agg(F.max(day)).first()[0]).cast("date")
    # Fill date gaps with zero counts, up to the next arrival date or through the last day.
    gap_end = coalesce(date_sub(lead(day).over(feed_window), 1), last_day)
    filled_counts = (
        counts.filter(day <= last_day)
        .withColumn("empty_days", datediff(gap_end, day))
        .withColumn("days_on", explode(sequence(lit(0), "empty_days")))
        .select(
            "feed",
            date_add(day, "days_on").alias("arrival_date"),
            when(col("days_on") == 0, row_count).otherwise(0).alias("row_count"),
        )
    )
    status = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline, "low")
        .when(row_count > baseline * factor, "high")
        .otherwise("ok")
    )
    baseline_window = feed_window.rowsBetween(-BASELINE_DAYS, -1)
    volumes = filled_counts.withColumn(
        "usual_rows", percentile(row_count, 0.5).over(baseline_window)
    )
    return volumes.withColumn("status", status)


def feed_volume_alerts(
    spark: SparkSession,
    data_dir: str,
    factor: float = ALERT_FACTOR,
    arrival_times: Mapping[str, str] = ARRIVAL_TIMES,
    as_of: date | None = None,
) -> DataFrame:
    """Flag days on which a feed delivered no rows or an abnormally low or high volume.

    Returns one row per feed and day through `as_of`, which defaults to the latest arrival across
    all feeds. Pass today's date to also detect an outage that affects every feed.
    """
    feeds = (
        read_input(spark, data_dir, table).select(
            lit(table).alias("feed"), col(time_col).cast("date").alias("arrival_date")
        )
        for table, time_col in arrival_times.items()
    )
    return daily_volumes(reduce(DataFrame.union, feeds), factor, as_of)
