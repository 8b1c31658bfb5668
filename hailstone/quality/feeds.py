"""Feed health metrics: late-arriving trips, failed weather fetches and duplicate files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    when,
)

from hailstone.functions.clock import CITY_UTC_OFFSET, HOUR, to_epoch_seconds
from hailstone.functions.numbers import sum_or_zero
from hailstone.ingest.weather_responses import flatten_responses, is_accepted
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import join_many_to_one
from hailstone.operators.quantiles import count_values, quantile
from hailstone.operators.running import with_running_totals
from hailstone.schemas import DROPOFF
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import materialize


def arrival_lags(trips: DataFrame, late_after: timedelta = HOUR) -> DataFrame:
    """Summarize the lag in seconds between dropoff and record arrival, per dropoff date.

    The 99th percentile indicates how long to wait before finalizing a day. `early_trips` counts
    records received before their dropoff time, which means that a meter's clock is wrong.
    """
    lag = col("lag")
    arrivals = deduplicate_trips(
        trips.filter(col(DROPOFF).isNotNull()),
        col(DROPOFF).cast("date").alias("dropoff_date"),
        (to_epoch_seconds(col("received_at")) - to_epoch_seconds(col(DROPOFF))).alias(
            "lag"
        ),
    )
    counts = count_values(arrivals, "dropoff_date", "lag")
    return (
        with_running_totals(counts, ["dropoff_date"], "lag", ["n"])
        .groupBy("dropoff_date")
        .agg(
            F.sum("n").alias("trips"),
            sum_or_zero(when(lag < 0, col("n"))).alias("early_trips"),
            sum_or_zero(when(lag > late_after.total_seconds(), col("n"))).alias(
                "late_trips"
            ),
            quantile("lag", 1, 2).alias("median_lag_seconds"),
            quantile("lag", 99, 100).alias("p99_lag_seconds"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def fetch_health(
    responses: DataFrame,
    stale_after: timedelta = HOUR,
    utc_offset: timedelta = CITY_UTC_OFFSET,
) -> DataFrame:
    """Count each date's fetches by outcome, and the distinct observations they returned.

    A usable response is `stale` if its observation was older than `stale_after` when fetched. Far
    fewer `observations` than usable responses means that collectors poll more often than needed.
    """
    observed_epoch = when(is_accepted(), col("observed_epoch"))
    age = to_epoch_seconds(col("fetched_at") - lit(utc_offset)) - observed_epoch.cast(
        "double"
    )
    is_http_error = col("reason") == "http_error"
    return (
        flatten_responses(responses)
        .groupBy(col("fetched_at").cast("date").alias("fetch_date"))
        .agg(
            count("*").alias("fetches"),
            count_if(is_http_error).alias("failed_calls"),
            count_if(~is_http_error).alias("bad_bodies"),
            count_if(is_accepted()).alias("usable"),
            count_if(age > stale_after.total_seconds()).alias("stale"),
            count_distinct(observed_epoch).alias("observations"),
        )
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, each with its first occurrence.

    The weather stream tracks files by name, so it ingests their readings again. Only digests are
    shuffled, not file contents. Blank files are harmless duplicates and are excluded.
    """
    non_blank = files.filter(col("content").rlike(r"[^ \t\r\n]"))
    file_digests = materialize(
        non_blank.select("file_path", "landed_at", sha2("content", 256).alias("digest"))
    )
    first_occurrences = (
        file_digests.groupBy("digest")
        .agg(
            F.min(struct("landed_at", "file_path")).alias("first"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
    )
    return (
        join_many_to_one(file_digests, first_occurrences, "digest")
        .filter(col("file_path") != col("first.file_path"))
        .select(
            "file_path",
            "landed_at",
            col("first.file_path").alias("first_path"),
            col("first.landed_at").alias("first_landed_at"),
        )
    )


def trip_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of each day's trip records, to decide when a day can be finalized.

    Returns one row per dropoff date, with the median, 99th percentile and maximum lag in seconds.
    """
    return arrival_lags(read_input(spark, data_dir, "taxi_trips"))


def weather_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's failed, invalid, stale and duplicate weather fetches.

    Returns one row per date. It distinguishes a service outage from a change in the response
    format, and shows whether polling less often would lose observations.
    """
    return fetch_health(read_input(spark, data_dir, "weather_responses"))


def weather_files_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed weather files that duplicate an earlier file under a new name.

    Returns one row per duplicate, with the original file. Its readings appear twice in the weather
    table.
    """
    return resent_files(read_input(spark, data_dir, "weather_files"))
