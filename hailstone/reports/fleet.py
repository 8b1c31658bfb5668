"""Fleet occupancy and peak trip concurrency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from hailstone.functions.clock import DAY, HOUR, MICROSECOND, floor_div, microseconds
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.schemas import DROPOFF, PICKUP
from hailstone.sources.inputs import read_input

_DAY_MICROS = DAY // MICROSECOND
_HOUR_MICROS = HOUR // MICROSECOND
_SEGMENT_MICROS = _HOUR_MICROS // 60


def daily_peaks(trips: DataFrame) -> DataFrame:
    """Compute each day's peak trip concurrency, the time it was first reached, and occupied hours.

    Concurrency is a running sum of +1 at each pickup and -1 at each dropoff. A time segment is
    summarized by its net change and peak, and adjacent segments can be merged. Events are therefore
    rolled up in parallel into minutes and then days, so the only global sort has one row per
    calendar day.
    """
    minute_segments = _merge_segments(
        _concurrency_deltas(trips), ["day", "minute"], order="rise_at"
    )
    day_segments = _merge_segments(minute_segments, ["day"], order="minute")

    day_window = Window.orderBy("day")
    closing_count = F.sum("change").over(day_window)
    # Forward-fill trips still active at the end of a day until the next day with an event.
    last_covered = when(closing_count > 0, lead("day").over(day_window) - 1).otherwise(
        col("day")
    )
    filled_days = day_segments.withColumns(
        {"closing": closing_count, "last_covered": last_covered}
    ).select("*", explode(sequence("day", "last_covered")).alias("covered_day"))

    def zero_if_filled(col_name: str) -> Column:
        return when(col("covered_day") == col("day"), col(col_name)).otherwise(0)

    opening_count = col("closing") - zero_if_filled("change")
    trip_date = date_from_unix_date(col("covered_day").cast("int"))
    peak_micros = when(zero_if_filled("rise") > 0, col("rise_at")).otherwise(0)
    return filled_days.select(
        trip_date.alias("trip_date"),
        (opening_count + greatest(zero_if_filled("rise"), lit(0))).alias("peak_trips"),
        (trip_date.cast("timestamp_ntz") + lit(MICROSECOND) * peak_micros).alias(
            "peak_at"
        ),
        (opening_count * 24 + zero_if_filled("micros_added") / _HOUR_MICROS).alias(
            "occupied_hours"
        ),
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily peak number of concurrently occupied cabs, for fleet sizing.

    Returns one row per day with an active trip, containing the peak, the time it was first reached
    and the day's occupied hours.
    """
    return daily_peaks(read_input(spark, data_dir, "taxi_trips"))


def _concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Return the net concurrency change per timestamp, in the input schema of `_merge_segments`.

    A dropoff at midnight counts as the last event of the previous day, when the trip was active.
    """

    def build_event(time_col: str, delta: int) -> Column:
        day = floor_div(col(time_col) - (1 if delta < 0 else 0), _DAY_MICROS)
        offset = col(time_col) - day * _DAY_MICROS
        return struct(
            day.alias("day"), offset.alias("rise_at"), lit(delta).alias("change")
        )

    rides = deduplicate_trips(
        trips.filter(col(DROPOFF) > col(PICKUP)), PICKUP, DROPOFF
    ).select(
        microseconds(col(PICKUP)).alias("start"),
        microseconds(col(DROPOFF)).alias("end"),
    )
    events = rides.select(
        inline(array(build_event("start", 1), build_event("end", -1)))
    )
    deltas = events.groupBy("day", "rise_at").agg(F.sum("change").alias("change"))
    micros_to_midnight = (_DAY_MICROS - col("rise_at")).cast("double")
    return deltas.withColumns(
        {
            "minute": floor_div(col("rise_at"), _SEGMENT_MICROS),
            "rise": col("change"),
            "micros_added": col("change") * micros_to_midnight,
        }
    )


def _merge_segments(segments: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge each group's consecutive time segments into a single segment.

    `rise` is the peak concurrency relative to the segment start, and `rise_at` is when it was first
    reached, in microseconds since midnight. `micros_added` is the net occupied time that the
    segment's deltas contribute through the end of the day.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    relative_peak = col("rise") + coalesce(
        F.sum("change").over(preceding_window), lit(0)
    )
    group_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        segments.withColumn("rise", relative_peak)
        .withColumn("is_highest", col("rise") == F.max("rise").over(group_window))
        .groupBy(*keys)
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.min(when(col("is_highest"), col("rise_at"))).alias("rise_at"),
            F.sum("micros_added").alias("micros_added"),
        )
    )
