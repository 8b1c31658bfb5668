"""Temporal joins and sessionization, implemented as equi-joins and windows over time buckets."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    last,
    lit,
    sequence,
    struct,
    when,
)

from hailstone.functions.clock import DAY, HOUR, MICROSECOND, time_bucket
from hailstone.operators.joins import broadcast_if_small, join_null_safe

_MAX_SLOTS_PER_TOLERANCE = 12


def as_of_join(
    events: DataFrame,
    readings: DataFrame,
    event_time: str,
    reading_time: str,
    tie_breaker: str,
    tolerance: timedelta,
) -> DataFrame:
    """Left-join each event to the latest reading at or before its timestamp.

    Readings older than `tolerance` are ignored, and ties go to the greatest `tie_breaker`. Both
    sides may be large because the window is partitioned by time bucket. If many events share one
    timestamp, avoid skew by passing the distinct timestamps and joining the events back afterwards.
    """
    value_cols = [
        name for name in readings.columns if name not in (reading_time, tie_breaker)
    ]
    timestamp = col("_instant")
    reading = col("_reading")
    width = timedelta(
        seconds=max(60, tolerance.total_seconds() // _MAX_SLOTS_PER_TOLERANCE)
    )
    bucket = time_bucket(timestamp, width).alias("_slot")

    candidates = readings.filter(col(reading_time).isNotNull()).select(
        col(reading_time).alias("_instant"),
        struct(reading_time, tie_breaker, *value_cols).alias("_reading"),
    )
    candidates = (
        candidates.groupBy("_instant")
        .agg(F.max(reading).alias("_reading"))
        .select("*", bucket)
    )
    # Carry each bucket's last reading forward into every later bucket within the tolerance.
    max_offset = max(1, math.ceil(tolerance / width))
    carried_forward = (
        candidates.groupBy("_slot")
        .agg(F.max(timestamp).alias("_instant"), F.max(reading).alias("_reading"))
        .withColumn(
            "_slot", explode(sequence(col("_slot") + 1, col("_slot") + max_offset))
        )
    )
    lookups = events.withColumn("_instant", col(event_time)).select("*", bucket)

    timeline = candidates.unionByName(carried_forward).unionByName(
        lookups, allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy("_slot")
        .orderBy(timestamp, reading.isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = col("_latest")
    matched = when(latest[reading_time] >= timestamp - lit(tolerance), latest)
    return (
        timeline.withColumn(
            "_latest", last(reading, ignorenulls=True).over(running_window)
        )
        .filter(reading.isNull())
        .select(
            *events.columns, *(matched[name].alias(name) for name in readings.columns)
        )
    )


def overlap_join(
    intervals: DataFrame,
    periods: DataFrame,
    interval_cols: tuple[str, str],
    period_cols: tuple[str, str],
    width: timedelta = DAY,
) -> DataFrame:
    """Join each interval to every period that starts before it ends and ends after it starts.

    `interval_cols` and `period_cols` name the start and end columns. A zero-length interval matches
    the periods that strictly contain it. Only rows that share a time bucket are compared, so choose
    `width` such that each bucket overlaps few periods.
    """
    (start, end), (period_start, period_end) = map(col, interval_cols), map(
        col, period_cols
    )

    def explode_buckets(
        df: DataFrame, start_time: Column, end_time: Column
    ) -> DataFrame:
        buckets = sequence(time_bucket(start_time, width), time_bucket(end_time, width))
        return df.filter(start_time <= end_time).withColumn("_slot", explode(buckets))

    candidates = explode_buckets(intervals, start, end).join(
        broadcast_if_small(explode_buckets(periods, period_start, period_end)), "_slot"
    )
    is_first_shared_bucket = col("_slot") == time_bucket(
        greatest(start, period_start), width
    )
    return candidates.filter(
        (start < period_end) & (end > period_start) & is_first_shared_bucket
    ).drop("_slot")


def count_recent(
    lookups: DataFrame, events: DataFrame, keys: Sequence[str], lookback: timedelta
) -> DataFrame:
    """Count the events in the `lookback` window for each distinct `keys` and `time` in `lookups`.

    Events need a `time` and an integer `id`. Adds the count as `events`, and `sole_id` when exactly
    one event matches. Unlike a range join, this generates no row pairs: a running sum adds each
    event at its timestamp and subtracts it `lookback` later, and a running XOR tracks the ids.
    """
    time = col("time")
    width = max(lookback, MICROSECOND)
    bucket = time_bucket(time, width)
    add_order, lookup_order, expire_order = range(3)

    def build_delta(
        bucket_id: Column, timestamp: Column, order: int, sign: int
    ) -> Column:
        change = (col("n") * sign).alias("change")
        return struct(
            bucket_id.alias("slot"),
            timestamp.alias("time"),
            lit(order).alias("turn"),
            change,
        )

    lookup_buckets = lookups.select(
        *keys, explode(array(bucket - 1, bucket)).alias("slot")
    ).distinct()
    candidate_events = join_null_safe(
        events.withColumn("slot", bucket),
        broadcast_if_small(lookup_buckets),
        [*keys, "slot"],
        "semi",
    )
    event_counts = candidate_events.groupBy(*keys, time).agg(
        count("*").alias("n"), bit_xor("id").alias("ids")
    )
    # An event is counted for the rest of its own bucket, and in the next bucket until it expires.
    deltas = array(
        build_delta(bucket, time, add_order, 1),
        build_delta(bucket + 1, time, add_order, 1),
        build_delta(bucket + 1, time + lit(lookback), expire_order, -1),
    )
    lookup_times = lookups.select(
        *keys, time, bucket.alias("slot"), lit(lookup_order).alias("turn")
    )
    timeline = event_counts.select(*keys, "ids", inline(deltas)).unionByName(
        lookup_times.distinct(), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy(time, "turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_count = coalesce(F.sum("change").over(running_window), lit(0))
    return (
        timeline.filter(time.isNotNull())
        .withColumns(
            {"events": running_count, "ids": bit_xor("ids").over(running_window)}
        )
        .filter(col("turn") == lookup_order)
        .select(
            *keys, time, "events", when(col("events") == 1, col("ids")).alias("sole_id")
        )
    )


def build_partial_sessions(
    intervals: DataFrame,
    keys: Sequence[str],
    interval_cols: tuple[str, str],
    max_gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Sessionize intervals by key, starting a new session after a gap longer than `max_gap`.

    Intervals that start in the same bucket of width `max_gap` always share a session, so they are
    pre-aggregated into a partial session. The window then processes at most one row per key and
    bucket, so its size is bounded by the time range rather than the number of intervals.

    Returns the partial sessions: `keys`, `piece_start`, `piece_end`, `aggregates`, `previous_end`
    (the latest end of all earlier partial sessions), `opens_session` and a 1-based `session_no`.
    Intervals must not end before they start.
    """
    start, end = interval_cols
    bucket = time_bucket(col(start), max(max_gap, MICROSECOND)).alias("_slot")
    partial_sessions = intervals.groupBy(*keys, bucket).agg(
        F.min(start).alias("piece_start"), F.max(end).alias("piece_end"), *aggregates
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    exceeds_gap = col("piece_start") > col("previous_end") + lit(max_gap)
    return (
        partial_sessions.withColumn(
            "previous_end", F.max("piece_end").over(preceding_window)
        )
        .withColumn("opens_session", coalesce(exceeds_gap, lit(True)))
        .withColumn(
            "session_no", F.sum(col("opens_session").cast("long")).over(running_window)
        )
        .drop("_slot")
    )


def with_previous_end(
    intervals: DataFrame,
    keys: Sequence[str],
    interval_cols: tuple[str, str],
    tie_breaker: str,
    width: timedelta = HOUR / 4,
) -> DataFrame:
    """Add `previous_end`, the latest end time of all preceding intervals with the same key.

    Intervals are ordered by start time, then `tie_breaker`. To avoid a window over all rows of a
    key, each time bucket is its own partition, seeded with the latest end of the earlier buckets.
    """
    start, end = interval_cols
    bucketed = intervals.withColumn("_slot", time_bucket(col(start), width))
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_slot")
        .agg(F.max(end).alias(end))
        .withColumn(end, F.max(end).over(preceding_buckets))
    )
    preceding_intervals = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(asc_nulls_first(start), tie_breaker)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("previous_end", F.max(end).over(preceding_intervals))
        .filter(col(start).isNotNull())
        .drop("_slot")
    )
