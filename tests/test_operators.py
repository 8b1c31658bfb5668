"""Test the generic operators against brute force, using low thresholds to cover every code path."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from hailstone.operators import joins
from hailstone.operators.quantiles import count_values, median, most_frequent, quantile
from hailstone.operators.running import with_running_totals, with_sequential_ids
from hailstone.operators.temporal import (
    as_of_join,
    count_recent,
    overlap_join,
    build_partial_sessions,
    with_previous_end,
)
from tests.compare import assert_rows_equal

START = datetime(2023, 3, 12, 1)


def minutes(number):
    return None if number is None else START + timedelta(minutes=number)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    all_columns_hash = F.max(xxhash64(*df.columns))
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), all_columns_hash).collect()
    )
    sizes = [size for _, size, _ in partition_stats]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot", [["1"], ["1", "9", None], [None]])
def test_hot_keys_do_not_change_join_result(frame, how, hot):
    fact_df = frame(enumerate([1, 1, 1, 2, 3, 9, None, None]), "row int, key bigint")
    dim_df = frame(
        [(1, "a"), (2, "b"), (4, "c"), (None, "d")], "key bigint, name string"
    )
    assert_rows_equal(
        joins.join_many_to_one(fact_df, dim_df, "key", how, hot),
        fact_df.join(dim_df, "key", how),
    )


def test_hot_timestamp_key_in_dst_gap_is_detected_and_joined(frame):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 0, 1)
    df = frame([(dst_gap_time,)] * 5 + [(START,)], "time timestamp_ntz")
    hot_keys = joins.hot_keys(df, "time", min_rows=3)
    assert hot_keys == ["2023-03-12 02:30:00.000001"]
    assert joins.join_many_to_one(df, df.distinct(), "time", hot=hot_keys).count() == 6


@pytest.mark.parametrize("hot_value", [7, None])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, hot_value):
    key = when(col("id") % 3 == 0, lit(hot_value)).otherwise(col("id")).alias("key")
    fact_df = spark.range(300_000, numPartitions=8).select(key)
    dim_df = fact_df.groupBy("key").agg(count("*").alias("rows"))
    assert max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(joins.join_many_to_one(fact_df, dim_df, "key", "left"))
        < 0.15
    )


@pytest.mark.parametrize("size", [1_500_000, 4_000_000])
def test_partition_size_stays_bounded_as_input_grows(spark, with_settings, size):
    with_settings({"spark.sql.shuffle.partitions": "2"})
    partitioned_df = joins.partition_unless_skewed(spark.range(size), "id", hot=[])
    assert max_partition_fraction(partitioned_df) * size < 510_000


def test_broadcasts_only_within_row_limit(spark, as_if_large, capsys):
    def get_plan(max_rows: int) -> str:
        spark.range(99).join(
            joins.broadcast_if_small(spark.range(10), max_rows), "id"
        ).explain()
        return capsys.readouterr().out

    assert "Broadcast" in get_plan(max_rows=10)
    assert "Broadcast" not in get_plan(max_rows=9)


@pytest.mark.parametrize(("limit", "kept"), [(1, [2, 3, 4, None]), (100, [2, 4])])
def test_prune_for_join_filters_by_batch_range_or_keys(
    frame, as_if_large, capsys, limit, kept
):
    stored_df = frame(zip([1, 2, 3, 4, 5, None]), "key int")
    batch_df = frame(zip([2, 4, 4]), "key int")
    pruned_df = joins.prune_for_join(stored_df, batch_df, "key", limit)
    pruned_df.explain()
    plan = capsys.readouterr().out
    assert ("BroadcastHashJoin" in plan, "hashpartitioning" in plan) == (
        limit == 100,
        False,
    )
    assert_rows_equal(pruned_df, zip(kept))


@pytest.mark.parametrize("keys", [["key"], ["name", "key"]])
def test_find_missing_rows_keeps_duplicate_keys_and_is_null_safe(
    frame, as_if_large, keys
):
    incoming_df = frame(
        [(1, "a"), (2, "b"), (2, "c"), (None, "d")], "key int, name string"
    )
    stored_df = frame(
        [(1, "a"), (1, "a"), (3, "b"), (None, "d")], "key int, name string"
    )
    assert_rows_equal(
        joins.find_missing_rows(incoming_df, stored_df, keys), [(2, "b"), (2, "c")]
    )


def test_salted_low_cardinality_join_matches_plain_join(frame):
    large_df = frame([(n, n % 3 or None) for n in range(60)], "id int, key int")
    small_df = frame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key int, name string"
    )
    salted_df = joins.join_low_cardinality(
        large_df, small_df, "key", spread_by="id", max_broadcast_rows=0
    )
    assert_rows_equal(salted_df, large_df.join(small_df, "key"))


@pytest.mark.parametrize("max_window_rows", [1000, 20])
def test_running_totals(frame, max_window_rows):
    rng = random.Random(1)
    group_sizes = {"big": 200, None: 60, "small": 5}
    positions_by_key = {
        key: sorted(rng.sample(range(-300, 300), size))
        for key, size in group_sizes.items()
    }
    positions_by_key["big"] = [-math.inf, *positions_by_key["big"], math.inf]
    expected = []
    for key, positions in positions_by_key.items():
        amounts = [rng.randint(-5, 9) for _ in positions]
        sums = list(accumulate(amounts))
        expected += [
            (key, *row, sums[-1]) for row in zip(map(float, positions), amounts, sums)
        ]
    df = frame(
        [row[:3] for row in expected], "key string, position double, amount bigint"
    )
    assert_rows_equal(
        with_running_totals(df, ["key"], "position", ["amount"], max_window_rows),
        expected,
    )


@pytest.mark.parametrize("max_window_rows", [1000, 20])
@pytest.mark.parametrize("reach", [0, 7, 10**15])
def test_moving_totals(frame, max_window_rows, reach):
    rng = random.Random(1)
    expected = []
    for key, size in {"big": 200, None: 60, "small": 5}.items():
        amounts = {
            pos: rng.randint(-5, 9) for pos in rng.sample(range(-300, 300), size)
        }
        for pos, amount in amounts.items():
            window_sum = sum(
                v for other_pos, v in amounts.items() if abs(other_pos - pos) <= reach
            )
            expected.append((key, pos, amount, window_sum, sum(amounts.values())))
    df = frame(
        [row[:3] for row in expected], "key string, position bigint, amount bigint"
    )
    totals_df = with_running_totals(
        df, ["key"], "position", ["amount"], max_window_rows, reach
    )
    assert_rows_equal(totals_df, expected)


@pytest.mark.parametrize("reach", [None, 50_000])
def test_running_totals_split_skewed_group(spark, as_if_large, reach):
    key = when(col("id") % 2 == 0, -1).otherwise(col("id")).alias("key")
    df = spark.range(20_000).select("id", key, lit(1).alias("n"))
    totals_df = with_running_totals(
        df, ["key"], "id", ["n"], max_window_rows=200, reach=reach
    )
    assert max_partition_fraction(totals_df) < 0.2


def test_quantiles_and_modes_from_value_counts(frame):
    groups = {1: [1, 2, 2, 10], 2: [3, 3, 4, 4, 9], 3: [5]}
    df = frame(
        [(key, v) for key, values in groups.items() for v in values],
        "key int, value int",
    )
    counts_df = count_values(df, "key", "value")
    grouped = with_running_totals(counts_df, ["key"], "value", ["n"]).groupBy("key")
    assert_rows_equal(
        grouped.agg(median("value"), quantile("value", 1, 4), quantile("value", 9, 10)),
        [(1, 2.0, 1, 10), (2, 4.0, 3, 9), (3, 5.0, 5, 5)],
    )
    assert_rows_equal(
        most_frequent(counts_df, ["key"], "value"), [(1, 2), (2, 3), (3, 5)]
    )


def test_sequential_ids_have_no_gaps_with_empty_partitions(spark):
    df = spark.range(100, numPartitions=10).filter("id < 15 or id between 50 and 72")
    ids = [row.number for row in with_sequential_ids(df, "number", 2**40).collect()]
    assert sorted(ids) == list(range(2**40, 2**40 + 38))


@pytest.mark.parametrize("tolerance", [0, 7, 180])
def test_as_of_join(frame, tolerance):
    rng = random.Random(tolerance)
    event_times = [rng.randrange(-20, 700) for _ in range(300)] + [None]
    readings = [(rng.randrange(400), reading_id) for reading_id in range(80)]
    expected = [(None, None, None)]
    for time in event_times[:-1]:
        candidates = [
            (ts, reading_id)
            for ts, reading_id in readings
            if 0 <= time - ts <= tolerance
        ]
        ts, reading_id = max(candidates, default=(None, None))
        expected.append((minutes(time), minutes(ts), reading_id))
    events_df = frame([(minutes(time),) for time in event_times], "time timestamp_ntz")
    readings_df = frame(
        [(minutes(ts), n) for ts, n in [*readings, (None, 99)]],
        "at timestamp_ntz, id int",
    )
    actual_df = as_of_join(
        events_df, readings_df, "time", "at", "id", timedelta(minutes=tolerance)
    )
    assert_rows_equal(actual_df, expected)


def test_overlap_join_returns_each_pair_once(frame):
    rng = random.Random(2)
    intervals = [
        (s, s + rng.choice([0, 1, 30, 500]))
        for s in rng.choices(range(0, 600, 10), k=60)
    ]
    periods = [
        (s, s + rng.choice([10, 60, 200])) for s in rng.choices(range(0, 600, 10), k=12)
    ]
    expected = [
        (a, b, c, d) for a, b in intervals for c, d in periods if a < d and b > c
    ]

    def to_timestamps(rows):
        return [tuple(map(minutes, row)) for row in rows]

    actual_df = overlap_join(
        frame(
            to_timestamps([*intervals, (None, 5)]), "a timestamp_ntz, b timestamp_ntz"
        ),
        frame(to_timestamps(periods), "c timestamp_ntz, d timestamp_ntz"),
        ("a", "b"),
        ("c", "d"),
        timedelta(hours=1),
    )
    assert_rows_equal(actual_df, to_timestamps(expected))


@pytest.mark.parametrize("pause", [0, 20])
def test_sessionization(frame, pause):
    rng = random.Random(pause)
    starts = [(rng.choice("ab"), rng.randrange(0, 3000, 5)) for _ in range(150)]
    intervals = sorted(
        (key, start, start + rng.choice([0, 5, 90])) for key, start in starts
    )
    sizes = Counter()
    latest_end = defaultdict(lambda: -math.inf)
    session_no = Counter()
    for key, start, end in intervals:
        session_no[key] += start > latest_end[key] + pause
        latest_end[key] = max(latest_end[key], end)
        sizes[key, session_no[key]] += 1

    df = frame(
        [(key, minutes(start), minutes(end)) for key, start, end in intervals],
        "key string, start timestamp_ntz, end timestamp_ntz",
    )
    interval_count = count("*").alias("n")
    partials_df = build_partial_sessions(
        df, ["key"], ("start", "end"), timedelta(minutes=pause), interval_count
    )
    assert_rows_equal(
        partials_df.groupBy("key", "session_no").sum("n"),
        [(*k, n) for k, n in sizes.items()],
    )


def test_previous_end_propagates_across_time_buckets(frame):
    rng = random.Random(3)
    starts = [rng.randrange(0, 900, 15) for _ in range(80)]
    intervals = [
        (rng.choice([1, 1, 2, None]), start, row_id, start + rng.choice([0, 10, 200]))
        for row_id, start in enumerate(starts)
    ]
    df = frame(
        [
            (key, minutes(start), row_id, minutes(end))
            for key, start, row_id, end in intervals
        ],
        "key int, start timestamp_ntz, id int, end timestamp_ntz",
    )

    def get_previous_end(key, *pos):
        ends = [
            end
            for k, *other_pos, end in intervals
            if k == key and tuple(other_pos) < pos
        ]
        return minutes(max(ends, default=None))

    actual_df = with_previous_end(df, ["key"], ("start", "end"), "id").select(
        "id", "previous_end"
    )
    assert_rows_equal(
        actual_df, [(row[2], get_previous_end(*row[:3])) for row in intervals]
    )


@pytest.mark.parametrize("within", [0, 15, 40])
def test_count_recent_uses_inclusive_window_bounds(frame, within):
    rng = random.Random(4)
    events = [
        (rng.choice([1, None]), rng.randrange(0, 600, 5), n - 9) for n in range(70)
    ]
    queries = [(key, ts) for key in (1, 2, None) for ts in range(0, 660, 5)]
    schema = "key int, time timestamp_ntz"
    actual_df = count_recent(
        frame([(key, minutes(ts)) for key, ts in [*queries, (1, None)]], schema),
        frame([(key, minutes(ts), n) for key, ts, n in events], f"{schema}, id int"),
        ["key"],
        timedelta(minutes=within),
    )
    expected = []
    for key, ts in queries:
        ids = [
            n
            for event_key, time, n in events
            if event_key == key and ts - within <= time <= ts
        ]
        expected.append((key, minutes(ts), len(ids), ids[0] if len(ids) == 1 else None))
    assert_rows_equal(actual_df, expected)
