"""Tests for ride pooling: counts against a brute-force pairwise reference, and partition sizing."""

import math
import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from hailstone.operators import joins
from hailstone.reports.pooling import pooling_potential, route_pooling_potential
from hailstone.schemas import PICKUP
from tests.compare import assert_rows_equal

TRIPS_SCHEMA = (
    "trip_id long, pickup_location_id long, dropoff_location_id long, "
    f"{PICKUP} timestamp_ntz, passenger_count int, fare_amount double"
)


@pytest.mark.parametrize("wait, seats", [(10, 4), (0, 6), (10, 1)])
def test_pooling_handles_invalid_and_duplicate_trips(frame, wait, seats):
    rng = random.Random(1)
    max_wait = timedelta(minutes=wait)
    pickups = [
        datetime(1970, 1, 1) + timedelta(minutes=minutes, microseconds=micros)
        for minutes in range(-60, 60, 10)
        for micros in (0, 1)
    ]
    passenger_counts = [1, 1, 2, 2, 3, 4, 9, 0, None]
    fares = [*[8.0] * 12, 0.0, math.nan, math.inf, None]
    column_choices = (
        [1, 1, 2, None],
        [1, 1, 1, None],
        [*pickups, None],
        passenger_counts,
        fares,
    )
    trips = [(trip_id, *map(rng.choice, column_choices)) for trip_id in range(300)]

    trips_by_route = defaultdict(list)
    for trip_id, origin, destination, pickup, passengers, fare in trips:
        if origin and destination and pickup and passengers and fare == 8:
            trips_by_route[origin, destination].append((trip_id, pickup, passengers))
    expected = []
    for route, valid_trips in trips_by_route.items():
        pairs = [
            (id_a, id_b)
            for (id_a, ts_a, passengers_a), (id_b, ts_b, passengers_b) in combinations(
                valid_trips, 2
            )
            if abs(ts_a - ts_b) <= max_wait and passengers_a + passengers_b <= seats
        ]
        num_poolable = len(set().union(*pairs))
        expected.append(
            (
                *route,
                len(valid_trips),
                num_poolable,
                len(pairs),
                num_poolable / len(valid_trips),
            )
        )
    assert_rows_equal(
        pooling_potential(frame(trips + trips[:90], TRIPS_SCHEMA), max_wait, seats),
        expected,
    )


def test_pooling_avoids_explode_and_scales_partition_count(
    spark, tiny_dir, monkeypatch, written_plans
):
    monkeypatch.setattr(joins, "_ROWS_PER_TASK", 100)
    route_pooling_potential(spark, tiny_dir).explain("formatted")
    plans = "".join(written_plans())
    assert "Generate" not in plans
    partition_counts = re.findall(
        r"hashpartitioning\((?:time|pickup_location_id)#[^)]*, (\d+)\)", plans
    )
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(partition_counts) == 2
        and min(map(int, partition_counts)) > default_partitions
    )
