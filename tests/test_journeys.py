"""Tests for customer journey results and shuffle counts, with and without hot keys."""

import math
import re
from datetime import datetime, timedelta
from functools import partial

import pytest

from hailstone.operators.joins import hot_keys
from hailstone.reports import customers
from hailstone.schemas import DROPOFF, PICKUP
from tests.compare import assert_rows_equal

TRIPS_SCHEMA = (
    f"trip_id long, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, "
    "pickup_location_id long, dropoff_location_id long, fare_amount double"
)


def at(minutes):
    return datetime(2023, 3, 12, 1) + timedelta(minutes=minutes)


@pytest.mark.parametrize("hot_rows, by_customer, by_slot", [(100, 1, 0), (8, 2, 1)])
def test_only_hot_key_customers_are_shuffled_twice(
    frame, monkeypatch, capsys, as_if_large, hot_rows, by_customer, by_slot
):
    monkeypatch.setattr(customers, "hot_keys", partial(hot_keys, min_rows=hot_rows))
    trips = [
        (1, at(0), at(200), None, 11, 9.0),
        (2, at(0), at(10), 20, 21, 9.0),
        (3, at(260), at(270), 30, 31, 9.0),
        (4, at(331), at(331), 40, None, 9.0),
        (5, None, at(300), 50, 51, 9.0),
        (6, at(300), at(299), 60, 61, 9.0),
        (7, at(300), at(310), 70, 71, math.nan),
    ]
    bills = [
        *((trip_id, 1) for trip_id in range(1, 9)),
        (3, 1),
        (2, 2),
        (3, 2),
        (3, 2),
        (4, None),
    ]
    journeys_df = customers.journeys(
        frame(trips + trips[:3], TRIPS_SCHEMA),
        frame(bills, "trip_id long, customer_id long"),
    )

    journeys_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(r"hashpartitioning\(customer_id#\w+, \d", plan)) == by_customer
    )
    assert len(re.findall(r"hashpartitioning\(customer_id#\w+, \D", plan)) == by_slot
    expected = [
        (1, 1, at(0), at(270), 3, None, 31),
        (1, 2, at(331), at(331), 1, 40, None),
        (2, 1, at(0), at(10), 1, 20, 21),
        (2, 2, at(260), at(270), 1, 30, 31),
    ]
    assert_rows_equal(journeys_df, expected)
