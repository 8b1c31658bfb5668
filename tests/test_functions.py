"""Boundary-value tests for column expressions."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailstone.functions import clock, numbers, trips
from hailstone.functions.text import normalize_label
from hailstone.schemas import DROPOFF, PICKUP


@pytest.fixture
def check(frame):
    """Return a helper that checks an expression against (input..., expected) tuples."""

    def assert_cases(expression, schema, cases):
        rows = (
            frame([case[:-1] for case in cases], schema)
            .select("*", expression)
            .collect()
        )
        assert [row[-1] for row in rows] == [case[-1] for case in cases]

    return assert_cases


def test_distance_category_upper_bounds_are_inclusive(check):
    cases = [
        (-1, "0-2 km"),
        (2, "0-2 km"),
        (2.0001, "2-5 km"),
        (5, "2-5 km"),
        (5.01, ">5 km"),
    ]
    cases += [(math.nan, ">5 km"), (None, None)]
    check(trips.distance_category(), "trip_distance double", cases)


def test_unmapped_payment_codes_default_to_unknown(check):
    cases = [(1, "Credit Card"), (2, "Cash"), (3, "No Charge"), (4, "Disputed")]
    cases += [(code, "Unknown") for code in (0, 5, 2**32 + 1, None)]
    check(trips.payment_label(), "payment_type bigint", cases)


def test_tip_ratio_is_unscaled_and_null_for_zero_fare(check):
    cases = [
        (1.5, 10, 0.15),
        (1, -10, -0.1),
        (1, 0, None),
        (1, -0.0, None),
        (None, 10, None),
    ]
    check(trips.tip_ratio(), "tip_amount double, fare_amount double", cases)


def test_trip_duration_truncates_timestamps_to_seconds_and_ignores_dst(check):
    start = datetime(2023, 1, 1)
    cases = [
        (start + timedelta(seconds=0.9), start + timedelta(seconds=1.1), 1),
        (start, start - timedelta(seconds=0.5), -1),
        (datetime(2023, 3, 12, 1, 30), datetime(2023, 3, 12, 3, 30), 7200),
        (datetime(1969, 12, 31, 23, 59, 59, 500_000), datetime(1970, 1, 1), 1),
        (None, start, None),
    ]
    check(
        trips.trip_duration(), f"{PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz", cases
    )


def test_hour_start_preserves_hour_in_dst_gap(check):
    cases = [
        (datetime(2023, 3, 12, 2, 30), datetime(2023, 3, 12, 2)),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(1969, 12, 31, 23)),
    ]
    check(clock.hour_start(col("value")), "value timestamp_ntz", cases)


def test_second_of_day_requires_strict_time_format(check):
    invalid = (
        "9:05:00",
        "24:00:00",
        "11:42",
        "07:00:60",
        "07:00:00\n",
        "٠٧:٠٠:٠٠",
        "",
        None,
    )
    cases = [("00:00:00", 0), ("23:59:59", 86_399), *((text, None) for text in invalid)]
    check(clock.second_of_day(col("value")), "value string", cases)


def test_epoch_seconds_convert_to_utc_time_of_day(check):
    cases = [(1678604461, "07:01:01"), (-1, "23:59:59"), (None, None)]
    check(clock.utc_time_of_day(col("value")), "value bigint", cases)


def test_round_hundredths_rounds_half_to_even_after_scaling(check):
    cases = [(2.675, 2.68), (2.665, 2.66), (1.005, 1.0), (-2.665, -2.66), (7.125, 7.12)]
    check(numbers.round_hundredths(col("value")), "value double", cases)


def test_to_cents_rounds_half_away_from_zero(check):
    cases = [(0.125, 13), (-0.125, -13), (19.99, 1999), (math.inf, None), (1e30, None)]
    check(numbers.to_cents(col("value")), "value double", cases)


def test_to_cents_matches_builtin_round_near_midpoints_and_limits(frame):
    midpoints = [n / 200 for n in range(-999, 1000, 2)]
    amounts = [
        math.nextafter(mid, target) for mid in midpoints for target in (-9, mid, 9)
    ]
    amounts += [0.0, -0.0, 4.5e13, 9.2e16, -9.2e16, 9.3e16, math.nan, None]
    reference = F.round(col("value") * 100).try_cast("long")
    df = frame(zip(amounts), "value double").select(
        numbers.to_cents(col("value")), reference
    )
    assert [row for row in df.collect() if row[0] != row[1]] == []


def test_microseconds_are_exact_before_and_after_epoch(check):
    times = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 58, 59, 999_999),
        datetime(1970, 1, 1, 0, 0, 0, 1),
        datetime(2023, 3, 12, 2, 30, 59, 999_999),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    cases = [(time, (time - clock.EPOCH) // clock.MICROSECOND) for time in times] + [
        (None, None)
    ]
    iso_cases = [(time and time.isoformat(), micros) for time, micros in cases]
    check(
        clock.microseconds(col("time").cast("timestamp_ntz")), "time string", iso_cases
    )


def test_labels_are_lowercased_trimmed_and_unicode_normalized(check):
    check(
        normalize_label(col("value")),
        "value string",
        [(" Voilé ", "voilé"), (None, None)],
    )
