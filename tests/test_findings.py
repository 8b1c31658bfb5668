"""Tests that reports detect injected anomalies and effects, and respect their options."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from hailstone.jobs import JOBS
from hailstone.quality.reconcile import match_orphan_bills
from hailstone.quality.volumes import daily_volumes
from hailstone.reports.rain_effects import rain_effects
from hailstone.schemas import DROPOFF, PICKUP, PRECIPITATION
from hailstone.sources.inputs import read_inputs
from tests.compare import assert_rows_equal


def test_bills_with_corrupted_id_are_matched_to_original_trip(spark, tiny_dir):
    trips, bills = read_inputs(spark, tiny_dir, "taxi_trips", "customer_data")
    # Corrupt every fifth ID by negating it, so the original stays recoverable.
    corrupted_id = when(col("trip_id") % 5 == 0, -col("trip_id")).otherwise(
        col("trip_id")
    )
    valid_bills = bills.join(trips, "trip_id", "semi")
    orphans = match_orphan_bills(
        trips, valid_bills.withColumn("trip_id", corrupted_id)
    ).collect()
    matches = [row for row in orphans if row.likely_trip_id is not None]
    correct_matches = [row for row in matches if row.likely_trip_id == -row.trip_id]
    assert len(correct_matches) > 0.8 * len(orphans)
    assert len(correct_matches) > 0.99 * len(matches)


def test_rain_effects_control_for_hour_of_day(frame):
    # Hour is a confounder: trips take twice as long at 08:00 as at 14:00 in any weather,
    # and most wet trips are at 08:00.
    wet_day = datetime(2023, 3, 6)
    dry_day = datetime(2023, 3, 7)
    pickups = [wet_day.replace(hour=hour) for hour in (8, 8, 8, 14)]
    pickups += [dry_day.replace(hour=hour) for hour in (8, 14, 14, 14)]
    trips = frame(
        [
            (
                trip_id,
                ts,
                ts + timedelta(minutes=20 if ts.hour == 8 else 10),
                1,
                3.0,
                1,
                10.0,
                2.0,
            )
            for trip_id, ts in enumerate(pickups)
        ],
        f"""trip_id int, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz, pickup_location_id int,
        trip_distance double, payment_type int, fare_amount double, tip_amount double""",
    )
    readings = frame(
        [(ts, float(ts < dry_day)) for ts in pickups],
        f"date_insertion timestamp_ntz, {PRECIPITATION} double",
    )
    effects = rain_effects(
        trips, readings, frame([(1, "North")], "zone_id int, borough string")
    )
    assert_rows_equal(effects, [("North", "2-5 km", 4, 4, 4, 1.4, 1.0, 1.0)])


def test_missing_low_and_high_volume_days_are_flagged(frame):
    rows_per_day = {1: 10, 2: 12, 3: 10, 4: 0, 5: 4, 6: 21, 7: 11}
    arrivals = [
        ("trips", date(2023, 3, day))
        for day, n in rows_per_day.items()
        for _ in range(n)
    ]
    volumes = daily_volumes(frame(arrivals, "feed string, arrival_date date")).orderBy(
        "arrival_date"
    )
    assert [
        row.status for row in volumes.collect()
    ] == "ok ok ok missing low high ok".split()


@pytest.mark.parametrize(
    ("job", "options", "figure", "expected"),
    [
        ("hourly_weather_series", {"max_stale_hours": 2}, "max(hours_stale)", 2),
        (
            "customer_journeys",
            {"max_stop": timedelta(days=36_500)},
            "max(journey_no)",
            1,
        ),
        (
            "weather_feed_gaps",
            {"longer_than": timedelta(days=1)},
            "min(gap_seconds) > 86400",
            True,
        ),
        (
            "trips_with_latest_weather",
            {"max_age": timedelta(0)},
            f"every(date_insertion = {PICKUP})",
            True,
        ),
        (
            "frequent_routes_approx",
            {"min_share": 0.1},
            "every(estimated_rows >= total_rows / 10)",
            True,
        ),
        (
            "stream_trip_billing_match",
            {"within": timedelta(0)},
            f"every(billed_at = {DROPOFF})",
            True,
        ),
        (
            "stream_zone_hourly_demand",
            {"late_after": timedelta(days=36_500)},
            "sum(late_trips)",
            0,
        ),
    ],
)
def test_job_respects_option(spark, awkward_dir, job, options, figure, expected):
    assert (
        JOBS[job](spark, awkward_dir, **options).selectExpr(figure).first()[0]
        == expected
    )
