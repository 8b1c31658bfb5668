"""Jobs on a handful of rows, made up for the test, against results worked out by hand."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from hailstone.jobs import JOBS
from hailstone.schemas import DROPOFF, PICKUP
from tests.awkward_tables import write_tables
from tests.compare import assert_rows_equal

DAY = date(2023, 3, 6)
ZONES = [{"zone_id": 1, "zone_name": "Quay", "borough": "North"}]


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after the start of DAY."""
    return datetime(2023, 3, 6) + timedelta(hours=hours)


def trip(trip_id: int, hour: float = 8, minutes: float = 15, **other) -> dict:
    times = {
        PICKUP: at(hour),
        DROPOFF: at(hour + minutes / 60),
        "received_at": at(hour + 1),
    }
    route = {"pickup_location_id": 1, "dropoff_location_id": 1, "trip_distance": 3.0}
    payment = {
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
    }
    base_fields = {"trip_id": trip_id, "source_file": "a", "passenger_count": 1}
    return base_fields | times | route | payment | other


def correction(
    correction_id: int, trip_id: int, hour: float, kind: str = "upsert", **other
):
    metadata = {
        "correction_id": correction_id,
        "issued_at": at(hour),
        "change_kind": kind,
    }
    return (
        trip(trip_id, **other) if kind == "upsert" else {"trip_id": trip_id}
    ) | metadata


def reading(
    reading_id: int,
    hour: float,
    temperature: float | None,
    description: str | None = None,
) -> dict:
    values = {"temperature": temperature, "description_temps": description}
    return {"id": reading_id, "date_insertion": at(hour)} | values


def response(fetch_id: int, hour: float, observed_hour: float = 0, **other) -> dict:
    body = {
        "weather": [{"description": "clear"}],
        "main": {"temp": 7.0, "feels_like": 1, "humidity": 50, "pressure": 1000},
        "wind": {"speed": 1, "deg": 90},
        "clouds": {"all": 0},
        "sys": {"sunrise": 0, "sunset": 0},
        "dt": int(at(observed_hour + 5).replace(tzinfo=UTC).timestamp()),
    }
    http_fields = {"status_code": 200, "body": json.dumps(body)}
    return {"fetch_id": fetch_id, "fetched_at": at(hour)} | http_fields | other


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job: str, **tables):
        return JOBS[job](spark, write_tables(tmp_path, {"zones": ZONES} | tables))

    return run_job


def test_trip_version_history(run):
    changes = [correction(1, 1, 10, total_amount=20.0), correction(2, 1, 11, "delete")]
    versions = run(
        "trip_version_history", taxi_trips=[trip(1), trip(2)], trip_corrections=changes
    )
    assert_rows_equal(
        versions.select(
            "trip_id", "correction_id", "valid_from", "valid_to", "total_amount"
        ),
        [
            (1, None, at(9), at(10), 12.0),
            (1, 1, at(10), at(11), 20.0),
            (2, None, at(9), None, 12.0),
        ],
    )


def test_trip_distance_repair(run):
    trips = [
        trip(n, trip_distance=km) for n, km in enumerate([1.0, 6.0, 9.0, 0.0, 900.0])
    ]
    trips.append(trip(9, trip_distance=None, dropoff_location_id=2))
    assert_rows_equal(
        run("trip_distance_repair", taxi_trips=trips),
        [
            (3, 1, 1, 0.0, 6.0, ">5 km"),
            (4, 1, 1, 900.0, 6.0, ">5 km"),
            (9, 1, 2, None, None, None),
        ],
    )


def test_bucketed_and_partitioned_trips_are_deduplicated(run):
    trips = [trip(1), trip(1), trip(2, hour=30)]
    assert_rows_equal(
        run("trips_bucket_by_id", taxi_trips=trips).select("trip_id"), [(1,), (2,)]
    )
    partitioned = run("trips_partition_by_date", taxi_trips=trips).select(
        "trip_id", "pickup_date"
    )
    assert_rows_equal(partitioned, [(1, DAY), (2, date(2023, 3, 7))])


def test_weather_history_clean(run):
    duplicates = [reading(1, 8, 5.9, "Pluie "), reading(2, 9, 5.9, "pluie")]
    duplicates.append(reading(3, 9, 279.05, "PLUIE"))
    others = [
        reading(4, 32, 5.9, "pluie"),
        reading(5, 10, None),
        reading(6, 10, None, " "),
    ]
    cleaned = run("weather_history_clean", weather_history=duplicates + others)
    assert_rows_equal(
        cleaned.select("id", "description_temps", "temperature", "copies"),
        [(1, "pluie", 5.9, 3), (4, "pluie", 5.9, 1)],
    )


def test_weather_feeds_merge(run):
    history = [reading(1, 8, 279.05), reading(2, 9, 3.0), reading(3, 9.5, 278.15)]
    responses = [response(1, 9.5, observed_hour=9.25), response(2, 12, observed_hour=2)]
    assert_rows_equal(
        run(
            "weather_feeds_merge", weather_history=history, weather_responses=responses
        ),
        [
            (at(2), "weather_responses", 1, 7.0, 1, 0.0),
            (at(8), "weather_history", 1, 5.9, 1, 0.0),
            (at(9), "weather_history", 2, 4.0, 2, 3.0),
        ],
    )


def test_stopped_feed_is_flagged_missing_through_latest_date_of_any_feed(
    spark, run, tmp_path
):
    readings = [reading(n, 24 * n, 1.0) for n in range(3)]
    alerts = run("feed_volume_alerts", taxi_trips=[trip(1)], weather_history=readings)
    trip_alerts = alerts.filter("feed = 'taxi_trips'").orderBy("arrival_date")
    assert [row.status for row in trip_alerts.collect()] == ["ok", "missing", "missing"]
    later_alerts = JOBS["feed_volume_alerts"](
        spark, str(tmp_path), as_of=date(2023, 3, 9)
    )
    assert (
        later_alerts.filter(
            "arrival_date = '2023-03-09' AND status = 'missing'"
        ).count()
        == 2
    )


def test_drift_is_detected_for_file_in_metres(run):
    trips = [
        trip(1),
        trip(2, source_file="b"),
        trip(3, source_file="c", trip_distance=3000.0),
    ]
    drifted = run("trip_file_drift", taxi_trips=trips).filter("shifted_share > 0")
    assert_rows_equal(
        drifted.select("source_file", "column_name", "shifted_share", "surplus_class"),
        [
            ("a", "trip_distance", 0.5, 2.0),
            ("b", "trip_distance", 0.5, 2.0),
            ("c", "trip_distance", 1.0, 2048.0),
        ],
    )


def test_trip_arrival_lag(run):
    trips = [
        trip(n, received_at=at(8.25 + lag)) for n, lag in enumerate([-0.5, 0.25, 1, 3])
    ]
    assert_rows_equal(
        run("trip_arrival_lag", taxi_trips=trips), [(DAY, 4, 1, 1, 900, 10_800, 10_800)]
    )


def test_weather_fetch_health(run):
    valid = [response(1, 8, 7.5), response(2, 8.25, 7.5), response(3, 9, 2)]
    invalid = [response(4, 10, status_code=500), response(5, 11, body="<html>")]
    health = run("weather_fetch_health", weather_responses=valid + invalid)
    assert_rows_equal(health, [(DAY, 5, 1, 1, 3, 1, 2)])


def test_weather_files_resent(run):
    contents = {"b": "{}", "a": "{}", "c": "{} ", "d": "", "e": ""}
    files = [
        {"file_path": path, "landed_at": at(hour), "content": content}
        for hour, (path, content) in enumerate(contents.items())
    ]
    assert_rows_equal(
        run("weather_files_resent", weather_files=files), [("a", at(1), "b", at(0))]
    )


def test_trip_correction_audit(run):
    changes = [correction(1, 1, 10, "delete"), correction(2, 1, 11, total_amount=12.5)]
    changes += [
        correction(3, 2, 10),
        correction(4, 3, 10, "delete"),
        correction(5, 9, 10),
    ]
    trips = [trip(1), trip(2), trip(3)]
    assert_rows_equal(
        run("trip_correction_audit", taxi_trips=trips, trip_corrections=changes).drop(
            "issued_at"
        ),
        [
            (1, 2, "changed", "total_amount", 50),
            (2, 3, "unchanged", None, 0),
            (3, 4, "removed", None, -1200),
            (9, 5, "added", None, 1200),
        ],
    )


def test_daily_revenue_bridge(run):
    trips = [trip(1), trip(1), trip(2, payment_type=3), trip(3, total_amount=-5.0)]
    changes = [correction(1, 1, 10, total_amount=13.0)]
    bridge = run("daily_revenue_bridge", taxi_trips=trips, trip_corrections=changes)
    assert_rows_equal(bridge, [(DAY, 2400, -500, 100, -1200, 800)])


def test_customer_overlapping_rides(run):
    trips = [trip(1, 8, 30), trip(2, 8.25, 30), trip(3, 8.75, 15)]
    trip_customers = (1, 7), (2, 7), (3, 7), (1, 8), (3, 8)
    bills = [
        {"trip_id": trip_id, "customer_id": customer}
        for trip_id, customer in trip_customers
    ]
    overlaps = run("customer_overlapping_rides", taxi_trips=trips, customer_data=bills)
    assert_rows_equal(overlaps, [(7, 3, 1, 900, at(8.25))])


def test_orphan_bills_are_matched_to_likely_trips(run):
    bill = {"customer_id": 7, "passenger_count": 1, "billed_at": at(8.3)}
    bills = [
        bill | {"trip_id": n, "total_spent": spent}
        for n, spent in ((90, 12.0), (91, 1.0))
    ]
    trips = [trip(1), trip(2, hour=14), trip(3, passenger_count=2)]
    matches = run("stray_bill_matches", taxi_trips=trips, customer_data=bills)
    assert_rows_equal(
        matches.select("trip_id", "likely_trip_id"), [(90, 1), (91, None)]
    )


def test_constant_demand_is_forecast_exactly_despite_outlier_date(run):
    trips = [trip(n, hour=8 + 168 * (n // 2 - 30)) for n in range(80)] + [
        trip(99, hour=-200_000)
    ]
    backtest = run("zone_demand_backtest", taxi_trips=trips).drop("week_start")
    assert_rows_equal(backtest, [("North", 2, 2.0, 0.0, 0.0)] * 4)


def test_forecast_uses_full_trip_history(run):
    forecast = run("zone_demand_forecast", taxi_trips=[trip(1, hour=8 - 168 * 13)])
    nonzero = forecast.filter("forecast_trips > 0").select(
        "hour_start", "forecast_trips"
    )
    assert_rows_equal(nonzero, [(datetime(2023, 4, 24, 8), 0.9**19)])


def test_route_pooling_potential(run):
    departures = [(0, 1), (600, 3), (600, 2), (1200, 2), (1800.000001, 1), (0, 4)]
    trips = [
        trip(
            n,
            passenger_count=passengers,
            **{PICKUP: at(23.9) + timedelta(seconds=offset)},
        )
        for n, (offset, passengers) in enumerate(departures)
    ]
    trips += [
        trips[0],
        trip(8, 23.9, fare_amount=0.0),
        trip(9, 23.9, dropoff_location_id=2),
    ]
    routes = run("route_pooling_potential", taxi_trips=trips)
    assert_rows_equal(routes, [(1, 1, 6, 4, 3, 4 / 6), (1, 2, 1, 0, 0, 0.0)])
