"""Tests for model builds and the daily pipeline, including retries."""

from datetime import date, datetime

import pytest

from hailstone.ingest.fact import fact_table
from hailstone.plain_sql import load_sql
from hailstone.plans import daily
from tests.awkward_tables import append_table_file
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows


def get_attempt_outcomes(store, stage: str) -> list[bool]:
    entries = (
        store.journal.entries()
        .filter(f"stage = '{stage}'")
        .orderBy("run_no", "attempt")
    )
    return [entry.succeeded for entry in entries.collect()]


def test_catch_up_ingests_each_record_exactly_once(
    spark, awkward, awkward_dir, tmp_path, break_writes
):
    store = daily.Store(spark, str(tmp_path))
    daily.catch_up(store, awkward_dir, cutoff=date(2023, 3, 12))
    break_writes("weather_quarantine")
    break_writes("fact_taxi_trips")
    daily.catch_up(store, awkward_dir)
    daily.catch_up(store, awkward_dir)

    arrivals = {trip["trip_id"]: trip["received_at"] for trip in awkward["taxi_trips"]}
    pre_cutoff = sum(time < datetime(2023, 3, 12) for time in arrivals.values())
    runs = daily.describe_runs(store.journal)
    assert_rows_equal(
        runs.select("run_no", "attempts", "trips_added", "total_trips"),
        [
            (1, 1, pre_cutoff, pre_cutoff),
            (2, 2, len(arrivals) - pre_cutoff, len(arrivals)),
            (3, 1, 0, len(arrivals)),
        ],
    )
    accepted = fetch_sql_rows(load_sql("ingest/accepted_readings"), awkward_dir)
    assert_rows_equal(store.weather.read().drop("id", "date_insertion"), accepted)
    assert_matches_sql(store.fact.read(), load_sql("ingest/fact_trips"), awkward_dir)
    assert_matches_sql(
        store.quarantine.read(), load_sql("ingest/rejected_responses"), awkward_dir
    )
    totals = runs.groupBy().sum("readings_added", "responses_rejected")
    assert_rows_equal(
        totals, [(len(accepted), len(awkward["weather_responses"]) - len(accepted))]
    )


def test_catch_up_ingests_late_file_and_tied_timestamp_exactly_once(spark, tmp_path):
    end_of_march = datetime(2023, 3, 31)
    data_dir = tmp_path / "data"
    store = daily.Store(spark, f"{tmp_path}/store")
    append_table_file(data_dir, "zones", [])
    for arrivals in (
        {1: end_of_march},
        {1: end_of_march, 2: end_of_march, 3: datetime(2023, 2, 1)},
    ):
        rows = [
            {
                "trip_id": record_id,
                "received_at": time,
                "fetch_id": record_id,
                "fetched_at": time,
            }
            for record_id, time in arrivals.items()
        ]
        for table in ("taxi_trips", "weather_responses"):
            append_table_file(data_dir, table, rows)
        daily.catch_up(store, data_dir)
    runs = daily.describe_runs(store.journal)
    metrics = runs.select("run_no", "trips_added", "responses_rejected", "total_trips")
    assert_rows_equal(metrics, [(1, 1, 1, 1), (2, 2, 2, 3)])


def test_downstream_stages_are_skipped_if_landing_fails(
    spark, awkward_dir, tmp_path, break_writes
):
    break_writes("taxi_trips", times=2)
    with pytest.raises(OSError, match="made up for the test"):
        daily.daily_run(spark, awkward_dir, tmp_path)
    entries = (
        daily.Store(spark, str(tmp_path)).journal.entries().select("stage", "succeeded")
    )
    assert_rows_equal(
        entries, [("land_trips", False), ("land_trips", False), ("land_weather", True)]
    )
