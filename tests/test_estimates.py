"""Approximate aggregations, checked against exact SQL results."""

from bisect import bisect_left, bisect_right

import pytest

from hailstone.plain_sql import expand_includes
from hailstone.reports import estimates
from hailstone.sources.inputs import read_inputs
from tests.compare import fetch_sql_rows

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir", "empty_dir"]

EXACT_METRICS_SQL = """
    SELECT source_file, count(*), count(DISTINCT trip_id), count(DISTINCT zone_name),
        count(DISTINCT pickup_location_id),
        count(DISTINCT pickup_location_id || '>' || dropoff_location_id)
    FROM taxi_trips LEFT JOIN zones ON zone_id = pickup_location_id
    GROUP BY ROLLUP (source_file)
"""
EXACT_CUSTOMERS_SQL = """
    WITH rides AS (
        SELECT pickup_location_id AS zone, date_trunc('month', tpep_pickup_datetime)::DATE AS month,
            customer_id
        FROM taxi_trips JOIN customer_data USING (trip_id)
        WHERE zone IS NOT NULL AND month IS NOT NULL AND customer_id IS NOT NULL
    )
    SELECT DISTINCT zone, month, count(DISTINCT customer_id) OVER (PARTITION BY zone, month),
        count(DISTINCT customer_id) OVER (PARTITION BY zone ORDER BY month)
    FROM rides
"""
SORTED_DURATIONS_SQL = expand_includes("""
    SELECT distance_category, pickup_hour, list(trip_duration ORDER BY trip_duration)
    FROM ${ingest/enriched_trips} WHERE trip_duration > 0 AND trip_distance IS NOT NULL GROUP BY ALL
""")


def assert_estimates_close(estimated, exact, key_columns: int) -> None:
    actual, expected = (
        {tuple(r[:key_columns]): r[key_columns:] for r in rows}
        for rows in (estimated, exact)
    )
    assert actual.keys() == expected.keys()
    for key, metrics in expected.items():
        assert actual[key] == pytest.approx(metrics, rel=0.05, abs=2), key
        assert [bool(value) for value in actual[key]] == [
            bool(value) for value in metrics
        ]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_distinct_trips_zones_and_routes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimated = estimates.trip_metrics_approx(spark, data_dir).collect()
    exact = fetch_sql_rows(EXACT_METRICS_SQL, data_dir)
    assert_estimates_close(estimated, exact, key_columns=1)
    assert {row[:2] for row in estimated} == {row[:2] for row in exact}


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_distinct_customers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimated = estimates.zone_distinct_customers_approx(spark, data_dir).collect()
    assert_estimates_close(
        estimated, fetch_sql_rows(EXACT_CUSTOMERS_SQL, data_dir), key_columns=2
    )


def test_sketches_update_incrementally_from_overlapping_batches(
    spark, sample_dir, tmp_path
):
    trips, bills = read_inputs(spark, sample_dir, "taxi_trips", "customer_data")
    sketches = estimates.customer_sketches_table(spark, tmp_path)
    for batch_filter in ("received_at < '2023-03-10'", "received_at >= '2023-02-20'"):
        estimates.update_customer_sketches(trips.filter(batch_filter), bills, sketches)
    estimated = estimates.estimated_customers(sketches.read()).collect()
    assert_estimates_close(
        estimated, fetch_sql_rows(EXACT_CUSTOMERS_SQL, sample_dir), key_columns=2
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_duration_quantiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = {
        (band, hour): durations
        for band, hour, durations in fetch_sql_rows(SORTED_DURATIONS_SQL, data_dir)
    }
    estimated = estimates.trip_duration_quantiles_approx(spark, data_dir).collect()
    assert len(estimated) == len(groups)
    for band, hour, row_count, *quantiles in estimated:
        durations = groups[band, hour]
        assert row_count == len(durations)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(durations, value) + 1, bisect_right(durations, value) + 1
            )
            assert (
                min(abs(rank - probability * row_count) for rank in ranks)
                <= 0.005 * row_count + 1
            )
