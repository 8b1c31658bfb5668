"""Tests for the ML models: holdout accuracy, data leakage and edge-case inputs."""

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hailstone.learning import (
    anomalies,
    destinations,
    duration,
    forecast,
    lapse,
    segments,
    tips,
)
from hailstone.learning.common import TRAINING_END, with_probability
from hailstone.learning.registry import load_model
from hailstone.learning.tariffs import fare_tariff_fit, fit_tariffs
from hailstone.operators.dedupe import get_customer_trips
from hailstone.plain_sql import expand_includes
from hailstone.schemas import DROPOFF, PICKUP
from hailstone.sources.inputs import read_input
from hailstone.sources.tables import open_table
from tests.compare import assert_rows_equal, connect_duckdb, fetch_sql_rows

RIDES_SQL = (
    "${ingest/distinct_trips} WHERE duration BETWEEN 60 AND 10800 AND trip_distance > 0"
)
RIDES_SQL += " AND trip_distance <= 200"
CUSTOMER_TRIPS_SQL = "${reports/customer_trips} WHERE pickup IS NOT NULL"


def table(sql: str, data_dir: str) -> pd.DataFrame:
    return connect_duckdb(data_dir).sql(expand_includes(sql)).df()


def exact_area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = probabilities.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@pytest.fixture(scope="module")
def trips(spark, sample_dir):
    return read_input(spark, sample_dir, "taxi_trips")


@pytest.fixture(scope="module")
def bills(spark, sample_dir):
    return read_input(spark, sample_dir, "customer_data")


@pytest.fixture
def observing_spark(spark):
    """Return a session that has used an Observation and can no longer be serialized into a task."""
    spark.range(1).observe(Observation(), count("*")).collect()
    return spark


def test_duration_model_halves_baseline_mae(spark, trips, sample_dir, tmp_path):
    weather_df = read_input(spark, sample_dir, "weather_history")
    scored_df, metrics = duration.predict_durations(trips, weather_df, str(tmp_path))
    rides_pdf = table(
        f"SELECT trip_id, duration, pickup < '2023-04-01' AS old FROM {RIDES_SQL}",
        sample_dir,
    )
    train_pdf = rides_pdf[rides_pdf.old]
    test_pdf = rides_pdf[~rides_pdf.old]
    assert_rows_equal(
        scored_df.drop("predicted_seconds"),
        test_pdf[["trip_id", "duration"]].values.tolist(),
    )

    scored_pdf = scored_df.toPandas()
    mae = (scored_pdf.predicted_seconds - scored_pdf.actual_seconds).abs().mean()
    baseline_mae = (test_pdf.duration - train_pdf.duration.median()).abs().mean()
    assert mae < baseline_mae / 2
    assert list(metrics.values()) == pytest.approx([mae, baseline_mae])

    known_at_pickup_df = trips.select(
        "trip_id", PICKUP, "pickup_location_id", "trip_distance", "rate_code"
    )
    features_df = duration.with_duration_features(
        known_at_pickup_df.distinct(), weather_df
    )
    rescored_df = duration.with_predicted_seconds(
        load_model(spark, str(tmp_path)), features_df
    )
    rescored_df = rescored_df.join(scored_df, "trip_id", "semi").select(
        "trip_id", "predicted_seconds"
    )
    assert_rows_equal(rescored_df, scored_df.drop("actual_seconds"))


def test_tip_classifier_meets_auc_and_calibration_targets(
    spark, trips, sample_dir, tmp_path
):
    scored_df, metrics = tips.predict_generous_tips(trips, str(tmp_path))
    holdout_sql = """
        SELECT trip_id, round(tip_ratio, 9) > 0.15 FROM ${ingest/distinct_trips}
        WHERE payment_type = 1 AND pickup >= '2023-04-01' AND fare_amount > 0 AND tip_amount >= 0
    """
    assert_rows_equal(
        scored_df.drop("probability"),
        fetch_sql_rows(expand_includes(holdout_sql), sample_dir),
    )

    scored_pdf = scored_df.toPandas()
    auc = exact_area_under_roc(scored_pdf.is_generous, scored_pdf.probability)
    assert auc > 0.6
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.002)
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.is_generous.mean(), abs=0.05
    )

    unlabeled_df = (
        trips.join(scored_df, "trip_id", "semi")
        .distinct()
        .drop("tip_amount", "total_amount")
    )
    rescored_df = with_probability(
        load_model(spark, str(tmp_path)), tips.with_tip_features(unlabeled_df)
    )
    assert_rows_equal(
        rescored_df.select("trip_id", "probability"), scored_df.drop("is_generous")
    )


def test_churn_model_meets_auc_target_without_leakage(
    spark, trips, bills, sample_dir, tmp_path
):
    scored_df = lapse.predict_churn(trips, bills, str(tmp_path)).rows
    expected_sql = f"""
        SELECT customer_id, count(*) FILTER (pickup < '2023-04-01') AS trips,
            DATE '2023-04-01' - max(pickup) FILTER (pickup < '2023-04-01')::DATE,
            NOT bool_or(pickup >= '2023-04-01' AND pickup < '2023-05-01')
        FROM {CUSTOMER_TRIPS_SQL} GROUP BY customer_id HAVING trips > 0
    """
    assert_rows_equal(
        scored_df.drop("probability"),
        fetch_sql_rows(expand_includes(expected_sql), sample_dir),
    )
    scored_pdf = scored_df.toPandas()
    assert exact_area_under_roc(scored_pdf.lapsed, scored_pdf.probability) > 0.78

    past_trips_df = trips.where(f"{PICKUP} < '2023-04-01'")
    past_only_scores_df = lapse.predict_churn(past_trips_df, bills, str(tmp_path)).rows
    features_df = lapse.build_churn_features(
        get_customer_trips(past_trips_df, bills, PICKUP), TRAINING_END
    )
    rescored_df = with_probability(load_model(spark, str(tmp_path)), features_df)
    for actual_df in (past_only_scores_df, rescored_df):
        probabilities = dict(actual_df.select("customer_id", "probability").collect())
        assert probabilities == pytest.approx(
            dict(zip(scored_pdf.customer_id, scored_pdf.probability)), abs=1e-6
        )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, trips, sample_dir, tmp_path
):
    zones_df = read_input(spark, sample_dir, "zones")
    stored_df, metrics = forecast.store_forecast(
        forecast.forecast_week(trips, zones_df), str(tmp_path)
    )
    pdf = stored_df.toPandas()
    pickups_sql = "SELECT pickup_location_id, date_trunc('hour', pickup) FROM ${ingest/distinct_trips}"
    pickup_counts = Counter(fetch_sql_rows(expand_includes(pickups_sql), sample_dir))
    forecast_hours = [
        datetime(2023, 4, 24) + timedelta(hours=hour) for hour in range(168)
    ]
    expected = [
        (
            zone,
            hour,
            pickup_counts[zone, hour],
            pickup_counts[zone, hour - timedelta(days=7)],
        )
        for (zone,) in zones_df.select("zone_id").collect()
        for hour in forecast_hours
    ]
    assert_rows_equal(stored_df.drop("forecast_trips"), expected)

    rmses = [
        (pdf[col] - pdf.actual_trips).pow(2).mean() ** 0.5
        for col in pdf.columns[:-3:-1]
    ]
    assert rmses[0] < rmses[1]
    assert list(metrics.values()) == pytest.approx(rmses)
    assert pdf.forecast_trips.sum() == pytest.approx(pdf.actual_trips.sum(), rel=0.35)
    past_only_forecast_df = forecast.forecast_week(
        trips.where(f"{PICKUP} < '2023-04-24'"), zones_df
    )
    assert_rows_equal(
        past_only_forecast_df.drop("actual_trips"), stored_df.drop("actual_trips")
    )


def test_backtest_matches_individual_weekly_forecasts(spark, trips, sample_dir):
    zones_df = read_input(spark, sample_dir, "zones")
    expected = []
    for start in (datetime(2023, 4, 17), datetime(2023, 4, 24)):
        week_pdf = (
            forecast.forecast_week(trips, zones_df, start)
            .join(zones_df, "zone_id")
            .toPandas()
        )
        for _, group in week_pdf.groupby("borough", dropna=False):
            predictions = group.forecast_trips, group.week_before_trips
            rmses = [
                (pred - group.actual_trips).pow(2).mean() ** 0.5 for pred in predictions
            ]
            totals = int(group.actual_trips.sum()), group.forecast_trips.sum()
            expected.append((start, group.borough.iloc[0], *totals, *rmses))
    assert_rows_equal(
        forecast.zone_demand_backtest(spark, sample_dir, weeks=2), expected
    )


def test_segments_have_low_inertia_and_persisted_centroids(spark, sample_dir, tmp_path):
    segments_df = segments.customer_segments(spark, sample_dir, tmp_path)
    features_sql = f"""
        SELECT customer_id, count(*), avg((hour(pickup) >= 21 OR hour(pickup) < 5)::INT),
            avg((isodow(pickup) > 5)::INT)
        FROM {CUSTOMER_TRIPS_SQL} GROUP BY customer_id
    """
    assert_rows_equal(
        segments_df.drop("segment"),
        fetch_sql_rows(expand_includes(features_sql), sample_dir),
    )

    pdf = segments_df.toPandas()
    points = np.column_stack([np.log(pdf.trips), pdf.night_share, pdf.weekend_share])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(pdf)), pdf.segment].sum() <= 0.45 * (points**2).sum()
    )

    stored = (
        open_table(spark, f"{tmp_path}/customer_segments")
        .read()
        .orderBy("segment")
        .collect()
    )
    assert [row["size"] for row in stored] == np.bincount(pdf.segment).tolist()
    assert np.allclose([row.centre for row in stored], centroids)
    assigned_df = segments.assign_segments(
        segments_df.drop("segment"), f"{tmp_path}/customer_segments"
    )
    nearest_segments = zip(
        pdf.customer_id.tolist(), sq_distances.argmin(axis=1).tolist()
    )
    assert_rows_equal(assigned_df.select("customer_id", "segment"), nearest_segments)


def test_recommendations_beat_popularity_baseline(
    spark, trips, bills, sample_dir, tmp_path
):
    zones_df = read_input(spark, sample_dir, "zones")
    recs_df, metrics = destinations.recommend_destinations(
        trips, bills, zones_df, str(tmp_path)
    )
    rides = f"""
        SELECT customer_id, dropoff_location_id AS zone, pickup < '2023-04-01'
        FROM {CUSTOMER_TRIPS_SQL} AND zone IN (SELECT zone_id FROM zones)
    """
    rides = fetch_sql_rows(expand_includes(rides), sample_dir)
    visits = Counter((customer, zone) for customer, zone, is_train in rides if is_train)
    customers = {customer for customer, _ in visits}
    rows = recs_df.collect()
    pairs = {(row.customer_id, row.zone_id) for row in rows}
    assert len(pairs) == len(rows)
    assert_rows_equal(
        [row[:2] for row in rows], [(c, rank) for c in customers for rank in (1, 2, 3)]
    )
    assert all(
        row.earlier_visits == visits[row.customer_id, row.zone_id] for row in rows
    )

    holdout = [
        (c, zone) for c, zone, is_train in rides if not is_train and c in customers
    ]
    top_zones = dict(
        Counter(sorted(zone for _, zone in visits.elements())).most_common(3)
    )
    hit_rates = np.mean(
        [(ride in pairs, ride[1] in top_zones) for ride in holdout], axis=0
    )
    assert hit_rates[0] > 1.4 * hit_rates[1]
    assert list(metrics.values()) == pytest.approx(hit_rates)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_tariffs_match_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rides_pdf = table(f"SELECT * FROM {RIDES_SQL}", data_dir).query(
        "1 <= fare_amount <= 500"
    )
    expected = []
    for rate_code, group in rides_pdf.groupby("rate_code"):
        features = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.duration / 60]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(features, group.fare_amount)
        if len(group) >= 30:
            expected.append(
                (rate_code, len(group), *coefficients, (rss / len(group)) ** 0.5)
            )
    fitted = fare_tariff_fit(spark, data_dir).orderBy("rate_code").collect()
    assert np.array(fitted) == pytest.approx(np.array(expected), rel=1e-6, abs=1e-6)


def test_tariff_is_null_when_distance_and_duration_are_collinear(frame):
    start = datetime(2023, 1, 1)
    rides = [
        (n, 1, start, start + timedelta(minutes=n), n * 0.3, 3.0 + n)
        for n in range(1, 41)
    ]
    schema = f"""
        trip_id int, rate_code int, {PICKUP} timestamp_ntz, {DROPOFF} timestamp_ntz,
        trip_distance double, fare_amount double
    """
    assert_rows_equal(
        fit_tariffs(frame(rides, schema)), [(1, 40, None, None, None, None)]
    )


def test_injected_anomalies_get_high_scores_and_correct_signal(trips):
    # Inject synthetic anomalies into copies of normal trips.
    normal_ids_df = (
        anomalies.score_anomalies(trips).where("anomaly_score < 2").select("trip_id")
    )
    normal_df = (
        trips.dropna()
        .join(normal_ids_df, "trip_id", "semi")
        .distinct()
        .orderBy("trip_id")
        .limit(20)
    )
    fare = F.col("fare_amount")
    overrides_by_signal = {
        "fare": {
            "fare_amount": fare * 5,
            "total_amount": F.col("total_amount") + fare * 4,
        },
        "speed": {DROPOFF: F.col(PICKUP) + (F.col(DROPOFF) - F.col(PICKUP)) / 20},
        "total": {"total_amount": F.col("total_amount") * 3},
    }
    input_df = trips
    for index, overrides in enumerate(overrides_by_signal.values(), start=1):
        new_id = -(F.col("trip_id") * 10 + index)
        input_df = input_df.union(
            normal_df.withColumns({**overrides, "trip_id": new_id})
        )

    scores_pdf = anomalies.score_anomalies(input_df).toPandas()
    injected_pdf = scores_pdf[scores_pdf.trip_id < 0]
    original_pdf = scores_pdf[scores_pdf.trip_id >= 0]
    assert injected_pdf.anomaly_score.min() > original_pdf.anomaly_score.quantile(0.9)
    expected_signal = (-injected_pdf.trip_id % 10).map(
        dict(enumerate(overrides_by_signal, start=1))
    )
    assert (injected_pdf.main_signal == expected_signal).mean() > 0.8


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "column", "least", "most"),
    [
        (duration.trip_duration_model, "predicted_seconds", 59, 10_801),
        (tips.generous_tip_classifier, "probability", 0, 1),
        (lapse.customer_lapse_model, "probability", 0, 1),
        (forecast.zone_demand_forecast, "forecast_trips", 0, 1000),
        (forecast.zone_demand_backtest, "error_trips", 0, 1000),
        (segments.customer_segments, "segment", 0, 4),
        (destinations.customer_destination_suggestions, "place", 1, 3),
        (anomalies.trip_anomaly_scores, "anomaly_score", 0, 1000),
    ],
)
def test_edge_case_inputs_produce_values_in_range(
    spark, request, folder, job, column, least, most
):
    values = [
        row[column] for row in job(spark, request.getfixturevalue(folder)).collect()
    ]
    assert bool(values) == (folder == "awkward_dir")
    assert all(least <= value <= most for value in values)


def test_tip_scoring_works_with_unserializable_session(
    observing_spark, frame, tmp_path
):
    # In both March and April, only night rides have a generous tip.
    pickups = [
        datetime(2023, m, day, h)
        for m in (3, 4)
        for day in range(1, 21)
        for h in (9, 23)
    ]
    rides = [
        (n, ts, 1, 1, 1, 10.0, 3.0 if ts.hour == 23 else 1.0)
        for n, ts in enumerate(pickups)
    ]
    schema = f"""
        trip_id bigint, {PICKUP} timestamp_ntz, pickup_location_id bigint, rate_code int,
        payment_type bigint, fare_amount double, tip_amount double
    """
    scored_df, metrics = tips.predict_generous_tips(frame(rides, schema), str(tmp_path))
    expected = [(n, n % 2 == 1, n % 2 == 1) for n in range(40, 80)]
    assert_rows_equal(
        scored_df.withColumn("probability", F.col("probability") > 0.5), expected
    )
    assert metrics == {"area_under_roc": 1.0}


def test_churn_scoring_works_with_unserializable_session(
    observing_spark, frame, tmp_path
):
    # Customers with even IDs ride weekly until May; those with odd IDs churn after two weeks.
    active_weeks = [(c, week) for c in range(20) for week in range(2 if c % 2 else 18)]
    rides = [
        (n, datetime(2023, 1, 2) + timedelta(weeks=week))
        for n, (_, week) in enumerate(active_weeks)
    ]
    trips_df = frame(rides, f"trip_id bigint, {PICKUP} timestamp_ntz")
    bills_df = frame(
        enumerate(c for c, _ in active_weeks), "trip_id bigint, customer_id bigint"
    )
    scored_df, metrics = lapse.predict_churn(trips_df, bills_df, str(tmp_path))
    expected = [(c, c % 2 == 1, c % 2 == 1) for c in range(20)]
    assert_rows_equal(
        scored_df.select("customer_id", "lapsed", F.col("probability") > 0.5), expected
    )
    assert metrics == {"area_under_roc": 1.0}


def test_load_model_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
