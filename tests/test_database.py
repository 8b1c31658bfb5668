"""Tests for the JDBC warehouse, using an embedded in-process Derby database."""

import math
from types import SimpleNamespace

import pytest

from hailstone.ingest.fact import fact_trips_to_database, load_fact_into_database
from hailstone.plain_sql import load_sql
from hailstone.schemas import SUNRISE, WEATHER_TABLE_SCHEMA
from hailstone.sources.inputs import read_inputs
from hailstone.sources.jdbc import Database, get_session_database
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture
def database(tmp_path):
    return Database(f"jdbc:derby:{tmp_path}/database;create=true", max_connections=2)


def test_fact_load_completes_partial_load_and_is_idempotent(spark, tiny_dir, database):
    trips, zones = read_inputs(spark, tiny_dir, "taxi_trips", "zones")
    database.append_missing(zones, "zones", key="zone_id")
    load_fact_into_database(trips.filter("trip_id % 3 = 0"), database)
    for _ in range(2):
        loaded = fact_trips_to_database(spark, tiny_dir, database)
        assert_matches_sql(loaded, load_sql("ingest/fact_trips"), tiny_dir)


def test_non_finite_values_are_stored_as_null(spark, awkward_dir):
    expected_sql = f"""
        SELECT * REPLACE (if(isfinite(tip_percentage), tip_percentage, NULL) AS tip_percentage)
        FROM ({load_sql("ingest/fact_trips")})
    """
    assert_matches_sql(
        fact_trips_to_database(spark, awkward_dir), expected_sql, awkward_dir
    )


def test_append_missing_creates_primary_key(database, frame):
    database.append_missing(frame([(1,)], "id bigint"), "keyed", key="id")
    with pytest.raises(Exception, match="duplicate key"):
        database.append(frame([(1,)], "id bigint"), "keyed")


def test_failed_replace_leaves_table_unchanged(spark, database, frame):
    database.append_missing(frame([(1,)], "id bigint"), "keyed", key="id")
    with pytest.raises(Exception, match="duplicate key"):
        database.replace(frame([(2,), (2,)], "id bigint"), "keyed")
    assert_rows_equal(database.read(spark, "keyed"), [(1,)])
    database.replace(frame([(2,), (3,)], "id bigint"), "keyed")
    assert_rows_equal(database.read(spark, "keyed"), [(2,), (3,)])


def test_keys_inside_and_outside_existing_range_are_inserted_once(
    spark, database, frame
):
    for ids in ([], [5, 9], [9], [-3, 5, 7, 12]):
        database.append_missing(frame(zip(ids), "id bigint"), "keyed", key="id")
    assert_rows_equal(
        database.read(spark, "keyed", split_by="id"), zip([-3, 5, 7, 9, 12])
    )


def test_nan_and_infinity_become_null_only_if_unsupported_by_dialect(
    database, frame, caplog
):
    df = frame(zip([math.nan, math.inf, 1.0]), "ratio double")
    assert_rows_equal(Database("jdbc:postgresql://db.example/trips").storable(df), df)
    database.replace(df, "ratios")
    assert_rows_equal(database.read(df.sparkSession, "ratios"), zip([None, None, 1.0]))
    assert "{'ratio': 2}" in caplog.text


def test_label_and_sunrise_columns_use_groupable_sql_types(spark, database, frame):
    rows = [("Voilé ", "23:59:59"), ("x" * 9000, "00:00:00"), (None, None)]
    schema = f"description_temps string, {SUNRISE} string"
    database.create_from(frame(rows, schema), "skies")
    assert_rows_equal(database.read(spark, "skies"), rows)
    subquery = f'(SELECT MAX(HOUR("{SUNRISE}")) AS h FROM skies GROUP BY "description_temps") grouped'
    assert_rows_equal(database.read(spark, subquery), zip([23, 0, None]))
    with pytest.raises(Exception, match="exceeds"):
        database.append(frame([("x" * 40_000, None)], schema), "skies")


def test_connection_settings_come_from_session_and_repr_hides_password(
    spark, with_settings
):
    # Dummy credentials for this test only.
    with_settings(
        {
            "spark.hailstone.jdbc.url": "jdbc:postgresql://db.example/trips?password=made-up",
            "spark.hailstone.jdbc.password": "made-up",
            "spark.hailstone.jdbc.maxConnections": "32",
        }
    )
    database = get_session_database(spark)
    assert (database.properties, database.max_connections) == (
        {"password": "made-up"},
        32,
    )
    assert database.dialect.text == "TEXT"
    assert "made-up" not in repr(database)


def test_cluster_session_requires_jdbc_url():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn"), conf=SimpleNamespace(getAll={})
    )
    with pytest.raises(RuntimeError, match="spark.hailstone.jdbc.url"):
        get_session_database(cluster_session, trial=True)
