"""Tests for batch ingestion: idempotency, persisted side outputs and error handling."""

import json
import logging
import os
import shutil
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hailstone.ingest import archive, fact, history, partitioned, trip_files
from hailstone.ingest.enrich import enrich_trips, trip_enrich_batch
from hailstone.ingest.weather_compaction import (
    compact_weather_files,
    describe_compacted,
)
from hailstone.ingest.weather_responses import (
    land_responses,
    quarantine_table,
    read_response_files,
)
from hailstone.plain_sql import load_sql
from hailstone.quality.validation import validate_trips
from hailstone.schemas import WEATHER_RECORD_SCHEMA, SchemaError
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.tables import open_table
from hailstone.sources.whole_files import read_whole_files
from tests.compare import assert_matches_sql, assert_rows_equal

# Synthetic weather API response.
WEATHER_RESPONSE = {
    "weather": [{"description": "légère pluie"}],
    "main": {"temp": 2.675, "feels_like": 1, "humidity": 50, "pressure": 1000},
    "wind": {"speed": 1.5, "deg": 90},
    "clouds": {"all": 20},
    "sys": {"sunrise": 1678619700, "sunset": 1678665599},
}


@pytest.fixture
def trips(spark, awkward_dir):
    return read_input(spark, awkward_dir, "taxi_trips")


@pytest.fixture
def zones(spark, awkward_dir):
    return read_input(spark, awkward_dir, "zones")


def test_reingesting_file_overwrites_only_its_rows(spark, trips, tmp_path):
    is_resent = col("source_file") == "a.parquet"
    trip_files.land_trip_files(trips, f"{tmp_path}/raw")
    trip_files.land_trip_files(
        trips.filter(is_resent & (col("trip_id") < 50)), f"{tmp_path}/raw"
    )
    expected_df = trips.filter(~is_resent | (col("trip_id") < 50))
    assert_rows_equal(trip_files.read_trip_files(spark, f"{tmp_path}/raw"), expected_df)


def test_enrichment_preserves_extra_columns(trips):
    enriched_df = enrich_trips(trips.withColumn("surcharge", lit(2.5)))
    assert enriched_df.columns[: len(trips.columns) + 1] == [
        *trips.columns,
        "surcharge",
    ]


def test_enrichment_logs_schema_and_five_rows(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "hailstone"):
        trip_enrich_batch(spark, awkward_dir)
    assert "|-- trip_duration: long" in caplog.text
    assert sum(" | " in line for line in caplog.text.splitlines()) == 1 + 5


def test_fact_load_inserts_only_missing_trips(
    spark, trips, zones, awkward_dir, tmp_path
):
    fact.load_fact(
        trips.filter("trip_id between 10 and 500"),
        zones,
        fact.fact_table(spark, tmp_path),
    )
    for _ in range(2):
        loaded_df = fact.fact_trips_load(spark, awkward_dir, tmp_path)
        assert_matches_sql(loaded_df, load_sql("ingest/fact_trips"), awkward_dir)


def test_version_history_supports_point_in_time_queries(spark, awkward_dir):
    versions_df = history.trip_version_history(spark, awkward_dir)
    assert history.as_of(versions_df, datetime(1960, 1, 1)).isEmpty()
    snapshot_df = history.as_of(versions_df, datetime(2023, 3, 12))
    assert snapshot_df.groupBy("trip_id").count().agg(F.max("count")).first()[0] == 1
    latest_df = history.as_of(versions_df, datetime(2100, 1, 1)).drop(
        "valid_from", "valid_to"
    )
    assert_matches_sql(latest_df, load_sql("streaming/current_trips"), awkward_dir)


def test_archived_trips_get_unique_stable_ids(
    spark, awkward, awkward_dir, tmp_path, break_writes
):
    break_writes("archive_id_blocks")
    with pytest.raises(OSError):
        archive.archive_trips_assign_ids(spark, awkward_dir, tmp_path)
    loaded_df = archive.archive_trips_assign_ids(spark, awkward_dir, tmp_path)
    assert_matches_sql(
        loaded_df.drop("trip_id"), load_sql("ingest/archive_fact_trips"), awkward_dir
    )

    ids = {row.trip_id for row in loaded_df.collect()}
    assert len(ids) == len(awkward["trip_archive"])
    assert ids.isdisjoint([None, *(trip["trip_id"] for trip in awkward["taxi_trips"])])
    copied_dir = shutil.copytree(awkward_dir, tmp_path / "moved")
    for data_dir in (awkward_dir, copied_dir):
        assert_rows_equal(
            archive.archive_trips_assign_ids(spark, data_dir, tmp_path), loaded_df
        )


def test_schema_merge_keeps_column_added_in_later_file(spark, awkward_dir, tmp_path):
    trips = pq.read_table(f"{awkward_dir}/taxi_trips.parquet")[:1]
    (tmp_path / "taxi_trips.parquet").mkdir()
    for name, table in {
        "a": trips,
        "b": trips.append_column("airport_fee", [[1.25]]),
    }.items():
        pq.write_table(table, tmp_path / f"taxi_trips.parquet/{name}.parquet")
    assert_rows_equal(
        trip_enrich_batch(spark, str(tmp_path)).select("airport_fee"),
        [(None,), (1.25,)],
    )


def test_archive_missing_required_column_writes_nothing(spark, awkward_dir, tmp_path):
    inputs = read_inputs(spark, awkward_dir, "trip_archive", "taxi_trips", "zones")
    targets = fact.fact_table(spark, tmp_path), archive.id_blocks_table(spark, tmp_path)
    with pytest.raises(SchemaError, match="pickup_location_id is missing"):
        archive.load_archive(*inputs, *targets, renames={})
    assert not list(tmp_path.iterdir())


def test_source_union_is_fully_persisted_and_overwrites_existing_table(
    spark, awkward, awkward_dir, tmp_path
):
    for _ in range(2):
        archive.trip_sources_union(spark, awkward_dir, tmp_path)
    dated_trips = [
        t
        for t in awkward["taxi_trips"] + awkward["trip_archive"]
        if t["tpep_pickup_datetime"]
    ]
    assert open_table(spark, f"{tmp_path}/all_trips").read().count() == len(dated_trips)
    assert spark.table("card_paid_trips").count() == sum(
        t["payment_type"] == 1 for t in dated_trips
    )


def test_validation_routes_each_trip_to_exactly_one_output(trips, zones, tmp_path):
    valid_df, quarantined_df, counts_by_rule = validate_trips(
        trips, zones, str(tmp_path)
    )
    assert_rows_equal(
        valid_df.unionByName(quarantined_df.drop("reasons")), trips.distinct()
    )
    reasons = [
        rule for row in quarantined_df.collect() for rule in row.reasons.split(",")
    ]
    assert counts_by_rule == {rule: reasons.count(rule) for rule in reasons}


def test_validation_rejects_column_type_mismatch(trips, zones, tmp_path):
    with pytest.raises(SchemaError, match="fare_amount is string"):
        validate_trips(trips.withColumn("fare_amount", lit("9")), zones, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_saved_responses_land_with_explicit_nulls_and_unescaped_text(spark, tmp_path):
    (tmp_path / "saved").mkdir()
    (tmp_path / "saved/good.json").write_text(json.dumps(WEATHER_RESPONSE, indent=2))
    (tmp_path / "saved/cut_off.json").write_text(json.dumps(WEATHER_RESPONSE)[:-9])
    quarantine = quarantine_table(spark, tmp_path)
    responses_df = read_response_files(spark, f"{tmp_path}/saved")
    assert land_responses(responses_df, f"{tmp_path}/landing", quarantine) == {
        "not_object": 1
    }

    (line,) = "".join(
        f.read_text("utf-8") for f in tmp_path.glob("landing/*.json")
    ).splitlines()
    assert '"légère pluie"' in line
    expected_values = [
        "légère pluie",
        2.68,
        1,
        50,
        1000,
        None,
        None,
        1.5,
        90,
        0,
        0,
        20,
        "11:15:00",
        "23:59:59",
    ]
    assert json.loads(line) == dict(zip(WEATHER_RECORD_SCHEMA.names, expected_values))
    assert [row.body for row in quarantine.read().collect()] == [
        json.dumps(WEATHER_RESPONSE)[:-9]
    ]


def test_compaction_splits_large_partition_and_overwrites_previous_runs(
    spark, awkward, awkward_dir, tmp_path, as_if_large
):
    files_df = read_input(spark, awkward_dir, "weather_files")
    for _ in range(2):
        compact_weather_files(files_df, str(tmp_path), file_bytes=4000)
    daily_stats = describe_compacted(spark, str(tmp_path)).collect()
    assert max(day.files_written for day in daily_stats) > 1
    assert all((day.files_written - 1) * 4000 < day.line_bytes for day in daily_stats)

    def get_sorted_lines(texts):
        lines = (
            line for text in texts for line in text.replace("\r\n", "\n").split("\n")
        )
        return sorted(line for line in lines if line.strip(" \t"))

    written = (file.read_bytes().decode() for file in Path(tmp_path).glob("*/part-*"))
    assert get_sorted_lines(written) == get_sorted_lines(
        file["content"] for file in awkward["weather_files"]
    )


def test_date_partitioned_table_appends_late_trips_once_and_prunes_partitions(
    spark, trips, awkward_dir, tmp_path
):
    path, day = str(tmp_path), date(2023, 3, 12)
    partitioned.append_by_date(trips.filter("trip_id < 400"), path)
    partitioned.append_by_date(trips, path)
    all_trips_sql = load_sql("ingest/dated_trips")
    assert_matches_sql(
        partitioned.read_by_date(spark, path), all_trips_sql, awkward_dir
    )

    # Corrupt another partition's files so the read fails unless that partition is pruned.
    for file in tmp_path.glob("pickup_date=2023-03-11/part-*"):
        file.write_text("no Parquet")
    single_day_sql = f"SELECT * FROM ({all_trips_sql}) WHERE pickup_date = '{day}'"
    assert_matches_sql(
        partitioned.read_by_date(spark, path, day, day), single_day_sql, awkward_dir
    )


def test_landing_directory_is_compacted_by_local_date(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for utc_hour, text in ((4, '{"a": 1}\r\n\n{"a": 1}'), (5, '{"a": 2}\n')):
        file = tmp_path / f"landing/{utc_hour}.json"
        file.write_text(text)
        mtime = datetime(2023, 7, 2, utc_hour, 30, tzinfo=UTC).timestamp()
        os.utime(file, (mtime, mtime))
    compact_weather_files(
        read_whole_files(spark, f"{tmp_path}/landing"), f"{tmp_path}/compacted"
    )
    stats_df = describe_compacted(spark, f"{tmp_path}/compacted")
    assert_rows_equal(
        stats_df, [(date(2023, 7, 1), 2, 1, 16, 1), (date(2023, 7, 2), 1, 1, 8, 1)]
    )
