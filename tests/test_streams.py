"""Streaming results match batch results regardless of arrival order, batching or failures."""

import json
import os
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from hailstone.jobs import JOBS
from hailstone.plain_sql import load_sql
from hailstone.sources.jdbc import Database
from hailstone.sources.tables import ParquetTable
from hailstone.streaming.billing import stream_customer_milestones
from hailstone.streaming.weather_figures import (
    stream_weather_observations,
    rejected_responses_table,
)
from tests.awkward_tables import ARROW_SCHEMAS, append_table_file
from tests.compare import assert_matches_sql, assert_rows_equal

# Job name -> (reference SQL, streaming inputs, table to inject a write failure into).
STREAMS = {
    "stream_fact_trips": ("ingest/fact_trips", ["taxi_trips"], "fact_taxi_trips"),
    "stream_corrections_apply": (
        "streaming/current_trips",
        ["trip_corrections"],
        "current_trips",
    ),
    "stream_zone_hourly_demand": (
        "streaming/zone_demand",
        ["taxi_trips"],
        "demand_trips_seen",
    ),
    "stream_hourly_summary_refresh": (
        "marts/hourly_summary",
        ["taxi_trips", "dim_weather"],
        "hourly_counts",
    ),
    "stream_trip_billing_match": (
        "streaming/billing_matches",
        ["taxi_trips", "customer_data"],
        "trips_billed",
    ),
    "stream_customer_milestones": (
        "streaming/milestones",
        ["customer_data"],
        "customer_bills_seen",
    ),
    "stream_weather_observations": (
        "streaming/weather_observations",
        ["weather_responses"],
        "observation_quarantine",
    ),
    "stream_weather_sliding_stats": (
        "streaming/sliding_stats",
        ["weather_files"],
        "weather_windows",
    ),
}


@pytest.mark.parametrize("job", STREAMS)
def test_matches_batch_with_out_of_order_input_and_write_failure(
    spark, awkward, tmp_path, break_writes, job
):
    sql, streaming_inputs, failing_table = STREAMS[job]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for name in {"taxi_trips", "zones"} - set(streaming_inputs):
        append_table_file(data_dir, name, awkward[name])
    shuffled_inputs = {
        name: random.Random(5).sample(awkward[name], len(awkward[name]))
        for name in streaming_inputs
    }

    for batch_index in range(3):
        for name, rows in shuffled_inputs.items():
            append_table_file(data_dir, name, rows[batch_index::3])
        if batch_index == 1:
            break_writes(failing_table)
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                JOBS[job](spark, data_dir, output_dir)
        else:
            result = JOBS[job](spark, data_dir, output_dir)
    assert_matches_sql(result, load_sql(sql), data_dir)


@pytest.mark.parametrize("job", STREAMS)
def test_rerun_on_realistic_data_is_idempotent(spark, tiny_dir, tmp_path, job):
    JOBS[job](spark, tiny_dir, tmp_path)
    assert_matches_sql(
        JOBS[job](spark, tiny_dir, tmp_path), load_sql(STREAMS[job][0]), tiny_dir
    )


@pytest.mark.parametrize("layout", ["single file", "flat folder", "partitions"])
@pytest.mark.parametrize(
    "job, table, sql",
    [
        ("stream_fact_trips", "taxi_trips", "ingest/fact_trips"),
        ("stream_corrections_apply", "trip_corrections", "streaming/current_trips"),
    ],
)
def test_second_run_ingests_new_data(
    spark, awkward, awkward_dir, tmp_path, job, table, sql, layout
):
    data_dir = tmp_path / "data"
    database = Database(f"jdbc:derby:{tmp_path}/db;create=true")
    options = {"database": database} if job.endswith("database") else {}
    for name in {"taxi_trips", "zones"} - {table}:
        append_table_file(data_dir, name, awkward[name])
    for batch_index in range(2):
        rows = awkward[table][batch_index::2]
        source_path = data_dir / f"{table}.parquet"
        if layout == "single file" and batch_index == 0:
            pq.write_table(
                pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), source_path
            )
        else:
            append_table_file(
                data_dir,
                table,
                rows,
                f"month={batch_index}" if layout == "partitions" else "",
            )
        result = JOBS[job](spark, data_dir, tmp_path / "output", **options)
        if source_path.is_file():
            source_path.unlink()
    assert_matches_sql(result.drop("id", "date_insertion"), load_sql(sql), awkward_dir)


def test_reads_bill_history_only_when_late_bill_can_affect_milestone(
    spark, tmp_path, monkeypatch, break_writes
):
    original_lookup = ParquetTable.lookup
    looked_up_ids = set()

    def spy_lookup(table, keys):
        if table.path.endswith("/customer_bills_seen"):
            looked_up_ids.update(key.customer_id for key in keys.collect())
        return original_lookup(table, keys)

    def jan(day: int) -> datetime:
        return datetime(2023, 1, day)

    def make_bill(customer_id: int, day: int, amount: float) -> dict:
        return {
            "trip_id": day,
            "customer_id": customer_id,
            "total_spent": amount,
            "billed_at": jan(day),
        }

    def ingest_bills(*bills: dict):
        append_table_file(tmp_path / "data", "customer_data", bills)
        return stream_customer_milestones(
            spark, tmp_path / "data", tmp_path, trips=2, spent=10
        )

    monkeypatch.setattr(ParquetTable, "lookup", spy_lookup)
    initial_bills = [
        make_bill(customer_id, day, 4.0) for customer_id in (1, 2, 3) for day in (2, 4)
    ]
    assert_rows_equal(
        ingest_bills(*initial_bills, make_bill(2, 6, 4.0), make_bill(4, 9, 50.0)),
        [(2, jan(6), 3, 1200)],
    )

    # An in-order bill, a refund at a milestone's timestamp, and a late bill with too few trips.
    break_writes("customer_milestones")
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        ingest_bills(make_bill(1, 7, 3.0), make_bill(2, 6, -4.0), make_bill(4, 1, 50.0))
    assert_rows_equal(ingest_bills(make_bill(1, 7, 3.0)), [(1, jan(7), 3, 1100)])
    assert not looked_up_ids

    milestones_df = ingest_bills(
        make_bill(1, 3, 9.0), make_bill(2, 8, 2.5), make_bill(3, 1, 1.0)
    )
    assert_rows_equal(milestones_df, [(1, jan(4), 3, 1700), (2, jan(8), 5, 1050)])
    assert looked_up_ids == {1, 3}


def test_single_trip_file_is_split_into_multiple_batches(spark, tiny_dir, tmp_path):
    JOBS["stream_fact_trips"](spark, tiny_dir, tmp_path)
    assert len(list(tmp_path.glob("fact_taxi_trips/write=*"))) == 2


def test_every_weather_response_is_ingested_or_quarantined(
    spark, awkward, awkward_dir, tmp_path
):
    fetches_df = stream_weather_observations(spark, awkward_dir, tmp_path).agg(
        F.sum("fetches")
    )
    quarantined_count = rejected_responses_table(spark, tmp_path).read().count()
    assert fetches_df.first()[0] + quarantined_count == len(
        awkward["weather_responses"]
    )
