"""The end-to-end pipeline, from raw trips and weather responses to published marts.

`run_daily` lands whole trip files and keeps one reading per day. `catch_up` ingests rows up to a
cutoff and keeps every reading. Use only one of the two on a given store. Both process only new or
changed input files, and every stage is idempotent, so retries are safe.
"""

from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, when

from hailstone.ingest.fact import FACT_NAME, fact_table, load_fact
from hailstone.ingest.trip_files import (
    list_source_files,
    land_trip_files,
    read_landed_files,
    read_trip_files,
)
from hailstone.ingest.weather_responses import (
    first_reading_per_day,
    flatten_responses,
    is_accepted,
    quarantine_rejected,
    quarantine_table,
)
from hailstone.marts.catalog import NAMESPACE, Catalog, publish_marts
from hailstone.marts.incremental import refresh_trip_metrics
from hailstone.plans.journal import FINISHED, Journal
from hailstone.plans.models import TABLE, with_materialization
from hailstone.schemas import WEATHER_RECORD_SCHEMA
from hailstone.session import run_concurrently
from hailstone.sources.folders import SUCCESS_MARKER, Folder
from hailstone.sources.inputs import input_path, read_input
from hailstone.sources.intake import IncrementalFileSource
from hailstone.sources.ndjson import append_ndjson, stream_weather_ndjson
from hailstone.sources.tables import ParquetTable, publish_view
from hailstone.sources.workspace import (
    resolve_output_folder,
    scratch_scope,
    materialize,
)
from hailstone.streaming.runner import StreamConfig, get_checkpoint_path
from hailstone.streaming.weather_ingest import (
    WEATHER_NAME,
    start_weather_ingest,
    weather_table,
)

_RUN_SUMMARY_SCHEMA = """
    trips_added bigint, readings_added bigint, responses_rejected bigint,
    total_trips bigint, avg_trip_duration double
"""


class Store:
    """Tables and state persisted between pipeline runs, stored under `root` unless overridden."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_trips: str | None = None,
        weather_landing: str | None = None,
    ):
        self.spark = spark
        self.raw_trips = raw_trips or f"{root}/raw/trips"
        self.weather_landing = weather_landing or f"{root}/raw/weather"
        self.weather_progress = get_checkpoint_path(root, WEATHER_NAME)
        self.warehouse = root
        self.fact = fact_table(spark, self.warehouse)
        self.weather = weather_table(spark, self.warehouse)
        self.quarantine = quarantine_table(spark, self.warehouse)
        self.fetches = ParquetTable(
            spark, f"{root}/taken/fetches", "fetch_id bigint", ["fetch_id"]
        )
        self.journal = Journal(spark, f"{root}/journal")
        Folder(spark, self.weather_landing).create()

    def intakes(self, data_dir: str) -> list[IncrementalFileSource]:
        """Return the incremental trip and response sources, each tracking its processed files."""
        return [
            IncrementalFileSource(
                self.spark,
                input_path(data_dir, table),
                time_col,
                f"{self.warehouse}/taken/{table}",
            )
            for table, time_col in (
                ("taxi_trips", "received_at"),
                ("weather_responses", "fetched_at"),
            )
        ]


def run_daily(
    store: Store,
    data_dir: str,
    namespace: str = NAMESPACE,
    materialized: Mapping[str, str] | None = None,
) -> None:
    """Land new trips and weather, ingest the weather, load the fact table and publish the models.

    Trips and weather are landed concurrently, and downstream stages run only if both succeed. The
    staging models and marts are published to the catalog's `namespace` and as session views.
    """
    models = with_materialization(materialized or {})
    table_models = [
        name for name in materialized or () if models[name].materialized == TABLE
    ]
    spark, run = store.spark, store.journal.open_run()
    label = f"run_{run.number}"
    trip_source, response_source = store.intakes(data_dir)
    get_claimed_trips = cache(lambda: trip_source.claimed_rows(label))

    def land_trips() -> list[str]:
        trip_source.claim(label)
        new_trips = get_claimed_trips()
        if file_names := list_source_files(new_trips) if new_trips else []:
            # A monthly file is fully overwritten, so include its rows from older input files.
            all_trips = read_trip_files(spark, trip_source.location)
            land_trip_files(
                all_trips.filter(col("source_file").isin(file_names)), store.raw_trips
            )
        return file_names

    def land_weather() -> dict[str, int]:
        response_source.claim(label)
        with scratch_scope(spark):
            new_responses = _register_new_responses(
                store, response_source.claimed_rows(label), label
            )
            return _land_daily_readings(store, new_responses) if new_responses else {}

    def load_landed_trips() -> None:
        if landed_files:
            landed_trips = read_landed_files(
                spark, store.raw_trips, landed_files, get_claimed_trips().schema
            )
            load_fact(landed_trips, read_input(spark, data_dir, "zones"), store.fact)

    def publish_models() -> None:
        catalog = Catalog(spark, namespace, store.warehouse)
        published = publish_marts(
            catalog, store.fact, store.weather, data_dir, table_models
        )
        for name, df in published.items():
            publish_view(df, name)
        publish_view(published["stg_taxi"], FACT_NAME)
        for name in (WEATHER_NAME, "dim_weather"):
            publish_view(published["stg_weather"], name)

    landed_files, _ = run_concurrently(
        spark,
        lambda: run.stage("land_trips", land_trips),
        lambda: run.stage("land_weather", land_weather),
    )
    run.stage("ingest_weather", lambda: _ingest_weather(store))
    run.stage("load_fact", load_landed_trips)
    # Temporary views are session-scoped, so a resumed run must publish them again.
    run.stage("publish_models", publish_models, always=True)
    run.finish()


def catch_up(store: Store, data_dir: str, cutoff: date | None = None) -> None:
    """Ingest the trips and responses from before `cutoff` that no completed run has processed.

    Files may arrive out of order and contain arbitrarily late rows. A run resumed after a failure
    reuses its original cutoff.
    """
    run = store.journal.open_run()
    label = f"run_{run.number}"
    sources = store.intakes(data_dir)

    def claim_new_files() -> None:
        for source in sources:
            source.claim(label, cutoff)

    def land_weather() -> dict[str, int]:
        with scratch_scope(store.spark):
            if new_responses := _register_new_responses(store, responses, label):
                return _land_readings(store, new_responses, label)
        return {"readings_added": 0, "responses_rejected": 0}

    def load_new_trips() -> dict[str, int]:
        if trips:
            load_fact(
                trips, read_input(store.spark, data_dir, "zones"), store.fact, label
            )
        return {"trips_added": store.fact.read_label(label).count()}

    original_cutoff = run.stage("set_cutoff", lambda: cutoff and cutoff.isoformat())
    cutoff = original_cutoff and date.fromisoformat(original_cutoff)
    run.stage("find_arrivals", claim_new_files)
    trips, responses = (source.claimed_rows(label, cutoff) for source in sources)
    weather_counts = run.stage("land_weather", land_weather)
    run.stage("ingest_weather", lambda: _ingest_weather(store))
    trip_counts = run.stage("load_fact", load_new_trips)
    metrics = run.stage("refresh_metrics", lambda: _refresh_metrics(store))
    run.finish(**weather_counts, **trip_counts, **metrics)


def describe_runs(journal: Journal) -> DataFrame:
    """Summarize each completed `catch_up` run: maximum stage attempts, rows added and totals."""
    summary = F.max(when(col("stage") == FINISHED, col("outcome"))).alias("summary")
    runs = (
        journal.entries()
        .groupBy("run_no")
        .agg(F.max("attempt").alias("attempts"), summary)
    )
    return (
        runs.filter(col("summary").isNotNull())
        .withColumn("summary", from_json("summary", _RUN_SUMMARY_SCHEMA))
        .select("run_no", "attempts", "summary.*")
    )


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_trips: str | None = None,
    weather_landing: str | None = None,
    namespace: str = NAMESPACE,
    materialized: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the full pipeline, from landing to published marts, and return the hourly summary.

    This is the job to schedule. It lands the new trip files and each new day's first valid reading,
    streams the readings into `weather_data`, loads the fact table and publishes the models to the
    catalog's `namespace`, where they persist as long as `output_dir` exists. Without `output_dir`,
    a trial run publishes to `<namespace>_trial`. The staging and pair models are views unless
    `materialized` sets them to `table`. A failed stage is retried once, and reruns are idempotent.
    """
    store = Store(
        spark, resolve_output_folder(spark, output_dir), raw_trips, weather_landing
    )
    run_daily(
        store, data_dir, namespace if output_dir else f"{namespace}_trial", materialized
    )
    return spark.table("trip_summary_per_hour")


def _register_new_responses(
    store: Store, responses: DataFrame | None, label: str
) -> DataFrame | None:
    """Record fetch ids no other run processed and return their responses; others are not parsed."""
    if responses is None:
        return None
    store.fetches.append_missing(responses.select("fetch_id"), label)
    if store.fetches.labels() == {label}:
        return responses
    return materialize(
        responses.join(store.fetches.read_label(label), "fetch_id", "semi")
    )


def _land_daily_readings(store: Store, responses: DataFrame) -> dict[str, int]:
    """Land the first reading of each day not yet landed, including `fetch_date` in the record."""
    flattened = materialize(flatten_responses(responses))
    rejected_counts = quarantine_rejected(flattened, store.quarantine)
    landed_days = store.spark.read.json(store.weather_landing, "fetch_date date")
    new_readings = first_reading_per_day(flattened).join(
        landed_days, "fetch_date", "anti"
    )
    append_ndjson(new_readings, store.weather_landing)
    return rejected_counts


def _land_readings(store: Store, responses: DataFrame, label: str) -> dict[str, int]:
    """Land all valid readings in the run's subfolder, skipping any written by a failed attempt."""
    flattened = materialize(flatten_responses(responses))
    rejected_counts = quarantine_rejected(flattened, store.quarantine)
    readings = flattened.filter(is_accepted()).select(*WEATHER_RECORD_SCHEMA.names)
    folder = Folder(store.spark, f"{store.weather_landing}/{label}")
    if not folder.find("part-*"):
        append_ndjson(readings, folder.path)
    elif not folder.has(SUCCESS_MARKER):
        landed_readings = store.spark.read.json(folder.path, WEATHER_RECORD_SCHEMA)
        append_ndjson(readings.exceptAll(landed_readings), folder.path)
    return {
        "readings_added": readings.count(),
        "responses_rejected": sum(rejected_counts.values()),
    }


def _ingest_weather(store: Store) -> None:
    records = stream_weather_ndjson(store.spark, store.weather_landing)
    config = StreamConfig(store.weather_progress)
    start_weather_ingest(records, store.weather, config).awaitTermination()


def _refresh_metrics(store: Store) -> dict[str, float | None]:
    metrics = refresh_trip_metrics(store.fact, store.warehouse)
    return metrics.select("total_trips", "avg_trip_duration").first().asDict()
