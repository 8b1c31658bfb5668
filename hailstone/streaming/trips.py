"""Tables with one row per trip, loaded from streams of trip files and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hailstone.ingest.corrections import (
    CURRENT_VALUES,
    is_withdrawal,
    latest_corrections,
)
from hailstone.ingest.fact import (
    FACT_INPUT_COLUMNS,
    FACT_NAME,
    build_fact_rows,
    fact_table,
)
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.quality.constraints import require_unique
from hailstone.schemas import CORRECTIONS_SCHEMA, TRIPS_SCHEMA, narrowed
from hailstone.sources.inputs import read_input, stream_input
from hailstone.sources.replay import BATCHES, replay_input
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import resolve_output_folder
from hailstone.streaming.runner import AVAILABLE_NOW, Pace, StreamConfig, start_stream


def current_trips_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    """Return the table of each trip's current values and last applied correction ID, if any."""
    schema = narrowed(CORRECTIONS_SCHEMA, "trip_id", "correction_id", *CURRENT_VALUES)
    return ParquetTable(spark, f"{warehouse}/current_trips", schema, key=["trip_id"])


def to_initial_current_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate raw trips for the initial load of the current trips table."""
    return deduplicate_trips(trips, *CURRENT_VALUES).withColumn(
        "correction_id", lit(None)
    )


def start_fact_load(
    trips: DataFrame, zones: DataFrame, fact: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Append each batch's new trips to the fact table.

    Trips are deduplicated against the table rather than streaming state, which handles arbitrarily
    late duplicates as well as trips already written by a batch load.
    """

    def append_batch(batch: DataFrame, label: str) -> None:
        fact.append_missing(build_fact_rows(batch, zones), label, source=batch)

    require_unique(zones, "zone_id")
    return start_stream(trips, append_batch, [fact], config)


def start_corrections(
    corrections: DataFrame, table: ParquetTable, config: StreamConfig
) -> StreamingQuery:
    """Merge corrections into the current trips table, handling out-of-order arrivals.

    Streaming state holds the latest correction for each corrected trip, including deletes, so an
    older correction that arrives late cannot overwrite a newer one or restore a deleted trip.
    """

    def merge_batch(batch: DataFrame, label: str) -> None:
        table.merge(batch, delete_when=is_withdrawal(), label=label)

    latest_per_trip = latest_corrections(corrections, *CURRENT_VALUES)
    return start_stream(latest_per_trip, merge_batch, [table], config, "update")


def stream_fact_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream raw trips into the fact table in micro-batches and return its rows.

    Keeps the marts current between daily runs. The table has one row per trip, no matter how late
    a duplicate arrives. Each run splits new input into `batches` micro-batches. If `batches` is 1
    or the trigger is periodic, the source files are read in place, which avoids copying them.
    """
    root = resolve_output_folder(spark, output_dir)
    schema = narrowed(TRIPS_SCHEMA, "trip_id", *FACT_INPUT_COLUMNS)
    staging_dir = f"{root}/inbox/trips"
    trips = _open_input_stream(
        spark, data_dir, "taxi_trips", schema, staging_dir, pace, batches
    )
    zones = read_input(spark, data_dir, "zones")
    fact = fact_table(spark, root)
    start_fact_load(
        trips, zones, fact, pace.run_for(root, FACT_NAME)
    ).awaitTermination()
    return fact.read()


def stream_corrections_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    batches: int = BATCHES,
) -> DataFrame:
    """Load the initial trips, apply corrections in micro-batches, and return the current trips.

    Returns one row per non-deleted trip, with the ID of its last applied correction. The result is
    independent of the order in which corrections arrive. For `batches`, see `stream_fact_trips`.
    """
    root = resolve_output_folder(spark, output_dir)
    table = current_trips_table(spark, root)
    if table.is_unwritten():
        table.replace(
            to_initial_current_trips(read_input(spark, data_dir, "taxi_trips"))
        )
    columns = "correction_id", "trip_id", "issued_at", "change_kind", *CURRENT_VALUES
    schema = narrowed(CORRECTIONS_SCHEMA, *columns)
    staging_dir = f"{root}/inbox/corrections"
    corrections = _open_input_stream(
        spark, data_dir, "trip_corrections", schema, staging_dir, pace, batches
    )
    start_corrections(
        corrections, table, pace.run_for(root, "current_trips")
    ).awaitTermination()
    return table.read()


def _open_input_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    staging_dir: str,
    pace: Pace,
    batches: int,
) -> DataFrame:
    if pace.every is None and batches > 1:
        return replay_input(spark, data_dir, table_name, schema, staging_dir, batches)
    return stream_input(spark, data_dir, table_name, schema)
