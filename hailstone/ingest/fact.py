"""The trip fact table: one enriched row per trip, in Parquet or in a relational warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hailstone.ingest.enrich import trip_labels, trip_measures, with_zone_name
from hailstone.ingest.trip_files import read_trip_files
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.quality.constraints import require_unique
from hailstone.schemas import DROPOFF, FACT_TRIPS_SCHEMA, PICKUP, require_columns
from hailstone.sources.inputs import input_path, read_input, read_inputs
from hailstone.sources.jdbc import Database, get_session_database
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import resolve_output_folder

FACT_NAME = "fact_taxi_trips"

# Raw columns required to build a fact row, in addition to trip_id.
FACT_INPUT_COLUMNS = (
    PICKUP,
    DROPOFF,
    "trip_distance",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "pickup_location_id",
)


def fact_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    return ParquetTable(
        spark, f"{warehouse}/{FACT_NAME}", FACT_TRIPS_SCHEMA, key=["trip_id"]
    )


def deduplicate_and_enrich(trips: DataFrame) -> DataFrame:
    """Deduplicate and enrich trips. Labels are added last to keep strings out of the shuffle."""
    require_columns(trips, ["trip_id", *FACT_INPUT_COLUMNS])
    measures = trip_measures()
    return deduplicate_trips(
        trips.withColumns(measures), *FACT_INPUT_COLUMNS, *measures
    ).withColumns(trip_labels())


def build_fact_rows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one fact row per trip."""
    return with_zone_name(deduplicate_and_enrich(trips), zones).select(
        *FACT_TRIPS_SCHEMA.names
    )


def load_fact(
    trips: DataFrame, zones: DataFrame, fact: ParquetTable, label: str | None = None
) -> None:
    """Append only the trips missing from the fact table, making the load idempotent."""
    require_unique(zones, "zone_id")
    fact.create_if_absent()
    fact.append_missing(build_fact_rows(trips, zones), label, source=trips)


def load_fact_into_database(trips: DataFrame, database: Database) -> None:
    """Append new trips to the database, looking up zone names in its `zones` table."""
    zones = database.read(trips.sparkSession, "zones")
    require_unique(zones, "zone_id")
    database.append_missing(build_fact_rows(trips, zones), FACT_NAME, key="trip_id")


def fact_trips_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new raw trips into the fact table and return its rows.

    The fact table feeds the marts and has one enriched row per trip, including the pickup zone
    name. The load is idempotent.
    """
    trips = read_trip_files(spark, input_path(data_dir, "taxi_trips"))
    fact = fact_table(spark, resolve_output_folder(spark, output_dir))
    load_fact(trips, read_input(spark, data_dir, "zones"), fact)
    return fact.read()


def fact_trips_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Load the zones and the fact table into a relational warehouse and return the fact rows.

    Intended for tools that only read SQL tables. The table has one row per trip, with primary key
    `trip_id`. A rerun completes a partial load. `database` defaults to the session's database.
    """
    database = database or get_session_database(spark, trial=True)
    trips, zones = read_inputs(spark, data_dir, "taxi_trips", "zones")
    database.append_missing(zones, "zones", key="zone_id")
    load_fact_into_database(trips, database)
    return database.read(spark, FACT_NAME, split_by="trip_id")
