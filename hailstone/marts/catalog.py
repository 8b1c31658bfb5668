"""Persistent marts, stored in a caller-provided directory and registered in the Spark catalog.

Any later session using that catalog can query them by name without this library. Each mart is
exposed as a view, so a new version replaces the old one atomically without affecting active readers.
"""

import zlib
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from hailstone.functions.clock import TIME_OF_DAY, timestamp_ntz_literal
from hailstone.functions.numbers import sum_or_zero
from hailstone.ingest.fact import build_fact_rows
from hailstone.marts.trip_weather import REPORTED_WEATHER, hourly_summary
from hailstone.marts.trips import customers_above, overall_metrics
from hailstone.schemas import FACT_TRIPS_SCHEMA, SUNRISE, WEATHER_TABLE_SCHEMA
from hailstone.session import run_concurrently
from hailstone.sources.inputs import input_path, read_input, read_inputs
from hailstone.sources.intake import files_fingerprint
from hailstone.sources.tables import ParquetTable

NAMESPACE = "hailstone"
AS_OF_DATES = date(2023, 3, 1), None
_VIEW_MODELS = "stg_taxi", "stg_weather", "trip_weather_join"


class Catalog:
    """A `namespace` in the session's catalog, with its data stored under `location`."""

    def __init__(self, spark: SparkSession, namespace: str, location: str):
        self.spark = spark
        self.namespace = namespace
        self.location = location
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {{at}}", at=location
        )

    def define(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS {query}")

    def expose(self, name: str, table: ParquetTable) -> DataFrame:
        """Create a view over the table's current snapshot without copying it; return its rows."""
        escaped_path = table.plain_files().replace("`", "``")
        self.define(
            name,
            f"SELECT {', '.join(table.schema.names)} FROM parquet.`{escaped_path}`",
        )
        return table.read()

    def store(self, name: str, df: DataFrame, fingerprint: str) -> DataFrame:
        """Write and register `df`, skipping the write if the input `fingerprint` is unchanged."""
        table = ParquetTable(self.spark, f"{self.location}/{name}", df.schema)
        version = table.version()
        if f"edition_{version}_of_{fingerprint}" not in table.labels():
            table.replace(df, f"edition_{version + 1}_of_{fingerprint}")
        return self.expose(name, table)


def publish_marts(
    catalog: Catalog,
    fact: ParquetTable,
    weather: ParquetTable,
    data_dir: str,
    views_to_materialize: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Create or replace both staging models and the four marts, and return them by name.

    The three summary marts are materialized, and each is rebuilt only when one of its inputs has
    changed. Bills are read from `data_dir`. The trip-weather join is many times larger than the
    fact table, so it is a view over the staging models and readers compute only the rows they
    query. Models listed in `views_to_materialize` are also written to their own tables.
    """
    spark = catalog.spark
    trips = fact.read()
    readings = weather.read()
    fact_fingerprint = _fingerprint_tables(fact)
    combined_fingerprint = _fingerprint_tables(fact, weather)

    def publish_customers(name: str) -> DataFrame:
        bills_fingerprint = files_fingerprint(
            spark, input_path(data_dir, "customer_data")
        )
        customers = customers_above(trips, read_input(spark, data_dir, "customer_data"))
        return catalog.store(
            name, customers, f"{fact_fingerprint}_bills_{bills_fingerprint}"
        )

    steps = {
        "stg_taxi": lambda name: catalog.expose(name, fact),
        "stg_weather": lambda name: catalog.expose(name, weather),
        "trip_metrics": lambda name: catalog.store(
            name, overall_metrics(trips), fact_fingerprint
        ),
        "trip_summary_per_hour": (
            lambda name: catalog.store(
                name, hourly_summary(trips, readings), combined_fingerprint
            )
        ),
        "high_value_customers": publish_customers,
    }
    results = run_concurrently(
        spark, *(partial(step, name) for name, step in steps.items())
    )
    catalog.define(
        "trip_weather_join",
        f"""SELECT trip.*, {", ".join(REPORTED_WEATHER)}
        FROM {catalog.namespace}.stg_taxi trip JOIN {catalog.namespace}.stg_weather
        ON pickup_hour = int(left(regexp_substr({SUNRISE}, r'{TIME_OF_DAY}'), 2))""",
    )
    published = dict(zip(steps, results))
    published["trip_weather_join"] = spark.table(
        f"{catalog.namespace}.trip_weather_join"
    )
    for name in views_to_materialize:
        if name in _VIEW_MODELS:
            published[name] = catalog.store(name, published[name], combined_fingerprint)
    return published


def describe_marts(spark: SparkSession, namespace: str) -> DataFrame:
    """Read each `mart` from the catalog by name and return its `row_count` and total `trips`."""
    trip_counts = {
        "trip_weather_join": count_distinct("trip_id"),
        "trip_metrics": sum_or_zero("total_trips"),
        "trip_summary_per_hour": sum_or_zero("number_of_trips"),
        "high_value_customers": sum_or_zero("number_of_trips"),
    }
    mart_stats = (
        spark.table(f"{namespace}.{mart}").select(
            lit(mart).alias("mart"),
            count("*").alias("row_count"),
            trip_count.alias("trips"),
        )
        for mart, trip_count in trip_counts.items()
    )
    return reduce(DataFrame.union, mart_stats)


def marts_publish_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = NAMESPACE,
    editions: Sequence[date | None] = AS_OF_DATES,
) -> DataFrame:
    """Publish the four marts to the catalog and return their counts as read from a new session.

    Each entry in `editions` is an as-of date whose snapshot replaces the previous one. It includes
    the trips and readings received before that date, or all of them for None. Returns one row per
    edition and mart, with row and trip counts. Marts are stored in `output_dir`, or under Spark's
    warehouse directory by default.
    """
    location = str(
        output_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/{namespace}"
    )
    catalog = Catalog(spark, namespace, location)
    fact = ParquetTable(spark, f"{location}/stg_taxi", FACT_TRIPS_SCHEMA)
    weather = ParquetTable(spark, f"{location}/stg_weather", WEATHER_TABLE_SCHEMA)
    trips, zones, readings = read_inputs(
        spark, data_dir, "taxi_trips", "zones", "dim_weather"
    )

    results = []
    for edition, as_of in enumerate(editions, 1):
        fact.replace(build_fact_rows(_filter_as_of(trips, "received_at", as_of), zones))
        weather.replace(_filter_as_of(readings, "date_insertion", as_of))
        publish_marts(catalog, fact, weather, data_dir)
        stats = describe_marts(spark.newSession(), namespace).toArrow()
        results.append(
            spark.createDataFrame(stats).select(lit(edition).alias("edition"), "*")
        )
    return reduce(DataFrame.union, results)


def _fingerprint_tables(*tables: ParquetTable) -> str:
    """Return a fingerprint of the tables' paths and versions, which changes on every write."""
    return "_".join(
        f"{zlib.crc32(table.path.encode()):x}v{table.version()}" for table in tables
    )


def _filter_as_of(df: DataFrame, timestamp_col: str, as_of: date | None) -> DataFrame:
    return df.filter(col(timestamp_col) < timestamp_ntz_literal(as_of)) if as_of else df
