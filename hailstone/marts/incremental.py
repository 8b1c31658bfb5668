"""Incremental refresh of the `trip_metrics` mart, avoiding a full scan of the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailstone.functions.trips import TRIP_TOTALS_SCHEMA
from hailstone.marts.trips import LOCATION, location_totals, metrics_of_totals
from hailstone.sources.tables import ParquetTable, publish_view, store


def totals_table(spark: SparkSession, warehouse: str) -> ParquetTable:
    """Return the pickup location totals table. Each write is labelled with its fact version."""
    schema = f"pickup_location_id bigint, zone_name string, {TRIP_TOTALS_SCHEMA}"
    return ParquetTable(spark, f"{warehouse}/location_totals", schema, key=LOCATION)


def refresh_trip_metrics(fact: ParquetTable, warehouse: str) -> DataFrame:
    """Store and publish `trip_metrics`, reading only the trips appended since the last refresh.

    Falls back to a full refresh if the fact table has since been merged into or overwritten.
    """
    totals = totals_table(fact.spark, warehouse)
    new_trips = fact.appended_since(max(map(int, totals.labels()), default=0))
    if new_trips is None:
        updated_totals = location_totals(fact.read())
    else:
        combined = totals.read().unionByName(location_totals(new_trips))
        sums = (
            F.sum(name).alias(name) for name in combined.columns if name not in LOCATION
        )
        updated_totals = combined.groupBy(*LOCATION).agg(*sums)
    totals.replace(updated_totals, label=str(fact.version()))
    metrics = store(metrics_of_totals(totals.read()), f"{warehouse}/trip_metrics")
    return publish_view(metrics, "trip_metrics")
