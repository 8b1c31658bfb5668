"""Deduplication of records that were delivered more than once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from hailstone.operators.joins import (
    hot_keys,
    join_many_to_one,
    partition_unless_skewed,
)


def deduplicate_trips(trips: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per `trip_id`, selecting the id and `columns` (all columns by default).

    Rows sharing an id are duplicates, so filter before calling this: it reduces the shuffle, and
    Catalyst cannot infer that the pushdown is safe. Duplicates are also combined map-side.
    """
    projected = trips.select("trip_id", *columns) if columns else trips
    # Aggregating strings forces a sort aggregate; grouping by them allows a hash aggregate.
    keys = [
        "trip_id",
        *(name for name, data_type in projected.dtypes if data_type == "string"),
    ]
    agg_cols = [name for name in projected.columns if name not in keys]
    if not agg_cols:
        return projected.distinct()
    # `dropDuplicates` would shuffle an extra flag per value, doubling the row width.
    deduplicated = projected.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in agg_cols)
    )
    return deduplicated.select(*projected.columns)


def get_customer_trips(
    trips: DataFrame, bills: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per known trip and billed customer, with the trip's `columns`."""
    payers = bills.filter(col("customer_id").isNotNull()).select(
        "trip_id", "customer_id"
    )
    hot_trip_ids = hot_keys(payers, "trip_id")
    distinct_payers = partition_unless_skewed(
        payers, "trip_id", hot_trip_ids
    ).distinct()
    return join_many_to_one(
        distinct_payers, deduplicate_trips(trips, *columns), "trip_id", hot=hot_trip_ids
    )


def clean_bills(bills: DataFrame) -> DataFrame:
    """Drop bills with a null `customer_id` or `billed_at`, and remove exact duplicates."""
    return bills.dropna(subset=["customer_id", "billed_at"]).distinct()
