"""Fare, tip and revenue reports with subtotals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    grouping,
    lit,
    when,
)

from hailstone.functions.clock import month_start
from hailstone.functions.numbers import (
    to_cents_or_zero,
    is_finite,
    is_positive,
    sum_or_zero,
)
from hailstone.functions.trips import (
    UNPAID_PAYMENTS,
    distance_category,
    payment_label,
    tip_ratio,
)
from hailstone.ingest.corrections import is_withdrawal, latest_corrections
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.quantiles import median
from hailstone.operators.running import with_running_totals
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_input, read_inputs

ALL = "All"
_AMOUNTS = {"fares": "fare_amount", "tips": "tip_amount", "revenue": "total_amount"}


def revenue_by_level(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate revenue by month, borough and zone, with subtotals and a grand total.

    The rollup runs on pre-aggregated zone totals to avoid expanding each trip once per level.
    """
    zone_totals = (
        deduplicate_trips(trips, PICKUP, "pickup_location_id", *_AMOUNTS.values())
        .groupBy(month_start(col(PICKUP)).alias("pickup_month"), "pickup_location_id")
        .agg(
            count("*").alias("trips"),
            *(F.sum(amount_col).alias(name) for name, amount_col in _AMOUNTS.items()),
        )
    )
    boroughs = zones.select(col("zone_id").alias("pickup_location_id"), "borough")
    group_cols = ["pickup_month", "borough", "pickup_location_id"]
    metric_cols = ["trips", *_AMOUNTS]
    level = (
        when(grouping("pickup_month") == 1, "all")
        .when(grouping("borough") == 1, "month")
        .when(grouping("pickup_location_id") == 1, "borough")
        .otherwise("zone")
    )
    return (
        zone_totals.join(boroughs, "pickup_location_id", "left")
        .rollup(*group_cols)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metric_cols))
        .select("level", *group_cols, *metric_cols)
    )


def tipping_habits(trips: DataFrame) -> DataFrame:
    """Compute tip statistics by payment type and distance category, with `All` subtotal rows.

    Uses the pooled ratio and the exact median instead of the mean ratio, which a single one-cent
    fare with a large tip would distort.
    """
    fare = col("fare_amount")
    tip = col("tip_amount")
    is_valid = (
        is_positive(fare)
        & is_finite(tip)
        & (tip >= 0)
        & col("trip_distance").isNotNull()
    )
    group_cols = ["payment_type", "distance_category"]
    metric_cols = ["n", "tipped", "tips", "fares"]
    per_ratio = (
        deduplicate_trips(
            trips.filter(is_valid), "payment_type", "trip_distance", fare, tip
        )
        .groupBy(
            payment_label().alias("payment_type"),
            distance_category().alias("distance_category"),
            tip_ratio().alias("ratio"),
        )
        .agg(count("*"), count_if(tip > 0), F.sum(tip), F.sum(fare))
        .toDF(*group_cols, "ratio", *metric_cols)
    )
    for group_col in group_cols:
        per_ratio = per_ratio.withColumn(group_col, explode(array(group_col, lit(ALL))))
    counts = per_ratio.groupBy(*group_cols, "ratio").agg(
        *(F.sum(name).alias(name) for name in metric_cols)
    )
    return (
        with_running_totals(counts, group_cols, "ratio", ["n"])
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("trips"),
            (F.sum("tipped") / F.sum("n")).alias("tipped_share"),
            (F.sum("tips") / F.sum("fares")).alias("pooled_tip_ratio"),
            median("ratio").alias("median_tip_ratio"),
        )
    )


def revenue_bridge(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Reconcile metered charges to net revenue for each pickup date, in cents.

    `net_cents` is the sum of the other four amounts. A correction reverses the metered amount on its
    original date and adds the new amount on its new date. `unpaid_cents` deducts trips that are free
    of charge or disputed after corrections. Trips with no pickup time are grouped under a null date.
    """
    value_cols = PICKUP, "payment_type", "total_amount"
    latest = latest_corrections(corrections, *value_cols)
    metered = deduplicate_trips(trips, *value_cols).join(
        latest.select("trip_id", lit(True).alias("is_superseded")), "trip_id", "left"
    )
    replacements = latest.filter(~is_withdrawal()).select("correction_id", *value_cols)
    entries = metered.unionByName(replacements, allowMissingColumns=True).withColumns(
        {
            "pickup_date": col(PICKUP).cast("date"),
            "cents": to_cents_or_zero(col("total_amount")),
        }
    )

    amount = col("cents")
    is_metered = col("correction_id").isNull()
    is_current = col("is_superseded").isNull()

    def sum_cents_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, amount))

    components = {
        "charged_cents": sum_cents_if(is_metered & (amount > 0)),
        "refunded_cents": sum_cents_if(is_metered & (amount < 0)),
        "corrected_cents": sum_cents_if(~is_metered) - sum_cents_if(~is_current),
        "unpaid_cents": -sum_cents_if(
            is_current & col("payment_type").isin(*UNPAID_PAYMENTS)
        ),
    }
    daily = entries.groupBy("pickup_date").agg(
        *(expr.alias(name) for name, expr in components.items())
    )
    return daily.withColumn("net_cents", sum(map(col, components)))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, fares, tips and revenue by month, borough and pickup zone, with subtotals.

    `level` identifies the aggregation level: zone, borough, month or all. Refunds are included,
    and every level adds up to the same total.
    """
    return revenue_by_level(*read_inputs(spark, data_dir, "taxi_trips", "zones"))


def tips_by_payment_and_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tipping across payment types and distance categories.

    Returns one row per combination, plus `All` subtotals, with the share of trips tipped and the
    pooled and median tip ratios. Both ratios are robust to very small fares.
    """
    return tipping_habits(read_input(spark, data_dir, "taxi_trips"))


def daily_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily net revenue into charges, refunds, corrections and unpaid trips.

    Returns one row per pickup date, in integer cents so that the components add up exactly. Use it
    to reconcile net revenue with metered totals for financial reporting.
    """
    return revenue_bridge(
        *read_inputs(spark, data_dir, "taxi_trips", "trip_corrections")
    )
