"""Billing reconciliation: match bills to metered trips and refunds to their original charges."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from hailstone.functions.numbers import to_cents, is_finite
from hailstone.functions.trips import BILLING_DELAY
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import (
    broadcast_if_small,
    hot_keys,
    join_null_safe,
    partition_unless_skewed,
)
from hailstone.operators.running import with_running_totals
from hailstone.operators.temporal import count_recent
from hailstone.schemas import DROPOFF, PICKUP, ROUTE
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import materialize

# A refund has the same values in these columns as its original charge.
_REFUND_MATCH_KEYS = [PICKUP, DROPOFF, *ROUTE, "absolute_fare"]


def billing_discrepancies(trips: DataFrame, bills: DataFrame) -> DataFrame:
    """Return trips whose billed and metered totals do not match to the cent, and orphan bills."""
    metered_trips = deduplicate_trips(trips, "total_amount").select(
        "trip_id",
        to_cents(col("total_amount")).alias("meter_cents"),
        lit(True).alias("metered"),
    )
    billed_totals = (
        partition_unless_skewed(bills, "trip_id", hot_keys(bills, "trip_id"))
        .distinct()
        .groupBy("trip_id")
        .agg(
            F.sum(to_cents(col("total_spent"))).alias("billed_cents"),
            count("*").alias("bills"),
        )
    )
    meter_cents = col("meter_cents")
    billed_cents = col("billed_cents")
    status = (
        when(col("metered").isNull(), "no_trip")
        .when(col("bills").isNull(), "no_bill")
        .when(meter_cents.isNull() | billed_cents.isNull(), "no_amount")
        .when(meter_cents != billed_cents, "mismatch")
    )
    reconciled = metered_trips.join(billed_totals, "trip_id", "full").select(
        "trip_id",
        status.alias("status"),
        meter_cents,
        billed_cents,
        coalesce("bills", lit(0)).alias("bill_count"),
    )
    return reconciled.filter(col("status").isNotNull())


def match_orphan_bills(
    trips: DataFrame, bills: DataFrame, within: timedelta = BILLING_DELAY
) -> DataFrame:
    """Match each bill with an unknown `trip_id` to its most likely unbilled trip.

    `candidates` counts the unbilled trips with the same amount and passenger count that ended up to
    `within` before the bill. `likely_trip_id` is null unless there is exactly one candidate.
    """
    metered_trips = deduplicate_trips(trips, DROPOFF, "passenger_count", "total_amount")
    billed_ids = bills.select("trip_id", lit(True).alias("is_billed")).distinct()
    unmatched = materialize(
        metered_trips.withColumn("is_known", lit(True))
        .join(billed_ids, "trip_id", "full")
        .filter(col("is_known").isNull() | col("is_billed").isNull())
    )
    unknown_ids = unmatched.filter("is_billed").select("trip_id")
    orphan_bills = materialize(
        bills.join(broadcast_if_small(unknown_ids), "trip_id", "semi")
        .distinct()
        .withColumns({"cents": to_cents(col("total_spent")), "time": col("billed_at")})
    )
    unbilled_trips = unmatched.filter("is_known").withColumns(
        {
            "cents": to_cents(col("total_amount")),
            "time": col(DROPOFF),
            "id": col("trip_id"),
        }
    )
    match_keys = ["cents", "passenger_count"]
    candidates = count_recent(
        orphan_bills, unbilled_trips.dropna(subset="cents"), match_keys, within
    )
    return join_null_safe(
        orphan_bills, candidates, [*match_keys, "time"], "left"
    ).select(
        *bills.columns,
        coalesce("events", lit(0)).alias("candidates"),
        col("sole_id").alias("likely_trip_id"),
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match each refund to the charge it reverses, or to null if no unmatched charge remains.

    Within a match key, the nth refund is paired with the nth charge in `trip_id` order. Grouping by
    that row number avoids a many-to-many join when many records share a key.
    """
    fare = col("fare_amount")
    priced_trips = trips.filter(is_finite(fare)).withColumn(
        "absolute_fare", F.abs(fare)
    )
    refunds = priced_trips.filter(fare < 0)
    charges = priced_trips.filter(fare > 0)
    refund_keys = broadcast_if_small(
        materialize(refunds.select(*_REFUND_MATCH_KEYS).distinct())
    )
    candidates = refunds.unionByName(
        charges.join(refund_keys, _REFUND_MATCH_KEYS, "semi")
    )

    records = deduplicate_trips(candidates, *_REFUND_MATCH_KEYS, fare).withColumn(
        "n", lit(1)
    )
    numbered = with_running_totals(
        records, [*_REFUND_MATCH_KEYS, "fare_amount"], "trip_id", ["n"]
    )
    pairs = numbered.groupBy(*_REFUND_MATCH_KEYS, "running_n").agg(
        F.max(when(fare < 0, col("trip_id"))).alias("refund_trip_id"),
        F.max(when(fare > 0, col("trip_id"))).alias("charge_trip_id"),
        F.min(fare).alias("fare_amount"),
    )
    return pairs.filter(fare < 0).select("refund_trip_id", "charge_trip_id", fare)


def customer_spend_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unbilled trips, orphan bills, and mismatches between billed and metered amounts.

    Returns one row per affected trip, with a `status` and both amounts in cents. Trips whose bills
    sum to the metered amount, including split fares, are omitted.
    """
    return billing_discrepancies(
        *read_inputs(spark, data_dir, "taxi_trips", "customer_data")
    )


def stray_bill_matches(
    spark: SparkSession, data_dir: str, within: timedelta = BILLING_DELAY
) -> DataFrame:
    """Suggest a trip for each bill whose `trip_id` matches no meter record.

    Returns one row per orphan bill. An incorrect ID appears twice in the reconciliation, as an
    orphan bill and as an unbilled trip. Matching them resolves both and avoids double billing.
    """
    return match_orphan_bills(
        *read_inputs(spark, data_dir, "taxi_trips", "customer_data"), within
    )


def trip_reversal_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund record to the trip it reverses.

    Returns one row per refund, with its original charge or null. Exclude both records from demand
    and tip metrics, where they would otherwise count as two trips.
    """
    return match_refunds(read_input(spark, data_dir, "taxi_trips"))
