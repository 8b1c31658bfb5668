"""Streaming billing results that late-arriving bills may revise.

Both jobs persist processed rows and recompute only the trips or customers affected by a batch.
Keyed streaming state would put all bills of a large account in one task, whereas a join on stored
bills can be split across tasks.
"""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from hailstone.functions.clock import microseconds
from hailstone.functions.numbers import to_cents_or_zero
from hailstone.functions.trips import BILLING_DELAY
from hailstone.marts.trips import HighValue
from hailstone.operators.dedupe import clean_bills, deduplicate_trips
from hailstone.operators.joins import (
    join_many_to_one,
    find_missing_rows,
    prune_for_join,
)
from hailstone.operators.running import with_running_totals
from hailstone.schemas import BILLS_SCHEMA, DROPOFF, TRIPS_SCHEMA
from hailstone.sources.inputs import stream_input
from hailstone.sources.tables import ParquetTable
from hailstone.sources.workspace import resolve_output_folder, materialize
from hailstone.streaming.runner import AVAILABLE_NOW, Pace, StreamConfig, start_stream

TRIP_ENDS_SCHEMA = f"trip_id bigint, {DROPOFF} timestamp_ntz"
MATCHED_BILLS_SCHEMA = f"{TRIP_ENDS_SCHEMA}, customer_id bigint, total_spent double, billed_at timestamp_ntz"
MILESTONES_SCHEMA = (
    "customer_id bigint, reached_at timestamp_ntz, bills bigint, spent_cents bigint"
)
# Per customer: bill count, total amount and latest billing timestamp.
BALANCES_SCHEMA = (
    "customer_id bigint, billed_at timestamp_ntz, bills bigint, cents bigint"
)


class MatchTables(NamedTuple):
    trips_seen: ParquetTable
    bills_seen: ParquetTable
    matched: ParquetTable
    unmatched: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "MatchTables":
        return cls(
            ParquetTable(
                spark, f"{root}/billing_trips_seen", TRIP_ENDS_SCHEMA, key=["trip_id"]
            ),
            ParquetTable(
                spark,
                f"{root}/billing_bills_seen",
                BILLS_SCHEMA,
                key=BILLS_SCHEMA.names,
            ),
            ParquetTable(spark, f"{root}/trips_billed", MATCHED_BILLS_SCHEMA),
            ParquetTable(
                spark, f"{root}/trips_unbilled", TRIP_ENDS_SCHEMA, key=["trip_id"]
            ),
        )

    def read(self) -> DataFrame:
        """Return one row per trip and on-time bill, plus one row per unmatched trip."""
        combined = self.matched.read().unionByName(
            self.unmatched.read(), allowMissingColumns=True
        )
        is_matched = col("billed_at").isNotNull().alias("is_matched")
        bill_columns = "customer_id", "total_spent", "billed_at"
        return combined.select("trip_id", DROPOFF, is_matched, *bill_columns)


class MilestoneTables(NamedTuple):
    bills_seen: ParquetTable
    milestones: ParquetTable
    balances: ParquetTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "MilestoneTables":
        return cls(
            ParquetTable(
                spark,
                f"{root}/customer_bills_seen",
                BILLS_SCHEMA,
                key=BILLS_SCHEMA.names,
            ),
            ParquetTable(
                spark,
                f"{root}/customer_milestones",
                MILESTONES_SCHEMA,
                key=["customer_id"],
            ),
            ParquetTable(
                spark, f"{root}/customer_balances", BALANCES_SCHEMA, key=["customer_id"]
            ),
        )


def match_timely_bills(
    trip_ends: DataFrame, bills: DataFrame, within: timedelta = BILLING_DELAY
) -> DataFrame:
    """Join bills to trip dropoffs, keeping those issued between dropoff and dropoff + `within`."""
    is_on_time = col("billed_at").between(col(DROPOFF), col(DROPOFF) + lit(within))
    return join_many_to_one(bills, trip_ends, "trip_id").filter(is_on_time)


def start_billing_match(
    trips: DataFrame,
    bills: DataFrame,
    tables: MatchTables,
    config: StreamConfig,
    within: timedelta = BILLING_DELAY,
) -> StreamingQuery:
    """Incrementally match trips to their on-time bills, regardless of which stream is ahead.

    New trips are joined to all bills, and new bills to earlier trips, so each pair is produced
    exactly once. A trip without a bill is immediately stored as unmatched, and that row is deleted
    when a matching bill arrives.
    """
    trips_seen, bills_seen, matched, unmatched = tables

    def merge_batch(batch: DataFrame, label: str) -> None:
        raw_trips = batch.filter("is_trip")
        raw_bills = batch.filter(~col("is_trip")).select(*BILLS_SCHEMA.names)
        trips_seen.append_missing(
            deduplicate_trips(raw_trips, DROPOFF), label, source=raw_trips
        )
        bills_seen.append_missing(raw_bills.distinct(), label, source=raw_bills)
        new_trips = trips_seen.read_label(label)
        new_bills = bills_seen.read_label(label)

        candidate_bills = prune_for_join(bills_seen.read(), new_trips, "trip_id")
        matches = match_timely_bills(new_trips, candidate_bills, within)
        if trips_seen.labels() != {label}:
            earlier_trips = trips_seen.read(without_label=label)
            candidate_trips = prune_for_join(earlier_trips, new_bills, "trip_id")
            matches = matches.union(
                match_timely_bills(candidate_trips, new_bills, within)
            )
        matched.append(matches, label)

        billed = matched.read_label(label).select(
            "trip_id", lit(True).alias("is_billed")
        )
        flagged_trips = new_trips.withColumn("is_new", lit(True))
        joined = flagged_trips.join(billed.distinct(), "trip_id", "full")
        changes = joined.filter(col("is_new").isNull() | col("is_billed").isNull())
        unmatched.merge(changes, delete_when=col("is_billed"), label=label)

    events = trips.select("trip_id", DROPOFF, lit(True).alias("is_trip")).unionByName(
        bills.withColumn("is_trip", lit(False)), allowMissingColumns=True
    )
    return start_stream(events, merge_batch, tables, config)


def milestones(bills: DataFrame, thresholds: HighValue = HighValue()) -> DataFrame:
    """Return the first time each customer's bills exceed both the trip and spending thresholds.

    `bills` must be deduplicated and have non-null `customer_id` and `billed_at`.
    """
    return _find_first_threshold_crossing(_to_balance_entries(bills), thresholds)


def _to_balance_entries(bills: DataFrame) -> DataFrame:
    """Project bills to the BALANCES_SCHEMA columns, so a balance can replace the bills it sums."""
    amount = to_cents_or_zero(col("total_spent")).alias("cents")
    return bills.select("customer_id", "billed_at", lit(1).alias("bills"), amount)


def _balance_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("bills", "cents")]


def _compute_balances(entries: DataFrame) -> DataFrame:
    return entries.groupBy("customer_id").agg(
        F.max("billed_at").alias("billed_at"), *_balance_aggregates()
    )


def _find_first_threshold_crossing(
    entries: DataFrame, thresholds: HighValue
) -> DataFrame:
    totals_by_time = entries.groupBy("customer_id", "billed_at").agg(
        *_balance_aggregates()
    )
    with_position = totals_by_time.withColumn(
        "position", microseconds(col("billed_at"))
    )
    qualifying = with_running_totals(
        with_position, ["customer_id"], "position", ["bills", "cents"]
    ).filter(
        (col("running_bills") > thresholds.trips)
        & (col("running_cents") > round(thresholds.spent * 100))
    )
    return qualifying.groupBy("customer_id").agg(
        F.min("billed_at").alias("reached_at"),
        F.min("running_bills").alias("bills"),
        min_by("running_cents", "billed_at").alias("spent_cents"),
    )


def start_milestones(
    bills: DataFrame,
    tables: MilestoneTables,
    config: StreamConfig,
    thresholds: HighValue = HighValue(),
) -> StreamingQuery:
    """Incrementally update customer milestones; a late bill or refund may move or delete one.

    New bills are added to the customer's stored balance. Billing history is reread only for
    customers with an out-of-order bill, and only if it could change the result.
    """

    def merge_batch(batch: DataFrame, label: str) -> None:
        new_bills = clean_bills(batch)
        if not tables.bills_seen.is_unwritten():
            new_bills = find_missing_rows(
                new_bills, tables.bills_seen.read(), BILLS_SCHEMA.names, source=batch
            )
        # Each file covers one batch's narrow trip range; sorting clusters each customer into a few pages.
        tables.bills_seen.append(new_bills.sortWithinPartitions("customer_id"), label)
        # Write balances last so that a retried batch reads their pre-batch values.
        if tables.balances.is_unwritten():
            stored_bills = tables.bills_seen.read()
            tables.milestones.replace(milestones(stored_bills, thresholds), label)
            tables.balances.merge(
                _compute_balances(_to_balance_entries(stored_bills)), label=label
            )
            return
        new_entries = _to_balance_entries(tables.bills_seen.read_label(label))
        opening_balances = materialize(
            tables.balances.lookup(new_entries.select("customer_id"))
        )
        _recompute_milestones(tables, new_entries, opening_balances, thresholds, label)
        tables.balances.merge(
            _compute_balances(opening_balances.union(new_entries)), label=label
        )

    return start_stream(bills, merge_batch, tables, config)


def _recompute_milestones(
    tables: MilestoneTables,
    new_entries: DataFrame,
    opening_balances: DataFrame,
    thresholds: HighValue,
    label: str,
) -> None:
    """Recompute the milestones that `new_entries` could affect."""
    batch_stats = new_entries.groupBy("customer_id").agg(
        F.min("billed_at").alias("earliest"), count("*").alias("added")
    )
    stored_milestones = tables.milestones.read_near(new_entries, "customer_id")
    # Bills dated after a milestone cannot change it, so high-volume accounts are rarely recomputed.
    affected_customers = materialize(
        batch_stats.join(opening_balances, "customer_id", "left")
        .filter(col("added") + coalesce("bills", lit(0)) > thresholds.trips)
        .join(
            stored_milestones.select("customer_id", "reached_at"), "customer_id", "left"
        )
        .filter(col("reached_at").isNull() | (col("earliest") <= col("reached_at")))
        .select("customer_id", (col("earliest") < col("billed_at")).alias("is_late"))
    )
    out_of_order_customers = affected_customers.filter("is_late")
    in_order_customers = affected_customers.filter(~col("is_late").eqNullSafe(True))
    entries = opening_balances.union(new_entries).join(
        in_order_customers, "customer_id", "semi"
    )
    if not out_of_order_customers.isEmpty():
        history = tables.bills_seen.lookup(out_of_order_customers.select("customer_id"))
        entries = entries.union(_to_balance_entries(history))
    updated_milestones = _find_first_threshold_crossing(entries, thresholds)
    tables.milestones.replace_keys(
        affected_customers.select("customer_id"), updated_milestones, label
    )


def stream_trip_billing_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    within: timedelta = BILLING_DELAY,
) -> DataFrame:
    """Join the trip and billing streams, flagging trips not billed on time (one hour by default).

    Returns one row per trip and bill issued at most `within` after dropoff, plus one row per
    unmatched trip for billing follow-up. Either stream may be ahead of the other.
    """
    root = resolve_output_folder(spark, output_dir)
    trips = stream_input(spark, data_dir, "taxi_trips", TRIPS_SCHEMA)
    bills = stream_input(spark, data_dir, "customer_data", BILLS_SCHEMA)
    tables = MatchTables.at(spark, root)
    config = pace.run_for(root, "trips_billed")
    start_billing_match(trips, bills, tables, config, within).awaitTermination()
    return tables.read()


def stream_customer_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    trips: int = HighValue.trips,
    spent: float = HighValue.spent,
) -> DataFrame:
    """Stream bills and return when each customer first exceeded the high-value thresholds.

    Returns one row per customer with more than `trips` bills that sum to more than `spent`, used
    to trigger a reward. A late-arriving bill may move or delete a milestone.
    """
    root = resolve_output_folder(spark, output_dir)
    bills = stream_input(spark, data_dir, "customer_data", BILLS_SCHEMA)
    tables = MilestoneTables.at(spark, root)
    config = pace.run_for(root, "milestones")
    start_milestones(bills, tables, config, HighValue(trips, spent)).awaitTermination()
    return tables.milestones.read()
