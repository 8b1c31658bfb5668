"""Customer reports: profiles, RFM scores, cohorts, journeys and linked accounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    least,
    lit,
    mode,
    struct,
    trunc,
    when,
)

from hailstone.functions.clock import HOUR, microseconds, to_epoch_seconds
from hailstone.functions.numbers import to_cents, is_positive, sum_or_zero
from hailstone.functions.trips import (
    has_plausible_duration,
    payment_label,
    tip_ratio,
    trip_duration,
)
from hailstone.ingest.enrich import with_zone_name
from hailstone.marts.trips import HighValue, customer_totals
from hailstone.operators.components import connected_components
from hailstone.operators.dedupe import (
    get_customer_trips,
    clean_bills,
    deduplicate_trips,
)
from hailstone.operators.joins import (
    has_hot_key,
    hot_keys,
    join_many_to_one,
    partition_by_size,
    partition_unless_skewed,
)
from hailstone.operators.quantiles import count_values, quantile
from hailstone.operators.running import with_running_totals
from hailstone.operators.temporal import build_partial_sessions, with_previous_end
from hailstone.schemas import DROPOFF, PICKUP, ROUTE
from hailstone.sources.inputs import read_input, read_inputs
from hailstone.sources.workspace import materialize

SCORE_BUCKETS = 5
HIGH_TIP_THRESHOLDS = HighValue(tip_ratio=0.15)
# Session gap: a longer stop between two rides starts a new journey.
MAX_STOP = HOUR


def high_value_profiles(
    trips: DataFrame,
    bills: DataFrame,
    zones: DataFrame,
    thresholds: HighValue = HIGH_TIP_THRESHOLDS,
) -> DataFrame:
    """Profile high-value customers by average party size and most common pickup zone and payment.

    `mode` keeps one counter per zone or payment type, so memory use is low even for large accounts.
    """
    rides = deduplicate_trips(
        trips, "pickup_location_id", "payment_type", tip_ratio().alias("tip_percentage")
    )
    customers = customer_totals(
        rides,
        bills,
        avg("passenger_count").alias("avg_passengers"),
        mode("pickup_location_id", deterministic=True).alias("usual_location_id"),
        mode(payment_label(), deterministic=True).alias("usual_payment"),
    )
    high_value_customers = customers.filter(
        thresholds.exceeded(F.round("avg_tip_percentage", 9))
    )
    profiles = with_zone_name(
        high_value_customers, zones, "usual_location_id", "usual_zone_name"
    )
    return profiles.select(*profiles.drop("usual_payment").columns, "usual_payment")


def value_scores(bills: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and spend quintiles (1 to 5) and spend rank.

    Avoids a single-partition sort of customers: a score is 1 plus the number of exact quintile
    boundaries that the value exceeds, and ranks come from running counts over distinct amounts.
    """
    partitioned_bills = partition_unless_skewed(
        bills, "trip_id", hot_keys(bills, "trip_id")
    )
    customers = materialize(
        clean_bills(partitioned_bills)
        .groupBy("customer_id")
        .agg(
            F.max("billed_at").alias("last_billed_at"),
            count_distinct("trip_id").alias("trips"),
            sum_or_zero(to_cents(col("total_spent"))).alias("spent_cents"),
        )
    )
    measures = {
        "recency_score": microseconds(col("last_billed_at")),
        "frequency_score": col("trips"),
        "spend_score": col("spent_cents"),
    }
    values = customers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    running_counts = with_running_totals(
        count_values(values, "score", "value"), ["score"], "value", ["n"]
    )
    quintiles = array(
        *(quantile("value", step, SCORE_BUCKETS) for step in range(1, SCORE_BUCKETS))
    )
    bounds = dict(running_counts.groupBy("score").agg(quintiles).collect())

    def compute_score(name: str) -> Column:
        exceeded = (
            (measures[name] > bound).cast("int") for bound in bounds.get(name, [])
        )
        return sum(exceeded, lit(1)).alias(name)

    ranks = running_counts.filter(col("score") == "spend_score").select(
        col("value").alias("spent_cents"),
        (col("total_n") - col("running_n") + 1).alias("spend_rank"),
    )
    return join_many_to_one(customers, ranks, "spent_cents").select(
        *customers.columns, *map(compute_score, measures), "spend_rank"
    )


def cohort_retention(bills: DataFrame) -> DataFrame:
    """Compute weekly retention and spend for customer cohorts defined by first billing week."""
    weekly_spend = (
        clean_bills(bills)
        .groupBy(
            "customer_id", trunc(col("billed_at").cast("date"), "week").alias("week")
        )
        .agg(F.sum("total_spent").alias("spent"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    cohorts = weekly_spend.groupBy("cohort_week", weeks_since).agg(
        count("*").alias("active_customers"), sum_or_zero("spent").alias("spent")
    )
    # Every customer is active in their first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "spent",
    )


def journeys(
    trips: DataFrame, bills: DataFrame, max_stop: timedelta = MAX_STOP
) -> DataFrame:
    """Sessionize each customer's paid rides into journeys, splitting on gaps over `max_stop`.

    Few of a customer's rides start close enough together to benefit from partial aggregation, so
    rides are shuffled once by customer and all later steps reuse that partitioning. Only hot keys,
    which would overload a task, are pre-aggregated.
    """
    paid_trips = trips.filter(
        is_positive(col("fare_amount")) & (col(DROPOFF) >= col(PICKUP))
    )
    rides = get_customer_trips(paid_trips, bills, PICKUP, DROPOFF, *ROUTE)
    hot_customers = hot_keys(bills.dropna(subset="customer_id"), "customer_id")
    bill_count = bills.count()
    if not hot_customers:
        return _sessionize_rides(
            partition_by_size(rides, ["customer_id"], bill_count), max_stop
        )

    # Materialize so the skewed and non-skewed branches do not each recompute the join.
    rides = materialize(rides)
    is_hot = has_hot_key(rides, "customer_id", hot_customers)
    non_skewed = partition_by_size(rides.filter(~is_hot), ["customer_id"], bill_count)
    return _sessionize_rides(non_skewed, max_stop).union(
        _sessionize_rides(rides.filter(is_hot), max_stop)
    )


def _sessionize_rides(rides: DataFrame, max_stop: timedelta) -> DataFrame:
    partial_sessions = build_partial_sessions(
        rides,
        ["customer_id"],
        (PICKUP, DROPOFF),
        max_stop,
        count("*").alias("legs"),
        F.min(struct(PICKUP, "trip_id", "pickup_location_id")).alias("first_leg"),
        F.max(struct(PICKUP, "trip_id", "dropoff_location_id")).alias("last_leg"),
    )
    return partial_sessions.groupBy(
        "customer_id", col("session_no").alias("journey_no")
    ).agg(
        F.min("piece_start").alias("started_at"),
        F.max("piece_end").alias("ended_at"),
        F.sum("legs").alias("legs"),
        F.min("first_leg")["pickup_location_id"].alias("from_location_id"),
        F.max("last_leg")["dropoff_location_id"].alias("to_location_id"),
    )


def shared_accounts(trips: DataFrame, bills: DataFrame) -> DataFrame:
    """Return customers who were billed for overlapping rides.

    Only paid rides with a plausible duration are included. `overlap_seconds` is the total ride time
    minus the length of the union of the ride intervals. Rides with identical start and end times
    are pre-aggregated into one row to limit skew from large accounts.
    """
    paid_trips = trips.filter(
        is_positive(col("fare_amount")) & has_plausible_duration()
    )
    rides = get_customer_trips(paid_trips, bills, PICKUP, DROPOFF)
    intervals = materialize(count_values(rides, "customer_id", PICKUP, DROPOFF))

    # An interval's first ride may overlap earlier intervals; extra rides fully overlap the first.
    overlaps_previous = col(PICKUP) < col("previous_end")
    extra_rides = col("n") - 1
    first_ride_overlap = to_epoch_seconds(
        least(DROPOFF, "previous_end")
    ) - to_epoch_seconds(col(PICKUP))
    overlap_count = when(overlaps_previous, 1).otherwise(0) + extra_rides
    overlap_seconds = (
        when(overlaps_previous, first_ride_overlap).otherwise(0)
        + extra_rides * trip_duration()
    )
    return (
        with_previous_end(
            intervals, ["customer_id"], (PICKUP, DROPOFF), tie_breaker=DROPOFF
        )
        .groupBy("customer_id")
        .agg(
            F.sum("n").alias("rides"),
            F.sum(overlap_count).alias("overlapping_rides"),
            F.sum(overlap_seconds).alias("overlap_seconds"),
            F.min(when(overlap_count > 0, col(PICKUP))).alias("first_overlap_at"),
        )
        .filter(col("overlapping_rides") > 0)
    )


def account_groups(bills: DataFrame) -> DataFrame:
    """Group customers into the connected components of the split-fare graph.

    Each payer of a trip is linked only to the trip's lowest customer ID. This gives the same
    components as linking every pair, with just one edge per payer.
    """
    customer_bills = bills.filter(col("customer_id").isNotNull())
    shared_trips = (
        customer_bills.groupBy("trip_id")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(col("lowest") < col("highest"))
    )
    edges = join_many_to_one(customer_bills, shared_trips, "trip_id").select(
        "customer_id", "lowest"
    )
    components = connected_components(edges.toDF("src", "dst")).toDF(
        "customer_id", "component"
    )

    members = materialize(
        customer_bills.distinct()
        .groupBy("customer_id")
        .agg(F.sum("total_spent").alias("spent"))
        .join(components, "customer_id", "left")
        .withColumn("component", coalesce("component", "customer_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        sum_or_zero("spent").alias("group_spent"),
    )
    return join_many_to_one(members, groups, "component").drop("component", "spent")


def high_value_customer_profiles(
    spark: SparkSession, data_dir: str, thresholds: HighValue = HIGH_TIP_THRESHOLDS
) -> DataFrame:
    """Profile high-value customers, using a default tip threshold of 15 percent.

    Returns one row per customer above the `thresholds`, with their most common zone and payment
    type and their average party size, for targeting offers.
    """
    trips, bills, zones = read_inputs(
        spark, data_dir, "taxi_trips", "customer_data", "zones"
    )
    return high_value_profiles(trips, bills, zones, thresholds)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM).

    Returns one row per customer. Scores are quintiles across all customers, so unlike fixed
    thresholds they remain meaningful as the business grows.
    """
    return value_scores(read_input(spark, data_dir, "customer_data"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention for weekly cohorts of new customers.

    Returns one row per cohort and activity week, with active customers and spend, for comparing
    retention between newer and older cohorts.
    """
    return cohort_retention(read_input(spark, data_dir, "customer_data"))


def customer_journeys(
    spark: SparkSession, data_dir: str, max_stop: timedelta = MAX_STOP
) -> DataFrame:
    """Sessionize each customer's consecutive rides into journeys.

    Returns one row per customer and journey, with its overall origin and destination. A gap longer
    than `max_stop` starts a new journey.
    """
    return journeys(
        *read_inputs(spark, data_dir, "taxi_trips", "customer_data"), max_stop
    )


def customer_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts billed for concurrent rides, which one person could not have taken.

    Returns one row per such customer. Frequent overlaps indicate a corporate account or shared
    card, which should not be ranked with individual customers. A single overlap is more likely a
    bill assigned to the wrong trip.
    """
    return shared_accounts(*read_inputs(spark, data_dir, "taxi_trips", "customer_data"))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customer accounts that are connected through split fares.

    Returns one row per customer, with their group's size and total spend, so that value can be
    measured per household or company.
    """
    return account_groups(read_input(spark, data_dir, "customer_data"))
