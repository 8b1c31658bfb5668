"""Measures and labels derived from the columns of a raw trip."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from hailstone.functions.clock import HOUR, to_epoch_seconds
from hailstone.schemas import DROPOFF, PICKUP

# Labels for the meter's payment codes. Any other code maps to UNKNOWN_PAYMENT.
PAYMENT_LABELS = {1: "Credit Card", 2: "Cash", 3: "No Charge", 4: "Disputed"}
UNKNOWN_PAYMENT = "Unknown"
CARD_PAYMENT = 1
# Payment codes for trips that generate no revenue.
UNPAID_PAYMENTS = (3, 4)

# Plausibility thresholds for meter records.
MIN_TRIP_SECONDS = 60
MAX_TRIP_SECONDS = 10_800
MAX_TRIP_KM = 200

# Maximum delay after dropoff for a bill to count as on time.
BILLING_DELAY = HOUR

TRIP_TOTALS_SCHEMA = (
    "trips bigint, seconds bigint, timed bigint, tip_ratios double, rated bigint"
)


def trip_duration() -> Column:
    """Return dropoff minus pickup, each truncated to whole seconds. May be negative."""
    return to_epoch_seconds(col(DROPOFF)) - to_epoch_seconds(col(PICKUP))


def distance_category() -> Column:
    """Bin the distance using inclusive upper bounds. NaN goes in the last bin; null stays null."""
    distance = col("trip_distance")
    return (
        when(distance <= 2, "0-2 km")
        .when(distance <= 5, "2-5 km")
        .when(distance > 5, ">5 km")
    )


def payment_label() -> Column:
    """Map the payment code to its label."""
    payment_type = col("payment_type")
    cases = (
        when(payment_type == code, label) for code, label in PAYMENT_LABELS.items()
    )
    return coalesce(*cases, lit(UNKNOWN_PAYMENT))


def tip_ratio() -> Column:
    """Return the tip-to-fare ratio (0.15, not 15), or null if the fare is zero."""
    return try_divide("tip_amount", "fare_amount")


def trip_totals() -> list[Column]:
    """Return TRIP_TOTALS_SCHEMA aggregates for enriched trips. Unlike means, they are additive."""
    return [
        count("trip_id").alias("trips"),
        F.sum("trip_duration").alias("seconds"),
        count("trip_duration").alias("timed"),
        F.sum("tip_percentage").alias("tip_ratios"),
        count("tip_percentage").alias("rated"),
    ]


def mean_duration() -> Column:
    """Compute the mean trip duration from the partial aggregates of `trip_totals`."""
    return try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_trip_duration")


def mean_tip_ratio() -> Column:
    """Compute the mean tip ratio from the partial aggregates of `trip_totals`."""
    return try_divide(F.sum("tip_ratios"), F.sum("rated")).alias("avg_tip_percentage")


def has_route() -> Column:
    """Return whether the pickup and dropoff location ids are both non-null."""
    return (
        col("pickup_location_id").isNotNull() & col("dropoff_location_id").isNotNull()
    )


def has_plausible_duration() -> Column:
    return trip_duration().between(MIN_TRIP_SECONDS, MAX_TRIP_SECONDS)


def has_plausible_distance() -> Column:
    return (col("trip_distance") > 0) & (col("trip_distance") <= MAX_TRIP_KM)


def is_plausible_trip() -> Column:
    """Return whether duration and distance are both within the plausibility thresholds."""
    return has_plausible_duration() & has_plausible_distance()
