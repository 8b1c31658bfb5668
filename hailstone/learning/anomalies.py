"""Anomaly scoring of trips against their peer groups, to detect meter faults and fraud.

Fixed rules check one column at a time, so a fare of 90 passes even for a two-kilometre trip. Each
signal here is therefore a ratio or is evaluated per route, and is compared with its peer group's
median and quartiles, which are robust to outliers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log,
    log2,
    rint,
    sqrt,
    stack,
    when,
    xxhash64,
)

from hailstone.functions.numbers import is_finite, is_positive
from hailstone.functions.trips import has_route, trip_duration
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.operators.quantiles import count_values, quantile
from hailstone.operators.running import with_window_totals
from hailstone.schemas import ROUTE
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import checkpoint_rows, materialize

# Peer groups with fewer trips are unreliable and fall back to the statistics over all trips.
MIN_PEERS = 20
# Deviation assigned to a signal with impossible inputs, such as a negative distance.
IMPOSSIBLE_DEVIATION = 10.0
# Log values are quantised to hundredths, which keeps cardinality low regardless of group size.
_QUANTISATION_SCALE = 100
# Sentinel for a value with no logarithm; lower than any valid quantised value.
_IMPOSSIBLE_STEPS = -1_000_000
_MIN_SPREAD_STEPS = 8
_IQR_PER_STDDEV = 1.349
# Approximate kilometre equivalents of the per-minute charge and the base fare.
_KM_PER_MINUTE, _KM_PER_START = 0.25, 2.0


class _Signal(NamedTuple):
    """An anomaly signal: `value` is positive for any valid trip; `peers` is the peer group key."""

    value: Column
    peers: Column


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each trip's `anomaly_score`, its `main_signal` and the deviation of every signal.

    A deviation is a robust z-score, or null if an input is missing. The score is the L2 norm of
    the deviations: about 2 for a typical trip, and worth investigating from about 6. Refunds are
    scored on their absolute amounts.
    """
    amount_cols = "fare_amount", "tip_amount", "extra", "tolls_amount", "total_amount"
    input_cols = *ROUTE, "rate_code", "payment_type", "trip_distance", *amount_cols
    deduped = deduplicate_trips(trips, *input_cols, trip_duration().alias("seconds"))
    signals = _signals()
    values = deduped.select(
        "trip_id",
        *(signal.value.alias(name) for name, signal in signals.items()),
        *(
            signal.peers.cast("long").alias(f"{name}_peers")
            for name, signal in signals.items()
        ),
    )
    quantised = materialize(
        values.withColumns({name: _quantise(col(name)) for name in signals})
    )
    stats = checkpoint_rows(_compute_peer_stats(quantised, list(signals)))
    global_stats = {
        row.signal: row for row in stats.filter(col("peers").isNull()).collect()
    }
    peer_stats = broadcast_if_small(
        stats.filter(col("trips") >= MIN_PEERS).drop("trips")
    )

    scored = quantised
    for name in signals:
        steps = col(name)
        fallback = global_stats.get(name, {"centre": None, "spread": None})
        centre = coalesce("centre", lit(fallback["centre"]))
        spread = coalesce("spread", lit(fallback["spread"]))
        deviation = when(steps == _IMPOSSIBLE_STEPS, IMPOSSIBLE_DEVIATION).otherwise(
            (steps - centre) / spread
        )
        scored = (
            scored.withColumns({"signal": lit(name), "peers": col(f"{name}_peers")})
            .join(peer_stats, ["signal", "peers"], "left")
            .withColumn(name, deviation)
            .drop(*peer_stats.columns)
        )

    abs_z_scores = {name: F.abs(coalesce(name, lit(0.0))) for name in signals}
    score = sqrt(sum(z * z for z in abs_z_scores.values()))
    max_z = greatest(*abs_z_scores.values())
    top_signals = (
        when((z == max_z) & (z > 0), name) for name, z in abs_z_scores.items()
    )
    return scored.select(
        "trip_id",
        score.alias("anomaly_score"),
        coalesce(*top_signals).alias("main_signal"),
        *(col(name).alias(f"{name}_deviation") for name in signals),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every trip from its distance, duration, fare, tip and route.

    Returns one row per trip, with the signal that contributes most to its score. Sort by score to
    find the meter faults and fraud that fixed rules miss.
    """
    return score_anomalies(read_input(spark, data_dir, "taxi_trips"))


def _signals() -> dict[str, _Signal]:
    km = col("trip_distance")
    minutes = col("seconds") / 60
    fare = F.abs("fare_amount")
    tip = F.abs("tip_amount")
    equivalent_km = _KM_PER_START + F.abs(km) + _KM_PER_MINUTE * F.abs(minutes)
    itemised_total = fare + tip + F.abs("extra") + F.abs("tolls_amount")
    distance_bin = floor(log2(when(is_finite(km), km)))
    return {
        "fare": _Signal(fare / equivalent_km, col("rate_code")),
        "speed": _Signal(when(minutes <= 0, 0.0).otherwise(km / minutes), distance_bin),
        "route_distance": _Signal(km, when(has_route(), xxhash64(*ROUTE))),
        "tip": _Signal(1 + tip / (fare + 1), col("payment_type")),
        "total": _Signal((F.abs("total_amount") + 1) / (itemised_total + 1), lit(None)),
    }


def _quantise(value: Column) -> Column:
    steps = rint(log(value) * _QUANTISATION_SCALE).cast("int")
    return when(is_positive(value), steps).when(value.isNotNull(), _IMPOSSIBLE_STEPS)


def _compute_peer_stats(quantised: DataFrame, signals: list[str]) -> DataFrame:
    """Compute each signal's median and scaled IQR per peer group and globally (null `peers`)."""
    keys = ["signal", "peers"]
    stack_args = (arg for name in signals for arg in (lit(name), f"{name}_peers", name))
    unpivoted = quantised.select(
        stack(lit(len(signals)), *stack_args).alias(*keys, "steps")
    )
    counts = (
        count_values(unpivoted.filter(col("steps") > _IMPOSSIBLE_STEPS), *keys, "steps")
        .withColumn("peers", explode(array_distinct(array("peers", lit(None)))))
        .groupBy(*keys, "steps")
        .agg(F.sum("n").alias("n"))
    )
    spread = (quantile("steps", 3, 4) - quantile("steps", 1, 4)) / _IQR_PER_STDDEV
    return (
        with_window_totals(counts, keys, "steps", ["n"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("trips"),
            quantile("steps", 1, 2).alias("centre"),
            greatest(spread, lit(_MIN_SPREAD_STEPS)).alias("spread"),
        )
    )
