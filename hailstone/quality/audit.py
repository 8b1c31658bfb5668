"""Audit the effect of corrections on trips, before or after they are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct, when

from hailstone.functions.numbers import to_cents_or_zero
from hailstone.ingest.corrections import is_withdrawal, latest_corrections
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import MAX_BROADCAST_IDS, broadcast_if_small
from hailstone.schemas import METER_COLUMNS
from hailstone.sources.inputs import read_inputs
from hailstone.sources.workspace import materialize


def correction_effects(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compare each corrected trip's latest correction with its original meter record.

    `effect` is `added`, `changed`, `unchanged`, `removed` or `nothing_to_remove`. For a changed
    trip, `changed_columns` lists the columns that differ. Only trips with corrections are shuffled.
    """
    latest = materialize(latest_corrections(corrections, *METER_COLUMNS))
    corrected_ids = broadcast_if_small(latest.select("trip_id"), MAX_BROADCAST_IDS)
    originals = deduplicate_trips(
        trips.join(corrected_ids, "trip_id", "semi"), *METER_COLUMNS
    )
    joined = latest.join(
        originals.select("trip_id", struct(*METER_COLUMNS).alias("original")),
        "trip_id",
        "left",
    )

    original = col("original")
    differences = (
        when(~original[name].eqNullSafe(col(name)), name) for name in METER_COLUMNS
    )
    effect = (
        when(is_withdrawal() & original.isNull(), "nothing_to_remove")
        .when(is_withdrawal(), "removed")
        .when(original.isNull(), "added")
        .when(col("differences") == "", "unchanged")
        .otherwise("changed")
    )
    corrected_cents = to_cents_or_zero(when(~is_withdrawal(), col("total_amount")))
    return joined.withColumn("differences", concat_ws(",", *differences)).select(
        "trip_id",
        "correction_id",
        "issued_at",
        effect.alias("effect"),
        when(effect == "changed", col("differences")).alias("changed_columns"),
        (corrected_cents - to_cents_or_zero(original["total_amount"])).alias(
            "total_change_cents"
        ),
    )


def trip_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit what each trip's latest correction changed and its effect on the total amount.

    Returns one row per corrected trip. No-op corrections, and withdrawals of trips that appear in
    no source file, indicate a fault in the upstream system that issues them.
    """
    return correction_effects(
        *read_inputs(spark, data_dir, "taxi_trips", "trip_corrections")
    )
