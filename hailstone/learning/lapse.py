"""Churn model that predicts which customers will not ride in the next month."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    floor,
    log,
    log1p,
    when,
)

from hailstone.functions.clock import timestamp_ntz_literal
from hailstone.learning.common import (
    TRAINING_END,
    area_under_roc,
    fit_classifier,
    aggregate_examples,
    with_probability,
)
from hailstone.learning.registry import EvaluationResult, report_evaluation, save_model
from hailstone.operators.dedupe import get_customer_trips
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_inputs
from hailstone.sources.workspace import resolve_output_folder, materialize

HORIZON = timedelta(days=30)
_FEATURES = ["log_trips", "log_recent_trips", "log_days_idle", "log_rides_missed"]
_PRIOR_ROWS = 1.0


def build_churn_features(customer_trips: DataFrame, cutoff: date) -> DataFrame:
    """Build features as of `cutoff`, and the `lapsed` label, for customers who rode before it.

    `log_rides_missed` scales idle time by the customer's trip frequency: a week of inactivity is a
    strong signal for a daily rider, but not for a monthly one.
    """
    pickup = col(PICKUP)
    cutoff_ts = timestamp_ntz_literal(cutoff)
    prior_pickup = when(pickup < cutoff_ts, pickup)
    history = customer_trips.groupBy("customer_id").agg(
        count(prior_pickup).alias("trips_before"),
        count_if(prior_pickup >= timestamp_ntz_literal(cutoff - HORIZON)).alias(
            "recent_trips"
        ),
        datediff(cutoff_ts, F.max(prior_pickup)).alias("days_since_last"),
        datediff(F.max(prior_pickup), F.min(prior_pickup)).alias("days_active"),
        (
            ~bool_or(
                (pickup >= cutoff_ts)
                & (pickup < timestamp_ntz_literal(cutoff + HORIZON))
            )
        ).alias("lapsed"),
    )
    trips_per_day = col("trips_before") / (col("days_active") + 14)
    return history.filter(col("trips_before") > 0).withColumns(
        {
            "log_trips": log("trips_before"),
            "log_recent_trips": log1p("recent_trips"),
            "log_days_idle": log1p("days_since_last"),
            "log_rides_missed": log1p(col("days_since_last") * trips_per_day),
        }
    )


def predict_churn(
    trips: DataFrame, bills: DataFrame, model_dir: str, cutoff: date = TRAINING_END
) -> EvaluationResult:
    """Train and save a churn model, and score customers as of `cutoff`.

    Training uses a cutoff 30 days earlier, so all training labels are known by `cutoff`.
    """
    customer_trips = materialize(
        get_customer_trips(trips.filter(col(PICKUP).isNotNull()), bills, PICKUP)
    )
    train_df = build_churn_features(customer_trips, cutoff - HORIZON).withColumnRenamed(
        "lapsed", "label"
    )
    group_keys = [
        "label",
        *(floor(col(name) * 8).alias(f"{name}_class") for name in _FEATURES),
    ]
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = fit_classifier(
        aggregate_examples(train_df, group_keys, _FEATURES), assembler, _PRIOR_ROWS
    )

    predictions = with_probability(model, build_churn_features(customer_trips, cutoff))
    predictions = materialize(
        predictions.select(
            "customer_id", "trips_before", "days_since_last", "lapsed", "probability"
        )
    )
    evaluation = report_evaluation(
        "lapsing customers",
        predictions,
        area_under_roc=area_under_roc(predictions, "lapsed"),
    )
    save_model(model, model_dir, evaluation)
    return evaluation


def customer_lapse_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = TRAINING_END,
) -> DataFrame:
    """Predict which customers will not ride in the next month, to target retention efforts.

    Returns one row per customer who rode before `cutoff`, with the predicted probability and the
    actual outcome. Saves the model and logs its ROC AUC.
    """
    trips, bills = read_inputs(spark, data_dir, "taxi_trips", "customer_data")
    model_dir = f"{resolve_output_folder(spark, output_dir)}/lapse_model"
    return predict_churn(trips, bills, model_dir, cutoff).rows
