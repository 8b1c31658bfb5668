"""Classifier that predicts which card-paid trips receive a generous tip."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log1p

from hailstone.functions.clock import timestamp_ntz_literal, is_weekend
from hailstone.functions.numbers import is_finite, is_positive
from hailstone.functions.trips import CARD_PAYMENT, tip_ratio
from hailstone.learning.common import (
    TRAINING_END,
    area_under_roc,
    feature_hasher,
    fit_classifier,
    aggregate_examples,
    with_probability,
)
from hailstone.learning.registry import EvaluationResult, report_evaluation, save_model
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_input
from hailstone.sources.workspace import resolve_output_folder, materialize

GENEROUS_TIP_RATIO = 0.15
_BINARY_FEATURES = ("at_night", "in_morning", "on_weekend")
_CATEGORICAL_FEATURES = ("pickup_hour", "rate_code", "pickup_location_id")
_NUM_HASHED_FEATURES = 4096
_PRIOR_ROWS = 4.0


def with_tip_features(trips: DataFrame) -> DataFrame:
    """Add feature columns. To avoid target leakage, none uses the tip or the total including it."""
    hour = F.hour(PICKUP)
    return trips.withColumns(
        {
            "log_fare": log1p("fare_amount"),
            "pickup_hour": hour,
            "at_night": (~hour.between(5, 20)).cast("double"),
            "in_morning": hour.between(5, 11).cast("double"),
            "on_weekend": is_weekend(col(PICKUP)).cast("double"),
        }
    )


def predict_generous_tips(
    trips: DataFrame, model_dir: str, training_end: date = TRAINING_END
) -> EvaluationResult:
    """Train on card-paid trips before `training_end`, score the later ones, and save the model.

    Other payment types are excluded because cash tips are not recorded.
    """
    tip = col("tip_amount")
    card_trips = trips.filter(
        (col("payment_type") == CARD_PAYMENT)
        & col(PICKUP).isNotNull()
        & is_positive(col("fare_amount"))
        & is_finite(tip)
        & (tip >= 0)
    )
    is_generous = (F.round(tip_ratio(), 9) > GENEROUS_TIP_RATIO).alias("label")
    input_cols = PICKUP, "pickup_location_id", "rate_code", "fare_amount"
    is_train = col(PICKUP) < timestamp_ntz_literal(training_end)
    train_df, test_df = (
        with_tip_features(
            deduplicate_trips(card_trips.filter(split_filter), *input_cols, is_generous)
        )
        for split_filter in (is_train, ~is_train)
    )
    group_keys = [
        *_BINARY_FEATURES,
        *_CATEGORICAL_FEATURES,
        "label",
        floor(col("log_fare") * 2).alias("fare_class"),
    ]
    aggregated_df = aggregate_examples(train_df, group_keys, means=["log_fare"])
    hasher = feature_hasher(
        ["log_fare", *_BINARY_FEATURES], _CATEGORICAL_FEATURES, _NUM_HASHED_FEATURES
    )
    model = fit_classifier(aggregated_df, hasher, _PRIOR_ROWS)

    predictions = with_probability(
        model, test_df.withColumnRenamed("label", "is_generous")
    )
    predictions = materialize(
        predictions.select("trip_id", "is_generous", "probability")
    )
    evaluation = report_evaluation(
        "generous tips",
        predictions,
        area_under_roc=area_under_roc(predictions, "is_generous"),
    )
    save_model(model, model_dir, evaluation)
    return evaluation


def generous_tip_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train a classifier for tips above 15 percent on card-paid trips, and score later trips.

    Returns one row per card-paid trip from `training_end` on, with its label and predicted
    probability. Saves the model and logs its ROC AUC.
    """
    trips = read_input(spark, data_dir, "taxi_trips")
    model_dir = f"{resolve_output_folder(spark, output_dir)}/tip_model"
    return predict_generous_tips(trips, model_dir, training_end).rows
