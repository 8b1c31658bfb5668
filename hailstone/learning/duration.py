"""Trip duration prediction from features available at pickup."""

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    log1p,
    when,
)

from hailstone.functions.clock import (
    HOUR,
    hour_start,
    timestamp_ntz_literal,
    is_weekend,
)
from hailstone.functions.trips import (
    MAX_TRIP_SECONDS,
    MIN_TRIP_SECONDS,
    is_plausible_trip,
    trip_duration,
)
from hailstone.learning.common import (
    TRAINING_END,
    feature_hasher,
    aggregate_examples,
    prepare_training_set,
)
from hailstone.learning.registry import EvaluationResult, report_evaluation, save_model
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.operators.joins import broadcast_if_small
from hailstone.reports.weather_feed import classify_wet_hours
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_inputs
from hailstone.sources.workspace import (
    checkpoint_rows,
    resolve_output_folder,
    materialize,
)

_NUMERIC_FEATURES = ("log_km", "log_km_squared", "log_rain")
_CATEGORICAL_FEATURES = ("time_of_week", "rate_code", "pickup_location_id")
_NUM_HASHED_FEATURES = 1024
_PRIOR_ROWS = 3.0
_LOG_LIMITS = (math.log(MIN_TRIP_SECONDS), math.log(MAX_TRIP_SECONDS))


def with_duration_features(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the model's feature columns, using the weather of the last full hour before pickup."""
    lagged_weather = classify_wet_hours(readings).select(
        (col("hour_start") + lit(HOUR)).alias("hour_start"),
        col("is_wet").cast("double").alias("was_wet"),
        log1p(greatest("peak", lit(0.0))).alias("log_rain"),
    )
    log_km = log1p("trip_distance")
    features = trips.withColumns(
        {
            "hour_start": hour_start(col(PICKUP)),
            "log_km": log_km,
            "log_km_squared": log_km**2,
            "time_of_week": hour(PICKUP)
            + when(is_weekend(col(PICKUP)), 24).otherwise(0),
        }
    )
    return features.join(
        broadcast_if_small(checkpoint_rows(lagged_weather)), "hour_start", "left"
    )


def fit_duration_model(features: DataFrame) -> PipelineModel:
    """Fit a ridge regression of log `actual_seconds` in a single pass over the rows.

    The log transform makes the effects of rush hours, rain and slow zones multiplicative, and
    limits the influence of outliers.
    """
    labelled = features.withColumn("label", log("actual_seconds"))
    keys = [
        *_CATEGORICAL_FEATURES,
        "was_wet",
        floor(col("log_km") * 4).alias("distance_class"),
    ]
    aggregated = aggregate_examples(labelled, keys, means=[*_NUMERIC_FEATURES, "label"])
    examples, total_weight = prepare_training_set(aggregated, guesses=_LOG_LIMITS)
    hasher = feature_hasher(
        [*_NUMERIC_FEATURES, "was_wet"], _CATEGORICAL_FEATURES, _NUM_HASHED_FEATURES
    )
    regression = GeneralizedLinearRegression(
        weightCol="weight", regParam=_PRIOR_ROWS / total_weight
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(examples))])


def with_predicted_seconds(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, clamped to the duration range allowed in training."""
    lower, upper = map(lit, _LOG_LIMITS)
    seconds = exp(least(greatest("prediction", lower), upper)).alias(
        "predicted_seconds"
    )
    return model.transform(features).select(*features.columns, seconds)


def predict_durations(
    trips: DataFrame,
    readings: DataFrame,
    model_dir: str,
    training_end: date = TRAINING_END,
) -> EvaluationResult:
    """Train on the plausible trips before `training_end`, score the rest and save the model.

    Reports mean absolute error alongside a baseline that always predicts the training median.
    """
    valid_trips = deduplicate_trips(
        trips.filter(is_plausible_trip()),
        PICKUP,
        "pickup_location_id",
        "trip_distance",
        "rate_code",
        trip_duration().alias("actual_seconds"),
    )
    features = with_duration_features(materialize(valid_trips), readings)
    is_train = col(PICKUP) < timestamp_ntz_literal(training_end)
    model = fit_duration_model(features.filter(is_train))

    scored = with_predicted_seconds(model, features.filter(~is_train))
    scored = materialize(
        scored.select("trip_id", "actual_seconds", "predicted_seconds")
    )
    # Plausible durations have few distinct values, so their exact median needs little memory.
    median = features.filter(is_train).agg(F.median("actual_seconds")).first()[0]
    actual = col("actual_seconds")
    errors = scored.agg(
        avg(F.abs(actual - col("predicted_seconds"))).alias("mean_error_seconds"),
        avg(F.abs(actual - median)).alias("baseline_error_seconds"),
    )
    evaluation = report_evaluation("trip durations", scored, **errors.first().asDict())
    save_model(model, model_dir, evaluation)
    return evaluation


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train a trip duration model on distance, zones, time and weather, and score holdout trips.

    Returns one row per plausible trip on or after `training_end`, with its actual and predicted
    seconds. The model is saved for estimating arrival times at pickup, and its error is logged.
    """
    trips, readings = read_inputs(spark, data_dir, "taxi_trips", "weather_history")
    model_dir = f"{resolve_output_folder(spark, output_dir)}/duration_model"
    return predict_durations(trips, readings, model_dir, training_end).rows
