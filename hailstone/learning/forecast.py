"""Weekly forecast of hourly pickups per zone."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    hour,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
)

from hailstone.functions.clock import (
    HOUR,
    timestamp_ntz_literal,
    is_weekend,
    add_hours,
    to_epoch_seconds,
)
from hailstone.functions.numbers import sum_or_zero
from hailstone.learning.registry import EvaluationResult, report_evaluation
from hailstone.reports.demand import hourly_zone_pickups
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_inputs
from hailstone.sources.tables import store
from hailstone.sources.workspace import (
    checkpoint_rows,
    resolve_output_folder,
    materialize,
)

FORECAST_START = datetime(2023, 4, 24)
WEEK_HOURS = 168
WEEK = WEEK_HOURS * HOUR
BACKTEST_WEEKS = 4
# Exponential decay factor: the weight of each week relative to the following week.
WEEKLY_DECAY = 0.9
# Smoothing prior: at this many trips, a zone's time-of-day pattern weighs as much as the city's.
PRIOR_TRIPS = 20.0


def forecast_week(
    trips: DataFrame, zones: DataFrame, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast the 168 hours from `start` per zone, alongside actual and previous-week counts.

    Counts for a single zone and hour are too sparse to model directly. The forecast is therefore
    the recent citywide count for that hour of the week, times the zone's share of all pickups,
    times a time-of-day factor for the zone that shrinks towards 1 when it has few trips.
    """
    return forecast_from_counts(
        materialize(_count_hourly_pickups(trips, start)), zones, start
    )


def forecast_from_counts(
    hourly_counts: DataFrame, zones: DataFrame, start: datetime
) -> DataFrame:
    """Like `forecast_week`, but takes `trips` counts per `pickup_location_id` and `hour_start`."""
    weighted_counts = _with_week_offsets(hourly_counts, start)
    zone_counts = checkpoint_rows(_aggregate_by_hour_of_week(weighted_counts))
    history = col("history")
    total_history, effective_weeks = _compute_effective_history(weighted_counts)
    city_counts = zone_counts.groupBy("hour_no").agg(
        F.sum(history).alias("city_history")
    )

    hour_no = explode(sequence(lit(0), lit(WEEK_HOURS - 1))).alias("hour_no")
    grid = (
        zones.select("zone_id", hour_no)
        .join(zone_counts, ["zone_id", "hour_no"], "left")
        .join(city_counts, "hour_no", "left")
        .fillna(0)
        .withColumn(
            "hour_start", add_hours(timestamp_ntz_literal(start), col("hour_no"))
        )
    )
    zone_window = Window.partitionBy("zone_id")
    slot_window = Window.partitionBy(
        "zone_id", is_weekend(col("hour_start")), hour("hour_start")
    )
    expected = (
        col("city_history") * F.sum(history).over(zone_window) / (total_history or 1)
    )
    slot_observed = F.sum(history).over(slot_window)
    slot_expected = F.sum("expected").over(slot_window)
    seasonal_factor = (slot_observed + PRIOR_TRIPS) / (slot_expected + PRIOR_TRIPS)
    return grid.withColumn("expected", expected).select(
        "zone_id",
        "hour_start",
        "actual_trips",
        "week_before_trips",
        (col("expected") * seasonal_factor / effective_weeks).alias("forecast_trips"),
    )


def store_forecast(forecast: DataFrame, path: str) -> EvaluationResult:
    """Write a forecast and report its RMSE against a baseline that repeats the previous week."""
    stored_df = store(forecast, path)
    return report_evaluation(
        "demand forecast", stored_df, **stored_df.agg(*_rmse_columns()).first().asDict()
    )


def backtest(
    trips: DataFrame,
    zones: DataFrame,
    last_start: datetime = FORECAST_START,
    weeks: int = BACKTEST_WEEKS,
) -> DataFrame:
    """Forecast several past weeks, each from earlier pickups only, and evaluate them per borough.

    Trips are read and aggregated once, regardless of the number of weeks.
    """
    week_starts = [last_start - weeks_ago * WEEK for weeks_ago in range(weeks)]
    hourly_counts = materialize(_count_hourly_pickups(trips, last_start))
    forecasts = (
        forecast_from_counts(hourly_counts, zones, start).withColumn(
            "week_start", timestamp_ntz_literal(start)
        )
        for start in week_starts
    )
    totals = (F.sum(name).alias(name) for name in ("actual_trips", "forecast_trips"))
    return (
        reduce(DataFrame.union, forecasts)
        .join(zones.select("zone_id", "borough"), "zone_id")
        .groupBy("week_start", "borough")
        .agg(*totals, *_rmse_columns())
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: datetime = FORECAST_START,
) -> DataFrame:
    """Forecast a week of hourly pickups per zone and compare the forecast with actuals.

    Returns one row per zone for each of the 168 hours from `start`, for shift planning. The
    forecast uses earlier trips only. Writes the forecast and logs its error.
    """
    forecast = forecast_week(
        *read_inputs(spark, data_dir, "taxi_trips", "zones"), start
    )
    return store_forecast(
        forecast, f"{resolve_output_folder(spark, output_dir)}/zone_forecast"
    ).rows


def zone_demand_backtest(
    spark: SparkSession,
    data_dir: str,
    last_start: datetime = FORECAST_START,
    weeks: int = BACKTEST_WEEKS,
) -> DataFrame:
    """Backtest the demand forecast over several weeks, since a single week can be misleading.

    Returns one row per week and borough with actual and forecast pickups, and the RMSE of both the
    forecast and the previous-week baseline. Run it before and after changing the model.
    """
    return backtest(
        *read_inputs(spark, data_dir, "taxi_trips", "zones"), last_start, weeks
    )


def _rmse_columns() -> list[Column]:
    prediction_cols = {
        "error_trips": "forecast_trips",
        "baseline_error_trips": "week_before_trips",
    }
    return [
        sqrt(avg((col(prediction_col) - col("actual_trips")) ** 2)).alias(metric)
        for metric, prediction_col in prediction_cols.items()
    ]


def _count_hourly_pickups(trips: DataFrame, last_start: datetime) -> DataFrame:
    """Count pickups per zone and hour, up to the end of the last forecast week."""
    return hourly_zone_pickups(
        trips.filter(col(PICKUP) < timestamp_ntz_literal(last_start + WEEK))
    )


def _with_week_offsets(hourly_counts: DataFrame, start: datetime) -> DataFrame:
    """Add `weeks_ago`, the hour of the week `hour_no`, and a decay `weight` (0 from `start` on)."""
    hour_offset = (
        to_epoch_seconds(col("hour_start"))
        - to_epoch_seconds(timestamp_ntz_literal(start))
    ) / 3600
    weeks_ago = -floor(hour_offset / WEEK_HOURS)
    return hourly_counts.withColumns(
        {
            "weeks_ago": weeks_ago,
            "hour_no": pmod(hour_offset.cast("int"), lit(WEEK_HOURS)),
            "weight": when(weeks_ago > 0, F.pow(WEEKLY_DECAY, weeks_ago - 1)).otherwise(
                0
            ),
        }
    )


def _aggregate_by_hour_of_week(weighted_counts: DataFrame) -> DataFrame:
    """Sum actual, previous-week and decay-weighted past pickups per zone and hour of the week."""
    weeks_ago = col("weeks_ago")
    trip_count = col("trips")
    return weighted_counts.groupBy(
        col("pickup_location_id").alias("zone_id"), "hour_no"
    ).agg(
        sum_or_zero(when(weeks_ago == 0, trip_count)).alias("actual_trips"),
        sum_or_zero(when(weeks_ago == 1, trip_count)).alias("week_before_trips"),
        F.sum(trip_count * col("weight")).alias("history"),
    )


def _compute_effective_history(weighted_counts: DataFrame) -> tuple[float, float]:
    """Return the decay-weighted sum of past pickups and the effective number of weeks (at least 1).

    The week count is that sum divided by the trip-weighted mean weekly volume, so weeks with only a
    few outlier dates, and the empty years between them, do not inflate it.
    """
    weekly_counts = weighted_counts.groupBy("weeks_ago", "weight").agg(
        F.sum("trips").alias("trips")
    )
    weighted_trips = col("weight") * col("trips")
    total, sum_squares = weekly_counts.agg(
        F.sum(weighted_trips), F.sum(weighted_trips * col("trips"))
    ).first()
    return (total, max(total**2 / sum_squares, 1)) if total else (0, 1)
