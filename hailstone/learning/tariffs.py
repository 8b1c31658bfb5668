"""Tariff estimation by linear regression on charged fares."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from hailstone.functions.trips import is_plausible_trip, trip_duration
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.sources.inputs import read_input

# Fares outside this range are nominal charges or data errors and do not reflect a tariff.
PLAUSIBLE_FARE_RANGE = (1, 500)
# Distance and duration are treated as collinear when 1 - r^2 is within rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit fare = base + per_km * km + per_minute * minutes by least squares for each rate code.

    A single aggregation computes means and covariances for all rate codes; the two normal equations
    are then solved in closed form. The fit is null where distance and duration are collinear or
    either is constant.
    """
    fare = col("fare_amount")
    km = col("trip_distance")
    minutes = col("minutes")
    valid_trips = trips.dropna(subset="rate_code").filter(
        is_plausible_trip() & fare.between(*PLAUSIBLE_FARE_RANGE)
    )
    unique_trips = deduplicate_trips(
        valid_trips, "rate_code", fare, km, (trip_duration() / 60).alias("minutes")
    )

    var_km = var_pop(km)
    var_minutes = var_pop(minutes)
    cov_km_minutes = covar_pop(km, minutes)
    cov_km_fare = covar_pop(km, fare)
    cov_minutes_fare = covar_pop(minutes, fare)
    determinant = var_km * var_minutes - cov_km_minutes**2
    both_vary = (F.min(km) < F.max(km)) & (F.min(minutes) < F.max(minutes))
    divisor = when(
        both_vary & (determinant > _COLLINEARITY_TOLERANCE * var_km * var_minutes),
        determinant,
    )
    per_km = (cov_km_fare * var_minutes - cov_minutes_fare * cov_km_minutes) / divisor
    per_minute = (cov_minutes_fare * var_km - cov_km_fare * cov_km_minutes) / divisor
    residual_var = var_pop(fare) - per_km * cov_km_fare - per_minute * cov_minutes_fare
    fits = unique_trips.groupBy("rate_code").agg(
        count("*").alias("trips"),
        (avg(fare) - per_km * avg(km) - per_minute * avg(minutes)).alias("base_fare"),
        per_km.alias("per_km"),
        per_minute.alias("per_minute"),
        sqrt(when(residual_var < 0, 0.0).otherwise(residual_var)).alias("rmse"),
    )
    return fits.filter(col("trips") >= min_trips)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rate code's base fare, price per kilometre and price per minute.

    Returns one row per rate code with enough trips, for comparison with the published tariff. A
    large `rmse` means that fares under that code do not follow the meter.
    """
    return fit_tariffs(read_input(spark, data_dir, "taxi_trips"))
