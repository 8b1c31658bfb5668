"""Taxi demand reports by zone and time period."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    dayofweek,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from hailstone.functions.clock import hour_start
from hailstone.ingest.enrich import with_zone_name
from hailstone.operators.dedupe import deduplicate_trips
from hailstone.schemas import DROPOFF, PICKUP, ROUTE
from hailstone.sources.inputs import read_input, read_inputs

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)
TOP_N_ZONES = 3
BASELINE_DAYS = 28
SURGE_Z_SCORE = 3


def zone_pickups(trips: DataFrame, *periods: Column) -> DataFrame:
    """Count distinct trips by pickup zone and `periods`, which are derived from the pickup time."""
    valid_pickups = trips.filter(
        col(PICKUP).isNotNull() & col("pickup_location_id").isNotNull()
    )
    deduplicated = deduplicate_trips(valid_pickups, PICKUP, "pickup_location_id")
    return deduplicated.groupBy("pickup_location_id", *periods).agg(
        F.count("*").alias("trips")
    )


def hourly_zone_pickups(trips: DataFrame) -> DataFrame:
    return zone_pickups(trips, hour_start(col(PICKUP)).alias("hour_start"))


def weekly_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups for every zone and hour of the day, pivoted to one column per weekday."""
    counts = zone_pickups(
        trips, F.hour(PICKUP).alias("pickup_hour"), dayofweek(PICKUP).alias("weekday")
    )
    by_weekday = counts.groupBy(
        col("pickup_location_id").alias("zone_id"), "pickup_hour"
    ).agg(
        *(
            F.sum(when(col("weekday") == day_number, col("trips"))).alias(day_name)
            for day_number, day_name in enumerate(WEEKDAYS, start=1)
        )
    )
    hours = explode(sequence(lit(0), lit(23))).alias("pickup_hour")
    grid = zones.select("zone_id", hours, "zone_name")
    return grid.join(by_weekday, ["zone_id", "pickup_hour"], "left").fillna(0, WEEKDAYS)


def busiest_zones(
    trips: DataFrame, zones: DataFrame, places: int = TOP_N_ZONES
) -> DataFrame:
    """Return the top `places` zones by pickups for each hour, breaking ties by lowest zone ID."""
    rank_window = Window.partitionBy("hour_start").orderBy(
        desc("trips"), "pickup_location_id"
    )
    hour_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = hourly_zone_pickups(trips).withColumns(
        {
            "place": row_number().over(rank_window),
            "share": col("trips") / F.sum("trips").over(hour_window),
        }
    )
    return with_zone_name(ranked.filter(col("place") <= places), zones).select(
        "hour_start", "place", "pickup_location_id", "zone_name", "trips", "share"
    )


def demand_trend(trips: DataFrame) -> DataFrame:
    """Compare each zone's daily pickups with a rolling baseline, counting days without trips as 0.

    The windows use range frames over calendar days, so no gap filling is needed, even when an
    outlier date creates a large gap.
    """
    daily_counts = zone_pickups(trips, col(PICKUP).cast("date").alias("pickup_date"))
    zone_window = Window.partitionBy("pickup_location_id").orderBy("day")

    def rolling_sum(value: Column, start: int, end: int) -> Column:
        return coalesce(F.sum(value).over(zone_window.rangeBetween(start, end)), lit(0))

    # Exact decimal arithmetic keeps the standard deviation at 0 when all counts are equal.
    count = col("trips").cast("decimal(14,0)")
    rolling_stats = daily_counts.withColumn(
        "day", unix_date("pickup_date")
    ).withColumns(
        {
            "trips_week_before": rolling_sum(col("trips"), -7, -7),
            "avg_7_days": rolling_sum(col("trips"), -6, 0) / 7,
            "sum": rolling_sum(count, -BASELINE_DAYS, -1),
            "squares": rolling_sum(count * count, -BASELINE_DAYS, -1),
        }
    )
    scaled_deviation = (count * BASELINE_DAYS - col("sum")).cast("double")
    scaled_stddev = sqrt(col("squares") * BASELINE_DAYS - col("sum") * col("sum"))
    return (
        rolling_stats.withColumn("z_score", try_divide(scaled_deviation, scaled_stddev))
        .withColumn(
            "is_surge", (F.round("z_score", 6) > SURGE_Z_SCORE).eqNullSafe(True)
        )
        .drop("day", "sum", "squares")
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute dropoffs minus pickups per zone and hour, with a running total since midnight."""

    def build_event(zone_col: str, time_col: str, is_arrival: bool) -> Column:
        hour = hour_start(col(time_col)).alias("hour_start")
        return struct(
            col(zone_col).alias("zone_id"), hour, lit(is_arrival).alias("arrives")
        )

    event_pair = array(
        build_event("pickup_location_id", PICKUP, is_arrival=False),
        build_event("dropoff_location_id", DROPOFF, is_arrival=True),
    )
    events = (
        deduplicate_trips(trips, PICKUP, DROPOFF, *ROUTE)
        .select(inline(event_pair))
        .dropna()
    )
    day_window = Window.partitionBy("zone_id", col("hour_start").cast("date")).orderBy(
        "hour_start"
    )
    return (
        events.groupBy("zone_id", "hour_start")
        .agg(
            count_if(~col("arrives")).alias("departures"),
            count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )


def zone_weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete grid of each zone's pickups by hour and weekday.

    Returns 24 rows per zone, with a column for each weekday and zeros where there were no trips,
    suitable for heat maps or shift planning.
    """
    return weekly_demand_profile(*read_inputs(spark, data_dir, "taxi_trips", "zones"))


def top_zones_per_hour(
    spark: SparkSession, data_dir: str, places: int = TOP_N_ZONES
) -> DataFrame:
    """Rank the busiest pickup zones for each hour.

    Returns up to `places` rows per hour, each with the zone's share of that hour's pickups as a
    measure of demand concentration.
    """
    return busiest_zones(*read_inputs(spark, data_dir, "taxi_trips", "zones"), places)


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's daily pickups with a rolling baseline and flag surges.

    Returns one row per zone and day with trips. A surge is more than three standard deviations
    above the mean of the preceding 28 days, and usually indicates a special event.
    """
    return demand_trend(read_input(spark, data_dir, "taxi_trips"))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's surplus or shortage of cabs over the day.

    Returns one row per zone and hour with a departure or an arrival. A falling `day_balance` means
    that empty cabs must be repositioned to the zone.
    """
    return net_flow(read_input(spark, data_dir, "taxi_trips"))
