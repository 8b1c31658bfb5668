-- Wet trips' durations and tips over those of comparable dry trips.
WITH rides AS (
    SELECT *, trip_distance AS km,
        payment_type = 1 AND fare_amount >= 1 AND tip_amount >= 0
            AND isfinite(fare_amount) AND isfinite(tip_amount) AS shows_tip
    FROM ${ingest/distinct_trips}
    JOIN ${reports/gauged_hours} ON hour_start = date_trunc('hour', pickup)
    LEFT JOIN zones ON zone_id = pickup_location_id
    WHERE duration BETWEEN 60 AND 10800 AND km > 0 AND km <= 200
),
rated AS (
    SELECT *,
        sum(duration) FILTER (NOT is_wet) OVER alike
            / sum(km) FILTER (NOT is_wet) OVER alike AS dry_pace,
        sum(tip_amount) FILTER (shows_tip AND NOT is_wet) OVER alike
            / sum(fare_amount) FILTER (shows_tip AND NOT is_wet) OVER alike AS dry_ratio
    FROM rides
    WINDOW alike AS (PARTITION BY pickup_location_id, band, isodow(pickup) > 5, hour(pickup))
)
SELECT borough, band AS distance_category,
    count(*) FILTER (is_wet) AS wet_trips,
    count(*) FILTER (NOT is_wet) AS dry_trips,
    count(dry_pace) FILTER (is_wet) AS compared_trips,
    (sum(duration) FILTER (is_wet) / sum(km) FILTER (is_wet))
        / (sum(duration) FILTER (NOT is_wet) / sum(km) FILTER (NOT is_wet)) AS raw_duration_factor,
    sum(duration) FILTER (is_wet AND dry_pace IS NOT NULL)
        / sum(dry_pace * km) FILTER (is_wet) AS duration_factor,
    sum(tip_amount) FILTER (is_wet AND shows_tip AND dry_ratio IS NOT NULL)
        / nullif(sum(dry_ratio * fare_amount) FILTER (is_wet AND shows_tip), 0) AS tip_factor
FROM rated
GROUP BY borough, band
