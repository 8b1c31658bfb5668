-- Durations and speed of the plausible rides on each route.
SELECT pickup_location_id, dropoff_location_id,
    origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone, count(*) AS trips,
    list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
    list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds,
    sum(trip_distance) / (sum(duration) / 3600) AS speed_kmh
FROM ${ingest/distinct_trips}
LEFT JOIN zones AS origin ON origin.zone_id = pickup_location_id
LEFT JOIN zones AS destination ON destination.zone_id = dropoff_location_id
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
    AND duration BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 200
GROUP BY 1, 2, 3, 4
