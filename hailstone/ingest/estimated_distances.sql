-- Trips without a believable distance, with their route's median.
WITH trips AS (
    SELECT *, coalesce(trip_distance > 0 AND trip_distance <= 200, false) AS is_believable
    FROM ${ingest/distinct_trips}
),
usual AS (
    SELECT pickup_location_id, dropoff_location_id,
        median(round_even(trip_distance * 100, 0)) / 100 AS km
    FROM trips WHERE is_believable
    GROUP BY ALL HAVING count(*) >= 3
)
SELECT trip_id, pickup_location_id, dropoff_location_id, trip_distance AS recorded_distance,
    km AS trip_distance,
    CASE WHEN km > 5 THEN '>5 km' WHEN km > 2 THEN '2-5 km' WHEN km <= 2 THEN '0-2 km' END
        AS distance_category
FROM trips LEFT JOIN usual USING (pickup_location_id, dropoff_location_id)
WHERE NOT is_believable
