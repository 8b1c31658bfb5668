-- The routes with at least half a percent of the raw rows.
SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_rows,
    (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM taxi_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY 1, 2
QUALIFY estimated_rows >= 0.005 * total_rows
