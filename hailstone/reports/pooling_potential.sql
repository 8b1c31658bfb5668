-- Each route's trips that could have shared a cab, from all pairs of them.
WITH used AS (
    SELECT * FROM ${ingest/distinct_trips}
    WHERE pickup IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
        AND isfinite(fare_amount) AND fare_amount > 0 AND passenger_count >= 1
),
partners AS (
    SELECT a.trip_id, a.pickup_location_id, a.dropoff_location_id, count(b.trip_id) AS partners
    FROM used a
    LEFT JOIN used b ON a.pickup_location_id = b.pickup_location_id
        AND a.dropoff_location_id = b.dropoff_location_id AND a.trip_id <> b.trip_id
        AND abs(epoch_us(a.pickup) - epoch_us(b.pickup)) <= 600000000
        AND a.passenger_count::BIGINT + b.passenger_count <= 4
    GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
    count(*) FILTER (partners > 0) AS poolable_trips, (sum(partners) // 2)::BIGINT AS possible_pairs,
    poolable_trips / trips AS poolable_share
FROM partners
GROUP BY pickup_location_id, dropoff_location_id
